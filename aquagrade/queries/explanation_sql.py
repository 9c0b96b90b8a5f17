"""The explanation queries in DuckDB SQL, for trees of depth up to 6."""

from aquagrade.queries.inputs_sql import (
    READINGS_CTE,
    SAMPLES_CTE,
    TREES_CTE,
    feature_value,
    scored_cte,
    zero_if_tiny,
)

# Boole's rule on [0, 1] is exact here because paths of depth up to 6 yield polynomials of degree up to 5.
_QUADRATURE_POINTS = "unnest([0, 0.25, 0.5, 0.75, 1]::DOUBLE[]) AS t, unnest([7, 32, 12, 32, 7]) / 90 AS dt"


def _shap_cte(source: str, key: str) -> str:
    """Build the SHAP CTEs, including `shap` for all classes and `explained` for each tree's explained class."""
    shap_columns = ", ".join(
        f"{zero_if_tiny(f'sum(term * shares[{k + 1}])')} AS shap_{k}" for k in range(3)
    )
    return f"""
{TREES_CTE}, {scored_cte(source, key)}, terms AS (
  SELECT model_name, {key}, leaf_node AS node, feature,
    (follows::INT - cover) * dt * coalesce(product(cover * (1 - t) + follows::INT * t) OVER (
      PARTITION BY model_name, {key}, leaf_node, t
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW), 1) AS term
  FROM (SELECT *, {_QUADRATURE_POINTS} FROM follows)
), shap AS (
  SELECT model_name, {key}, terms.feature, {shap_columns} FROM terms JOIN tree_nodes USING (model_name, node) GROUP BY ALL
), roots AS (
  SELECT model_name, if(weights[3] > 0, 2, 1) AS explained_class, shares[explained_class + 1] AS base_value
  FROM tree_nodes WHERE node = 1
), explained AS (
  SELECT model_name, {key}, feature, if(explained_class = 2, shap_2, shap_1) AS shap
  FROM shap JOIN roots USING (model_name)
), importance AS (
  SELECT *, (row_number() OVER (PARTITION BY model_name ORDER BY mean_abs_shap DESC, feature))::INT AS importance_rank
  FROM (
    SELECT model_name, feature, coalesce({zero_if_tiny("avg(abs(shap))")}, 0) AS mean_abs_shap
    FROM tree_features LEFT JOIN explained USING (model_name, feature) GROUP BY ALL)
)"""


_READINGS_SHAP_CTE = f"{READINGS_CTE}, {_shap_cte('readings', 'reading_id')}"
_SAMPLES_SHAP_CTE = f"{SAMPLES_CTE}, {_shap_cte('samples', 'sample_id')}"

TREE_SHAP = f"WITH {_READINGS_SHAP_CTE} SELECT * FROM shap"

SHAP_CLASS_SLICE = f"""
WITH {_READINGS_SHAP_CTE}, sums AS (
  SELECT model_name, reading_id, min(feature) FILTER (is_top) AS top_feature,
    arg_min(shap, feature) FILTER (is_top) AS top_shap,
    sum(greatest(shap, 0)) AS positive_sum, sum(least(shap, 0)) AS negative_sum
  FROM (
    SELECT *, abs(shap) >= max(abs(shap)) OVER (PARTITION BY model_name, reading_id) - 1e-12 AS is_top FROM explained)
  GROUP BY ALL)
SELECT model_name, reading_id, explained_class, base_value, if(explained_class = 2, proba_2, proba_1) AS proba,
  top_feature, top_shap, positive_sum, negative_sum
FROM sums JOIN scored USING (model_name, reading_id) JOIN roots USING (model_name)
"""

SHAP_IMPORTANCE = f"WITH {_SAMPLES_SHAP_CTE} SELECT * FROM importance"

SHAP_SUMMARY = f"""
WITH {_READINGS_SHAP_CTE}
SELECT reading_id, feature, importance_rank, {feature_value("feature", "fill")} AS feature_value,
  coalesce(shap, 0) AS shap
FROM readings r JOIN scored USING (reading_id) JOIN importance USING (model_name)
JOIN tree_features USING (model_name, feature) LEFT JOIN explained USING (model_name, reading_id, feature)
WHERE model_name = 'Decision Tree' AND importance_rank <= 20
"""

IMPORTANCE_PRUNE = f"""
WITH {_SAMPLES_SHAP_CTE}
SELECT model_name, min_features, feature, importance_rank, if(mean_abs_shap > 0, 'threshold', 'floor') AS reason
FROM (SELECT *, unnest([25, 5]) AS min_features FROM importance)
WHERE mean_abs_shap > 0 OR importance_rank <= min_features
"""

SHAP_IMPORTANCE_BY_WATER_BODY = f"""
WITH {_SAMPLES_SHAP_CTE}
SELECT model_name, water_body, feature, count(*) AS n, {zero_if_tiny("avg(shap)")} AS mean_shap,
  {zero_if_tiny("avg(abs(shap))")} AS mean_abs_shap
FROM explained JOIN samples USING (sample_id) GROUP BY ALL
"""

_PER_LINEAR_MODEL = (
    "SELECT *, unnest((SELECT list(model_name) FROM linear_models)) AS model_name"
)

LINEAR_SHAP = f"""
WITH {SAMPLES_CTE}, {READINGS_CTE}, listed AS (
  SELECT model_name, f.name AS feature, f.fill, f.coefs
  FROM (SELECT model_name, unnest(features) AS f FROM linear_models)
), background AS (
  SELECT model_name, feature, avg({feature_value("feature", "fill")}) AS background_mean
  FROM ({_PER_LINEAR_MODEL} FROM samples) r JOIN listed USING (model_name) GROUP BY ALL)
SELECT model_name, reading_id, feature, {feature_value("feature", "fill")} AS feature_value, background_mean,
  {", ".join(f"coefs[{k + 1}] * (feature_value - background_mean) AS shap_{k}" for k in range(3))}
FROM ({_PER_LINEAR_MODEL} FROM readings) r JOIN listed USING (model_name) JOIN background USING (model_name, feature)
"""
