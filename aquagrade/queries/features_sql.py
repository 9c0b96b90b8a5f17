"""DuckDB SQL for the feature encoding, imputation and class weighting queries."""

from aquagrade.queries.inputs_sql import (
    READINGS_CTE,
    SAMPLES_CTE,
    TREES_CTE,
    VOCABULARY_CTE,
    feature_value,
    unpivot_sql,
)
from aquagrade.water import CATEGORIES, MEASUREMENTS


def _feature_names_sql(condition: str = "true") -> str:
    return f"(SELECT coalesce(list(feature ORDER BY feature_no), []) FROM vocabulary WHERE {condition})"


def _feature_values_sql(names_expr: str, element_type: str) -> str:
    return f"list_transform({names_expr}, lambda name: ({feature_value('name')})::{element_type})"


_UNSEEN_CTE = f"""
unseen AS (
  SELECT reading_id, received_at, feature AS source_column, value AS category
  FROM ({unpivot_sql("readings", "reading_id, received_at", CATEGORIES)})
  WHERE feature || '_' || value NOT IN (SELECT feature FROM vocabulary)
)"""

FEATURE_VOCABULARY = f"WITH {SAMPLES_CTE}, {VOCABULARY_CTE} SELECT * FROM vocabulary"

ONE_HOT_ENCODE = f"""
WITH {SAMPLES_CTE}, {VOCABULARY_CTE}
SELECT sample_id, {_feature_values_sql("bodies", "INT")} AS water_body_flags, {_feature_values_sql("states", "INT")} AS state_flags
FROM (
  SELECT *, {_feature_names_sql("source_column = 'water_body'")} AS bodies, {_feature_names_sql("source_column = 'state_name'")} AS states
  FROM samples) r
"""

ALIGN_FEATURES = f"""
WITH {SAMPLES_CTE}, {VOCABULARY_CTE}, {READINGS_CTE}, {_UNSEEN_CTE}
SELECT reading_id, {_feature_values_sql("layout", "DOUBLE")} AS feature_values,
  (SELECT count(*) FROM unseen WHERE unseen.reading_id = r.reading_id)::INT AS n_unseen
FROM (SELECT *, {_feature_names_sql()} AS layout FROM readings) r
"""

SELECT_COLUMNS = f"""
WITH {SAMPLES_CTE}, {VOCABULARY_CTE}, {TREES_CTE}, wanted AS (
  SELECT *, feature IN (SELECT feature FROM vocabulary) AS known
  FROM tree_features WHERE model_name = 'Reduced Decision Tree')
SELECT sample_id, {_feature_values_sql("layout", "DOUBLE")} AS feature_values,
  (SELECT count(*) FROM wanted WHERE NOT known)::INT AS n_skipped
FROM (
  SELECT *, CASE WHEN EXISTS (FROM wanted)
    THEN (SELECT coalesce(list(feature ORDER BY place), []) FROM wanted WHERE known) ELSE {_feature_names_sql()} END AS layout
  FROM samples) r
"""

ONE_HOT_DECODE = f"""
WITH {SAMPLES_CTE}
SELECT sample_id,
  coalesce(s.water_body, min(s.water_body) OVER ()) AS water_body, s.water_body IS NOT NULL AS water_body_known,
  coalesce(s.state_name, min(s.state_name) OVER ()) AS state_name, s.state_name IS NOT NULL AS state_known
FROM samples s
"""

UNSEEN_CATEGORIES = f"""
WITH {SAMPLES_CTE}, {VOCABULARY_CTE}, {READINGS_CTE}, {_UNSEEN_CTE}
SELECT source_column, category, count(*) AS n_readings, count(*) / (SELECT count(*) FROM readings) AS share,
  make_timestamp(epoch_us(min(received_at)))::DATE AS first_seen
FROM unseen GROUP BY source_column, category
"""

MEDIAN_IMPUTE = f"""
WITH {SAMPLES_CTE}, {READINGS_CTE}
SELECT reading_id,
  {", ".join(f"if({name}_fill IS NULL, NULL, coalesce(r.{name}, {name}_fill)) AS {name}" for name in MEASUREMENTS)},
  {" + ".join(f"(r.{name} IS NULL AND {name}_fill IS NOT NULL)::INT" for name in MEASUREMENTS)} AS n_filled
FROM (
  SELECT *, {", ".join(f"(SELECT median({name}) FROM samples) AS {name}_fill" for name in MEASUREMENTS)}
  FROM readings) r
"""

BALANCED_WEIGHTS = f"""
WITH {SAMPLES_CTE}
SELECT sample_id, water_quality,
  count(*) OVER () / (count(DISTINCT water_quality) OVER () * count(*) OVER (PARTITION BY water_quality)) AS weight
FROM samples
"""
