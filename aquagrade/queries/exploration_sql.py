"""The exploration queries in DuckDB SQL."""

from aquagrade.queries.inputs_sql import (
    CLASS_SHARES,
    SAMPLES_CTE,
    class_name,
    unpivot_sql,
    null_if_missing,
    zero_if_tiny,
)
from aquagrade.water import KEY_FEATURES

_FEATURE_VALUES_CTE = f"{SAMPLES_CTE}, cells AS ({unpivot_sql('samples', 'sample_id, water_quality, quality_label', KEY_FEATURES)})"

_BOX_PLOT_CTE = f"""
{SAMPLES_CTE}, boxes AS (
  SELECT water_quality, quantile_cont(temp_max, 0.25) AS q1, quantile_cont(temp_max, 0.5) AS median,
    quantile_cont(temp_max, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
  FROM samples GROUP BY water_quality
), boxed AS (
  SELECT *, CASE WHEN temp_max < low - 1e-9 THEN 'low' WHEN temp_max > high + 1e-9 THEN 'high' END AS side
  FROM samples JOIN boxes USING (water_quality) WHERE temp_max IS NOT NULL
)"""


def _decoded_shares_sql(column: str) -> str:
    return f"""
WITH {SAMPLES_CTE}
SELECT decoded AS {column}, count(*) AS n, count(*) - count(own) AS n_missing, {CLASS_SHARES},
  (row_number() OVER (ORDER BY count(*) DESC, decoded))::INT AS size_rank
FROM (SELECT water_quality, {column} AS own, coalesce({column}, min({column}) OVER ()) AS decoded FROM samples)
GROUP BY decoded
"""


CLASS_DISTRIBUTION = f"""
WITH {SAMPLES_CTE}
SELECT classes.*, count(sample_id) AS n
FROM (VALUES (2, 'A', 1), (1, 'C', 2), (0, 'Other', 3)) classes(water_quality, quality_label, display_order)
LEFT JOIN samples USING (water_quality) GROUP BY ALL
"""

WATER_BODY_CLASS_SHARES = _decoded_shares_sql("water_body")

STATE_CLASS_SHARES = _decoded_shares_sql("state_name")

CLASS_CROSSTAB = f"""
WITH {SAMPLES_CTE}
SELECT state_name, water_body, count(*) FILTER (water_quality = 2) AS n_a, count(*) FILTER (water_quality = 1) AS n_c,
  count(*) FILTER (water_quality = 0) AS n_other, count(*) AS n
FROM samples GROUP BY ALL
"""

STATION_SIZE_RANKING = f"""
WITH {SAMPLES_CTE}
SELECT stn_code, count(*) AS n, {CLASS_SHARES}, row_number() OVER (ORDER BY count(*) DESC, stn_code) AS size_rank
FROM samples WHERE {null_if_missing("stn_code")} IS NOT NULL GROUP BY stn_code
"""

BOX_STATS = f"""
WITH {_BOX_PLOT_CTE}
SELECT water_quality, count(*) AS n, q1, median, q3, least(q1, min(temp_max) FILTER (side IS NULL)) AS whisker_low,
  greatest(q3, max(temp_max) FILTER (side IS NULL)) AS whisker_high, count(side) AS n_outliers
FROM boxed GROUP BY water_quality, q1, median, q3
"""

BOX_OUTLIERS = f"""
WITH {_BOX_PLOT_CTE}
SELECT sample_id, stn_code, water_quality, temp_max, side, if(side = 'low', low, high) AS fence
FROM boxed WHERE side IS NOT NULL
"""

PAIRWISE_POINTS = f"""
WITH {_FEATURE_VALUES_CTE}
SELECT sample_id, a.feature AS x_feature, b.feature AS y_feature, a.value AS x, b.value AS y, a.quality_label
FROM cells a JOIN cells b USING (sample_id) WHERE a.place < b.place AND a.value IS NOT NULL AND b.value IS NOT NULL
"""

PAIRWISE_GRID_COUNTS = f"""
SELECT x_feature, y_feature, quality_label, floor(4 * x) / 4 AS x_low, floor(4 * y) / 4 AS y_low, count(*) AS n
FROM ({PAIRWISE_POINTS}) GROUP BY ALL
"""

CLASS_DENSITY = f"""
WITH {_FEATURE_VALUES_CTE}, curves AS (
  SELECT feature, water_quality, min(value) AS lo, max(value) AS hi, stddev_samp(value) * pow(count(value), -0.2) AS h,
    sum(count(value)) OVER (PARTITION BY feature) AS n_feature
  FROM cells GROUP BY feature, water_quality
), grid AS (
  SELECT *, lo - 3 * h + point_no * (hi - lo + 6 * h) / 199 AS x
  FROM (SELECT *, unnest(range(200))::INT AS point_no FROM curves WHERE lo < hi))
SELECT feature, water_quality, point_no, x, h AS bandwidth,
  {zero_if_tiny("sum(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()) * n_feature))")} AS density
FROM grid JOIN cells USING (feature, water_quality) GROUP BY ALL
"""

CORRELATION_MATRIX = f"""
WITH {_FEATURE_VALUES_CTE}, pairs AS (
  SELECT a.feature AS x_feature, b.feature AS y_feature, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
  FROM cells a JOIN cells b USING (sample_id))
SELECT x_feature, y_feature, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM pairs GROUP BY ALL
"""

CLASS_SCATTER = f"""
WITH {SAMPLES_CTE}
SELECT sample_id, do_min, temp_max, water_quality, quality_label
FROM samples WHERE do_min IS NOT NULL AND temp_max IS NOT NULL
"""


def _figure_values_sql(
    figure: int, subquery: str, group_expr: str, *columns: str
) -> str:
    values = ", ".join(f"{column}::DOUBLE" for column in columns)
    return (
        f"SELECT {figure} AS figure, {group_expr} AS group_name, unnest({list(columns)}) AS item,"
        f" unnest([{values}]) AS value FROM ({subquery})"
    )


_SHARE_ITEMS = ("n", "share_a", "share_c", "share_other")
_BOX_ITEMS = ("q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")
_PAIR_NAMES = [
    f"{x}:{y}"
    for index, x in enumerate(KEY_FEATURES, start=1)
    for y in KEY_FEATURES[index:]
]
_CLASS_NAMES = "unnest(['A', 'C', 'Other']) AS quality_label"

EXPLORATION_REPORT = f"""
{_figure_values_sql(1, CLASS_DISTRIBUTION, "quality_label", "n")}
UNION ALL {_figure_values_sql(2, BOX_STATS, class_name("water_quality"), *_BOX_ITEMS)}
UNION ALL {_figure_values_sql(3, WATER_BODY_CLASS_SHARES, "water_body", *_SHARE_ITEMS)}
UNION ALL SELECT 4, pair, quality_label, count(sample_id)
  FROM (SELECT pair, {_CLASS_NAMES} FROM (SELECT unnest({_PAIR_NAMES}) AS pair))
  LEFT JOIN (SELECT *, x_feature || ':' || y_feature AS pair FROM ({PAIRWISE_POINTS})) USING (pair, quality_label)
  GROUP BY pair, quality_label
UNION ALL SELECT 5, x_feature, y_feature, r FROM ({CORRELATION_MATRIX})
UNION ALL SELECT 6, quality_label, 'n', count(sample_id)
  FROM (SELECT {_CLASS_NAMES}) LEFT JOIN ({CLASS_SCATTER}) USING (quality_label) GROUP BY quality_label
UNION ALL {_figure_values_sql(7, STATE_CLASS_SHARES, "state_name", *_SHARE_ITEMS)}
"""
