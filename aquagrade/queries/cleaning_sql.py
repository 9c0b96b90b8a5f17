"""The cleaning and labelling queries in DuckDB SQL."""

from aquagrade.queries.inputs_sql import (
    INPUT_COLUMNS,
    SAMPLES_CTE,
    is_number,
    unpivot_sql,
    null_if_nan,
    number,
    null_if_missing,
)
from aquagrade.water import MEASURED_COLUMNS, RECORD_TYPES, TEXT_MEASUREMENTS

_TEXT_COLUMNS = tuple(
    name for name, data_type in RECORD_TYPES.items() if data_type == "string"
)
_BELOW_DETECTION_FILLS = {"do_min": 0.15, "bod_max": 0.5}
_ALL_NUMBERS = ", ".join(
    f"{number(name, _BELOW_DETECTION_FILLS.get(name)) if name in TEXT_MEASUREMENTS else null_if_nan(name)} AS {name}"
    for name in MEASURED_COLUMNS
)


def _failed_checks_sql(*predicates: str) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN ({predicate}) IS NOT TRUE THEN '{predicate.split()[0]}' END"
        for predicate in predicates
    )
    return f"list_filter([{case_exprs}], lambda name: name IS NOT NULL)"


TEXT_COLUMN_PROFILE = f"""
WITH cells AS (
  SELECT feature AS column_name, value, count(*) AS n,
    CASE WHEN {null_if_missing("value")} IS NULL THEN 'missing' WHEN {is_number("value")} THEN 'number' ELSE 'text' END AS kind
  FROM ({unpivot_sql("water_samples", "1", _TEXT_COLUMNS)}) GROUP BY feature, value)
SELECT column_name,
  sum(n * (kind = 'missing')::INT)::BIGINT AS n_missing,
  sum(n * (kind = 'number')::INT)::BIGINT AS n_numeric,
  sum(n * (kind = 'text')::INT)::BIGINT AS n_non_numeric,
  coalesce(sum(n) FILTER (value = 'BDL'), 0)::BIGINT AS n_bdl,
  bool_or(kind = 'text') AS is_text,
  first(value ORDER BY n DESC, value) FILTER (kind = 'text') AS top_text
FROM cells GROUP BY column_name
"""

COERCE_NUMERIC = f"""
SELECT sample_id, {", ".join(f"{number(name)} AS {name}" for name in TEXT_MEASUREMENTS)} FROM water_samples
"""

DETECTION_LIMIT_FILL = f"""
SELECT sample_id, {number("w.do_min", 0.15)} AS do_min, {number("w.bod_max", 0.5)} AS bod_max,
  {number("coliform_max")} AS coliform_max,
  w.do_min IS NOT DISTINCT FROM 'BDL' AS do_filled, w.bod_max IS NOT DISTINCT FROM 'BDL' AS bod_filled
FROM water_samples w
"""

THRESHOLD_PREDICATE = f"""
WITH {SAMPLES_CTE}
SELECT sample_id, len(failed_a) = 0 AS meets_a, len(failed_c) = 0 AS meets_c, failed_a, failed_c
FROM (
  SELECT sample_id,
    {_failed_checks_sql("ph_min >= 6.5", "ph_max <= 8.5", "do_min >= 6", "bod_max <= 2", "coliform_max <= 50")} AS failed_a,
    {_failed_checks_sql("ph_min >= 6", "ph_max <= 9", "do_min >= 4", "bod_max <= 3", "coliform_max <= 5000")} AS failed_c
  FROM samples_parsed)
"""

RULE_LABEL = (
    f"WITH {SAMPLES_CTE} SELECT sample_id, water_quality, quality_label FROM samples"
)

RULE_TABLE_LABEL = f"""
WITH numbers AS (
  SELECT sample_id, {_ALL_NUMBERS}, unnest((SELECT list(DISTINCT rule_set) FROM grade_limits)) AS rule_set
  FROM water_samples
), tested AS (
  SELECT *, CASE measure_name {" ".join(f"WHEN '{name}' THEN {name}" for name in MEASURED_COLUMNS)} END AS value
  FROM numbers JOIN grade_limits USING (rule_set)
), rules AS (
  SELECT sample_id, rule_set, grade,
    bool_and(value IS NOT NULL AND (value < {null_if_nan("lower_limit")}) IS NOT TRUE
      AND (value > {null_if_nan("upper_limit")}) IS NOT TRUE) AS matches
  FROM tested GROUP BY ALL)
SELECT sample_id, rule_set, coalesce(max(grade) FILTER (matches), 0) AS grade,
  (count(*) FILTER (matches))::INT AS n_matched
FROM rules GROUP BY ALL
"""

BASE_PREPARE = f"WITH {SAMPLES_CTE} SELECT sample_id, {INPUT_COLUMNS} FROM samples"

LABEL_GAP_AUDIT = f"""
WITH {SAMPLES_CTE}
SELECT *, n_other - n_breach AS n_gap_only, (n_other - n_breach) / nullif(n_other, 0) AS gap_share
FROM (
  SELECT {null_if_missing("state_name")} AS state_name, sample_year, count(*) AS n,
    count(*) FILTER (water_quality = 0) AS n_other,
    count(*) FILTER (ph_min < 6 OR ph_max > 9 OR do_min < 4 OR bod_max > 3 OR coliform_max > 5000) AS n_breach
  FROM samples_graded GROUP BY ALL)
"""
