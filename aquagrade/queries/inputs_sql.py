"""Shared DuckDB SQL fragments for cleaning samples and readings, deriving features and scoring with saved trees."""

from aquagrade.functions.parsing import MISSING_MARKERS
from aquagrade.water import CATEGORIES, MEASUREMENTS

_MARKERS = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def null_if_missing(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN ({_MARKERS}) THEN {expr} END"


def is_number(expr: str) -> str:
    unsigned_pattern = (
        r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?"
    )
    return f"regexp_full_match({expr}, '[[:space:]]*[+-]?({unsigned_pattern})[[:space:]]*')"


def number(expr: str, below_detection_value: float | None = None) -> str:
    bdl_clause = (
        f"WHEN {expr} = 'BDL' THEN {below_detection_value}::DOUBLE"
        if below_detection_value
        else ""
    )
    stripped_expr = f"regexp_replace({expr}, '[[:space:]]', '', 'g')"
    return f"CASE {bdl_clause} WHEN {is_number(expr)} THEN TRY_CAST({stripped_expr} AS DOUBLE) END"


def null_if_nan(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def zero_if_tiny(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < 1e-12 THEN 0 ELSE {expr} END"


def class_name(label: str) -> str:
    return f"['Other', 'C', 'A'][{label} + 1]"


def unpivot_sql(source: str, id_columns: str, value_columns: tuple[str, ...]) -> str:
    """Build SQL that unpivots `value_columns` into (`id_columns`, feature, place, value) rows."""
    return " UNION ALL ".join(
        f"SELECT {id_columns}, '{name}' AS feature, {position} AS place, {name} AS value FROM {source}"
        for position, name in enumerate(value_columns)
    )


_CLEANED = ", ".join(
    [f"{null_if_missing(name)} AS {name}" for name in CATEGORIES]
    + [f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in MEASUREMENTS]
)

INPUT_COLUMNS = ", ".join(CATEGORIES + MEASUREMENTS)
CLASS_SHARES = (
    "avg((water_quality = 2)::INT) AS share_a, avg((water_quality = 1)::INT) AS share_c,"
    " avg((water_quality = 0)::INT) AS share_other"
)


def labelled_cte(source: str, name: str) -> str:
    """Build the CTEs `<name>_parsed` (label inputs parsed as numbers) and `<name>` (cleaned and labelled rows)."""
    return f"""
{name}_parsed AS (
  SELECT * REPLACE (
    {null_if_nan("ph_min")} AS ph_min, {null_if_nan("ph_max")} AS ph_max, {number("do_min", 0.15)} AS do_min,
    {number("bod_max", 0.5)} AS bod_max, {number("coliform_max")} AS coliform_max)
  FROM {source}
), {name}_graded AS (
  SELECT *, CASE
    WHEN ph_min >= 6.5 AND ph_max <= 8.5 AND do_min >= 6 AND bod_max <= 2 AND coliform_max <= 50 THEN 2
    WHEN ph_min >= 6 AND ph_max <= 9 AND do_min >= 4 AND bod_max <= 3 AND coliform_max <= 5000 THEN 1
    ELSE 0 END AS water_quality
  FROM {name}_parsed
), {name} AS (
  SELECT * REPLACE ({_CLEANED}), {class_name("water_quality")} AS quality_label FROM {name}_graded
)"""


SAMPLES_CTE = labelled_cte("water_samples", "samples")

READINGS_CTE = f"""
readings AS (
  SELECT * REPLACE ({_CLEANED})
  FROM (SELECT DISTINCT * REPLACE ({number("do_min", 0.15)} AS do_min) FROM field_readings)
)"""

VOCABULARY_CTE = f"""
vocabulary AS (
  SELECT (row_number() OVER (ORDER BY place, category))::INT AS feature_no,
    coalesce(source_column || '_' || category, source_column) AS feature, source_column, category, n_rows
  FROM (
    SELECT place, feature AS source_column, NULL::VARCHAR AS category, count(value) AS n_rows
    FROM ({unpivot_sql("samples", "1", MEASUREMENTS)}) GROUP BY place, feature
    UNION ALL
    SELECT 5 + place, feature, value, count(*)
    FROM ({unpivot_sql("samples", "1", CATEGORIES)}) WHERE value IS NOT NULL GROUP BY place, feature, value)
)"""


def feature_value(name_expr: str, fill_expr: str = "NULL") -> str:
    """Build a SQL expression that looks up a feature's value by name in the cleaned row aliased as `r`."""
    measurement_cases = " ".join(
        f"WHEN '{column}' THEN coalesce(r.{column}, {fill_expr})"
        for column in MEASUREMENTS
    )
    indicator_cases = " ".join(
        f"WHEN '{column}_' || r.{column} THEN 1" for column in CATEGORIES
    )
    return f"CASE {name_expr} {measurement_cases} {indicator_cases} ELSE 0 END"


TREES_CTE = """
tree_features AS (
  SELECT model_name, place, f.name AS feature, f.fill
  FROM (SELECT model_name, unnest(features) AS f, generate_subscripts(features, 1) AS place FROM tree_models)
), tree_nodes AS (
  SELECT model_name, n.node, n.feature, n.threshold, n.weights, list_sum(n.weights) AS weight,
    list_transform(n.weights, lambda w: w / list_sum(n.weights)) AS shares
  FROM (SELECT model_name, unnest(nodes) AS n FROM tree_models)
), path_steps AS (
  SELECT leaf.model_name, leaf.node AS leaf_node, parent.feature, parent.threshold, f.fill,
    child.node % 2 = 1 AS goes_right, child.weight / parent.weight AS cover
  FROM (SELECT *, unnest(range(12)) AS up FROM tree_nodes WHERE feature IS NULL) leaf
  JOIN tree_nodes child ON child.model_name = leaf.model_name AND child.node = leaf.node >> up
  JOIN tree_nodes parent ON parent.model_name = leaf.model_name AND parent.node = child.node // 2
  JOIN tree_features f ON f.model_name = leaf.model_name AND f.feature = parent.feature
)"""


def scored_cte(source: str, key: str) -> str:
    """Build the CTEs `follows` (per row, leaf and path feature) and `scored` (per row and tree). Requires `TREES_CTE`."""
    return f"""
follows AS (
  SELECT model_name, {key}, leaf_node, feature, product(cover) AS cover,
    bool_and(({feature_value("feature", "fill")} > threshold) = goes_right) AS follows
  FROM (SELECT *, unnest((SELECT list(model_name) FROM tree_models)) AS model_name FROM {source}) r
  JOIN path_steps USING (model_name) GROUP BY ALL
), scored AS (
  SELECT reached.*, shares[1] AS proba_0, shares[2] AS proba_1, shares[3] AS proba_2,
    (list_position(shares, list_max(shares)) - 1)::INT AS y_pred, list_max(shares) AS y_pred_confidence
  FROM (SELECT model_name, {key}, leaf_node FROM follows GROUP BY ALL HAVING bool_and(follows)) reached
  JOIN tree_nodes n ON n.model_name = reached.model_name AND n.node = leaf_node
)"""
