"""DuckDB SQL for the CSV ingestion and cleaned table queries."""

from aquagrade.queries.inputs_sql import (
    INPUT_COLUMNS,
    SAMPLES_CTE,
    VOCABULARY_CTE,
    feature_value,
    is_number,
    labelled_cte,
    number,
    null_if_missing,
)
from aquagrade.water import CSV_HEADERS, LABEL_INPUTS, MEASUREMENTS, RECORD_TYPES

_QUOTE = '"'
_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_PARSE_STATUSES = ("empty", "bad_quoting", "too_long", "short", "complete")
_INDICATORS = "list_filter(['water_body_' || water_body, 'state_name_' || state_name], lambda name: name IS NOT NULL)"


def _cast_field_sql(column_name: str) -> str:
    field_expr = f"fields[list_position(names, '{column_name}')]"
    return {
        "string": null_if_missing(field_expr),
        "double": number(field_expr),
        "int": f"CASE WHEN regexp_full_match({field_expr}, '[0-9]{{1,9}}') THEN TRY_CAST({field_expr} AS INT) END",
    }[RECORD_TYPES[column_name]]


DELIVERED_LINES_CTE = rf"""
bare_lines AS (
  SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
    regexp_replace(CASE WHEN is_header THEN regexp_replace(line_text, '^\x{{FEFF}}', '') ELSE line_text END,
      '\r$', '') AS line
  FROM sample_csv_lines
), split_lines AS (
  SELECT *, CASE WHEN regexp_full_match(line, '{_FIELD}(,{_FIELD})*') THEN list_transform(
    regexp_extract_all(line || ',', '{_FIELD},', 1),
    lambda f: CASE WHEN f[1] = '{_QUOTE}' THEN replace(f[2:-2], '{_QUOTE * 2}', '{_QUOTE}') ELSE f END) END AS fields
  FROM bare_lines
), files AS (
  SELECT *, list_has_all(names, {list(LABEL_INPUTS)}) AS usable
  FROM (
    SELECT *, list_transform(titles, lambda title: MAP {CSV_HEADERS}[title]) AS names
    FROM (SELECT file_id, coalesce(if(line = '', NULL, fields), []) AS titles FROM split_lines WHERE is_header))
), data_lines AS (
  SELECT *, CASE WHEN line = '' THEN 'empty' WHEN fields IS NULL THEN 'bad_quoting'
    WHEN len(fields) > len(titles) THEN 'too_long' WHEN len(fields) < len(titles) THEN 'short'
    ELSE 'complete' END AS kind
  FROM split_lines JOIN files USING (file_id) WHERE NOT is_header
), records AS (
  SELECT file_id, line_no, {", ".join(f"{_cast_field_sql(name)} AS {name}" for name in RECORD_TYPES)}
  FROM data_lines WHERE usable AND kind IN ('short', 'complete')
)"""

CSV_SCAN = f"WITH {DELIVERED_LINES_CTE} SELECT * FROM records"

CSV_FILE_VALIDATION = f"""
WITH {DELIVERED_LINES_CTE}
SELECT file_id, len(titles)::INT AS n_titles,
  list_filter({sorted(RECORD_TYPES)}, lambda name: NOT list_contains(names, name)) AS missing_columns,
  list_filter(titles, lambda title, i: names[i] IS NULL) AS unknown_titles, usable,
  {", ".join(f"count(*) FILTER (kind = '{status}') AS n_{status}" for status in _PARSE_STATUSES)}
FROM files LEFT JOIN (SELECT file_id, kind FROM data_lines) USING (file_id) GROUP BY ALL
"""

CSV_TYPE_INFERENCE = f"""
WITH {DELIVERED_LINES_CTE}, counted AS (
  SELECT file_id, column_no, title, count(line_no) AS n_lines, count({null_if_missing("fields[column_no]")}) AS n_present,
    count(*) FILTER ({is_number("fields[column_no]")}) AS n_numeric,
    count(*) FILTER (regexp_full_match(fields[column_no], '[[:space:]]*[+-]?[0-9]{{1,18}}[[:space:]]*')) AS n_whole
  FROM (SELECT file_id, generate_subscripts(titles, 1)::INT AS column_no, unnest(titles) AS title FROM files)
  LEFT JOIN (SELECT file_id, line_no, fields FROM data_lines WHERE kind IN ('short', 'complete')) USING (file_id)
  GROUP BY ALL)
SELECT file_id, column_no, title,
  CASE WHEN n_present > n_numeric OR n_lines = 0 THEN 'string' WHEN n_whole = n_lines THEN 'bigint'
    ELSE 'double' END AS inferred_type,
  n_lines - n_present AS n_missing, n_numeric, n_present - n_numeric AS n_text
FROM counted
"""

CSV_TO_CLEANED_TABLE = f"""
WITH {DELIVERED_LINES_CTE}, {labelled_cte("records", "samples")}
SELECT file_id, line_no, {", ".join(MEASUREMENTS)}, {_INDICATORS} AS indicators,
  (SELECT count(DISTINCT water_body) + count(DISTINCT state_name) FROM samples)::INT AS n_indicators, water_quality
FROM samples
"""

CLEANED_TABLE_EXPORT = f"""
WITH {SAMPLES_CTE}, {VOCABULARY_CTE}
SELECT sample_id, {", ".join(MEASUREMENTS)}, {_INDICATORS} AS indicators, water_quality,
  (SELECT count(*) + 2 FROM vocabulary)::INT AS n_columns
FROM samples
"""

CLEANED_SCAN = f"""
WITH {SAMPLES_CTE}, {VOCABULARY_CTE}, cells AS (
  SELECT feature_no AS column_no, feature AS column_name, if(category IS NULL, 'double', 'int') AS column_type,
    {feature_value("feature")} AS value
  FROM (SELECT *, unnest((SELECT list(feature) FROM vocabulary)) AS feature FROM samples) r
  JOIN vocabulary USING (feature)
  UNION ALL
  SELECT (SELECT max(feature_no) + 1 FROM vocabulary), 'water_quality', 'int', water_quality FROM samples)
SELECT column_no, column_name, column_type, count(*) AS n_rows, count(*) - count(value) AS n_null,
  min(value) AS min_value, max(value) AS max_value, sum(value) AS total
FROM cells GROUP BY ALL
"""

CLEANED_TABLE_UPSERT = f"""
WITH {SAMPLES_CTE}, {labelled_cte("sample_revisions", "revisions")}, winners AS (
  SELECT * FROM (SELECT * FROM revisions UNION ALL BY NAME SELECT * FROM samples)
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1)
SELECT sample_id, revision_id, {INPUT_COLUMNS}, water_quality, previous_quality
FROM winners LEFT JOIN (SELECT sample_id, water_quality AS previous_quality FROM samples) USING (sample_id)
"""
