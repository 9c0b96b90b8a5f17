"""Parse delivered CSV files, which may have different column layouts and malformed records.

A delivery is a table of lines: (file_id, line_no, line_text). A file's lowest-numbered line is its header. Only
line numbers are grouped by file. Data lines are parsed without being grouped, so a very large file is spread
across tasks like any other data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.csv_fields import (
    split_fields,
    unescape,
    strip_byte_order_mark,
    strip_carriage_return,
)
from aquagrade.functions.literals import with_optimizer_barrier, array_literal
from aquagrade.functions.parsing import (
    is_missing,
    is_number,
    is_integer,
    to_number,
    to_year,
    null_if_missing,
)
from aquagrade.operators.reshape import join_lookup
from aquagrade.runtime import checkpoint_dataframe, repartition_small_scan
from aquagrade.sources.wrapped_records import (
    find_multiline_records,
    merge_multiline_records,
)
from aquagrade.water import CSV_HEADERS, LABEL_INPUTS, RECORD_COLUMNS, RECORD_TYPES

LINE_KEY = ("file_id", "line_no")
# Parse statuses of a data line, in priority order: the first match applies.
PARSE_STATUSES = ("empty", "bad_quoting", "too_long", "short", "complete")
# Consecutive lines per join salt value, used when there are too many files to broadcast their layouts.
LINES_PER_RUN = 100_000

_IS_PARSEABLE = "condition IN ('short', 'complete')"
_PARSERS_BY_TYPE = {"string": str, "double": to_number, "int": to_year}


def _extract_headers(lines: DataFrame, multiline_ranges: DataFrame | None) -> DataFrame:
    """Return (file_id, header_no, header), reading line text only up to the highest header line number."""
    header_keys = checkpoint_dataframe(
        lines.groupBy("file_id").agg(F.expr("min(line_no) AS line_no"))
    )
    max_header_no = header_keys.agg(F.max("line_no")).first()[0]
    if multiline_ranges is None:
        candidates = lines.filter(F.col("line_no") <= max_header_no)
    else:
        multiline_ranges = multiline_ranges.filter(F.col("first_no") <= max_header_no)
        max_header_no = F.greatest(
            F.lit(max_header_no),
            F.lit(multiline_ranges.agg(F.max("last_no")).first()[0]),
        )
        candidates = merge_multiline_records(
            lines.filter(F.col("line_no") <= max_header_no), multiline_ranges
        )
    return candidates.join(header_keys, list(LINE_KEY)).selectExpr(
        "file_id", "line_no AS header_no", "line_text AS header"
    )


def _parse_header_layouts(headers: DataFrame, loose_quotes: bool) -> DataFrame:
    """Parse each header into its `titles` and the zero-based `positions` of the record columns (null if absent)."""
    titles = f"transform({split_fields('header', loose_quotes)}, title -> {unescape('title')})"
    known_titles = [
        {"key": title, "value": column} for title, column in CSV_HEADERS.items()
    ]
    title_to_column = F.map_from_entries(
        array_literal(known_titles, "array<struct<key: string, value: string>>")
    )
    positions = ", ".join(
        f"nullif(int(array_position(columns, '{name}')), 0) - 1"
        for name in RECORD_COLUMNS
    )
    has_label_inputs = " AND ".join(
        f"array_position(columns, '{name}') > 0" for name in LABEL_INPUTS
    )
    return (
        headers.withColumn("header", F.expr(strip_carriage_return("header")))
        .withColumn("header", F.expr(strip_byte_order_mark("header")))
        .withColumn(
            "titles", F.expr(f"coalesce(IF(header = '', NULL, {titles}), array())")
        )
        .withColumn(
            "columns",
            F.transform(
                "titles", lambda title: F.try_element_at(title_to_column, title)
            ),
        )
        .selectExpr(
            "file_id",
            "header_no",
            "titles",
            "columns",
            "size(titles) AS n_titles",
            f"array({positions}) AS positions",
            f"{has_label_inputs} AS usable",
        )
    )


def filter_accepted(outcomes: DataFrame) -> DataFrame:
    """Filter `Delivery.outcomes` to parseable records from files that have all columns needed for labelling."""
    return outcomes.filter("reason IS NULL").drop("reason", "line_text")


def filter_rejected(outcomes: DataFrame) -> DataFrame:
    """Filter `Delivery.outcomes` to rejected lines, with the rejection reason and raw text."""
    return outcomes.filter("reason IS NOT NULL").select(
        *LINE_KEY, "reason", "line_text"
    )


@dataclass(frozen=True)
class Delivery:
    """Parsed CSV files: their layouts, and their data lines split into `fields` with a parse status in `condition`."""

    layouts: DataFrame
    lines: DataFrame

    @classmethod
    def parse(cls, lines: DataFrame, multiline: bool = False) -> "Delivery":
        """Parse numbered CSV lines. By default each line is one record and must follow RFC 4180.

        With `multiline`, spreadsheet-style quoting applies: quoted fields may contain line breaks, and a quote
        that does not start a field is a literal character. A record is then identified by its first line number.
        """
        multiline_ranges = find_multiline_records(lines) if multiline else None
        layouts = checkpoint_dataframe(
            _parse_header_layouts(
                _extract_headers(lines, multiline_ranges), loose_quotes=multiline
            )
        )
        lines_with_layout = join_lookup(
            (
                merge_multiline_records(lines, multiline_ranges)
                if multiline
                else repartition_small_scan(lines, LINE_KEY)
            ),
            layouts.drop("titles", "columns"),
            ["file_id"],
            salt=F.expr(f"line_no DIV {LINES_PER_RUN}"),
        )
        parse_status = (
            "CASE WHEN text = '' THEN 'empty' WHEN fields IS NULL THEN 'bad_quoting'"
            " WHEN size(fields) > n_titles THEN 'too_long' WHEN size(fields) < n_titles THEN 'short'"
            " ELSE 'complete' END"
        )
        data_lines = (
            lines_with_layout.filter("line_no > header_no")
            .withColumn("text", F.expr(strip_carriage_return("line_text")))
            .withColumn(
                "fields",
                F.expr(
                    with_optimizer_barrier(split_fields("text", loose_quotes=multiline))
                ),
            )
            .withColumn("condition", F.expr(parse_status))
        )
        return cls(layouts, data_lines)

    def outcomes(self, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
        """Return each non-empty data line as a typed raw record, or as raw text with a rejection `reason`.

        Materialize the result so each line is parsed once, then split it with `filter_accepted` and `filter_rejected`.
        Missing-value markers, absent columns and missing trailing fields become null.
        """
        reason = (
            "CASE WHEN n_titles = 0 THEN 'broken_header' WHEN NOT usable THEN 'missing_label_column'"
            f" WHEN NOT {_IS_PARSEABLE} THEN condition END"
        )
        positions = ", ".join(
            f"positions[{RECORD_COLUMNS.index(name)}]" for name in columns
        )
        # Use one lambda for all columns; per-column expressions would generate too much code for the JIT compiler.
        cells = f"transform(array({positions}), position -> {unescape(null_if_missing('get(fields, position)'))})"
        validated_df = self.lines.filter("condition != 'empty'").withColumn(
            "reason", F.expr(reason)
        )
        extracted_df = validated_df.withColumn(
            "cells", F.expr(f"IF(reason IS NULL, {cells}, NULL)")
        )
        typed_columns = (
            f"{_PARSERS_BY_TYPE[RECORD_TYPES[name]](f'get(cells, {i})')} AS {name}"
            for i, name in enumerate(columns)
        )
        return extracted_df.selectExpr(
            *LINE_KEY,
            *typed_columns,
            "reason",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
        )

    def file_report(self) -> DataFrame:
        """Report each file's missing columns, unrecognised header names and line counts by parse status."""
        counts = self.lines.groupBy("file_id").agg(
            *(
                F.expr(f"count_if(condition = '{status}') AS n_{status}")
                for status in PARSE_STATUSES
            )
        )
        return self.layouts.join(counts, "file_id", "left").select(
            "file_id",
            "n_titles",
            F.array_except(
                array_literal(sorted(RECORD_COLUMNS), "array<string>"), "columns"
            ).alias("missing_columns"),
            F.expr(
                "filter(titles, (title, i) -> columns[i] IS NULL) AS unknown_titles"
            ),
            "usable",
            *(
                F.expr(f"coalesce(n_{status}, 0) AS n_{status}")
                for status in PARSE_STATUSES
            ),
        )

    def column_types(self) -> DataFrame:
        """Infer a type per file and header position from the parseable lines, with supporting counts.

        A single missing value widens an integer column to `double`, and any non-numeric value makes a column `string`.
        """
        cells = self.lines.filter(_IS_PARSEABLE).selectExpr(
            "file_id", "posexplode(fields) AS (position, cell)"
        )
        cell_type = (
            f"CASE WHEN {is_missing('cell')} THEN 'missing' WHEN {is_integer('cell')} THEN 'whole'"
            f" WHEN {is_number('cell')} THEN 'number' ELSE 'text' END"
        )
        counts = (
            cells.withColumn("kind", F.expr(cell_type))
            .groupBy("file_id", "position")
            .agg(
                F.expr("count(*) AS n_cells"),
                F.expr("count_if(kind = 'whole') AS n_whole"),
                F.expr("count_if(kind IN ('whole', 'number')) AS n_numeric"),
                F.expr("count_if(kind = 'text') AS n_text"),
            )
        )
        titles = self.layouts.selectExpr(
            "file_id", "posexplode(titles) AS (position, title)"
        )
        # Every line has a first field, so the highest cell count among a file's columns equals its line count.
        n_lines = F.expr("max(n_cells) OVER (PARTITION BY file_id)")
        column_stats = (
            titles.join(counts, ["file_id", "position"], "left")
            .fillna(0)
            .withColumn("n_lines", n_lines)
        )
        return column_stats.selectExpr(
            "file_id",
            "position + 1 AS column_no",
            "title",
            "CASE WHEN n_text > 0 OR n_lines = 0 THEN 'string' WHEN n_whole = n_lines THEN 'bigint'"
            " ELSE 'double' END AS inferred_type",
            "n_lines - n_numeric - n_text AS n_missing",
            "n_numeric",
            "n_text",
        )
