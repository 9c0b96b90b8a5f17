"""Detect CSV records with multiline quoted fields without scanning each file sequentially.

A quote opens a quoted field only at the start of the field. Each line is evaluated for both possible starting states,
outside or inside quotes. That makes it a transition that sets, preserves or toggles the state, so running totals over
the lines containing a quote give every line's actual state while files stay split across tasks.

A multiline quoted field must close just before a comma or the end of a line. If the next quote is anywhere else, or
there is none, the record is truncated: its first line stays malformed, and the following lines are parsed separately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.csv_fields import (
    CLOSES_RECORD_PATTERN,
    OPENS_FIELD_PATTERN,
    STAYS_OPEN_PATTERN,
)
from aquagrade.operators.ordering import add_running_totals
from aquagrade.runtime import checkpoint_dataframe

_FILE, _LINE = ["file_id"], ["line_no"]


def find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the line range (file_id, first_no, last_no) of each multiline record, regardless of its length."""
    transitions = lines.filter("""contains(line_text, '"')""").selectExpr(
        *_FILE,
        *_LINE,
        f"line_text RLIKE r'{OPENS_FIELD_PATTERN}' AS opens",
        f"line_text RLIKE r'{CLOSES_RECORD_PATTERN}' AS closes",
        f"line_text RLIKE r'{STAYS_OPEN_PATTERN}' AS stays",
    )
    transitions = checkpoint_dataframe(transitions)
    group_sizes = [
        transitions.groupBy(*_FILE).count().agg(F.max("count")).first()[0] or 0
    ]

    def accumulate_by_file(
        df: DataFrame, totals: dict[str, str], preceding: dict[str, str]
    ) -> DataFrame:
        return add_running_totals(
            df, _FILE, _LINE, totals, group_sizes, preceding=preceding
        ).drop("slice")

    toggles_state = "(opens AND closes)"
    preserves_state = "(NOT opens AND stays)"
    transitions = accumulate_by_file(
        transitions.filter(f"NOT {preserves_state}"),
        {"n_flips": f"int({toggles_state})"},
        {},
    )
    transitions = accumulate_by_file(
        transitions,
        {},
        {"last_set": f"IF({toggles_state}, NULL, int(opens) + n_flips)"},
    )
    transitions = transitions.withColumn(
        "inside",
        F.expr(f"(coalesce(last_set, 0) + n_flips - int({toggles_state})) % 2 = 1"),
    )
    transitions = accumulate_by_file(
        transitions,
        {},
        {"first_no": "IF(opens AND NOT (inside AND (closes OR stays)), line_no, NULL)"},
    )
    return checkpoint_dataframe(
        transitions.filter("inside AND closes").selectExpr(
            *_FILE, "first_no", "line_no AS last_no"
        )
    )


def merge_multiline_records(lines: DataFrame, multiline_ranges: DataFrame) -> DataFrame:
    """Merge each range from `find_multiline_records` into a single row, keyed by its first line number."""
    line_keys = multiline_ranges.selectExpr(
        *_FILE, "first_no", "explode(sequence(first_no, last_no)) AS line_no"
    )
    sorted_lines = "sort_array(collect_list(struct(line_no, line_text))).line_text"
    lines_by_record = lines.join(line_keys, _FILE + _LINE).groupBy(*_FILE, "first_no")
    merged_df = lines_by_record.agg(F.expr(f"array_join({sorted_lines}, char(10))"))
    return (
        lines.join(line_keys, _FILE + _LINE, "left_anti")
        .select(*_FILE, *_LINE, "line_text")
        .union(merged_df)
    )
