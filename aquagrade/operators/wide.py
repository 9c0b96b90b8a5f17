"""Summaries of wide encoded tables with data-dependent schemas."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.literals import array_literal
from aquagrade.operators.encoding import Feature, alias_columns_by_position
from aquagrade.runtime import create_small_dataframe


def _get_indicator_aliases(aliases: dict[str, str]) -> dict[str, str]:
    return {
        name: alias
        for name, alias in aliases.items()
        if Feature.named(name).is_indicator
    }


def list_indicators(wide_df: DataFrame) -> DataFrame:
    """Replace indicator columns with `indicators` (names of those set to 1) and `n_indicators` (number replaced)."""
    aliased_df, aliases = alias_columns_by_position(wide_df)
    indicators = _get_indicator_aliases(aliases)
    names = array_literal(list(indicators), "array<string>")
    active_sql = ", ".join(
        f"IF({alias} = 1, get(_names, {i}), NULL)"
        for i, alias in enumerate(indicators.values())
    )
    return aliased_df.withColumn("_names", names).select(
        *(
            F.col(alias).alias(name)
            for name, alias in aliases.items()
            if name not in indicators
        ),
        F.expr(
            f"array_except(CAST(array({active_sql}) AS array<string>), array(string(NULL))) AS indicators"
        ),
        F.lit(len(indicators)).alias("n_indicators"),
    )


def _unpivot_sql(aliases: Iterable[str], data_type: str) -> str:
    """Build SQL to unpivot columns to (slot, value) rows. Grouping these is faster than hundreds of aggregates."""
    return f"posexplode(CAST(array({', '.join(aliases)}) AS array<{data_type}>)) AS (slot, value)"


def describe_columns(wide_df: DataFrame, leave_out: Sequence[str] = ()) -> DataFrame:
    """Return each numeric column's name, type, row and null counts, min, max and sum, numbered in schema order."""
    aliased_df, aliases = alias_columns_by_position(wide_df)
    column_types = [
        (name, data_type) for name, data_type in wide_df.dtypes if name not in leave_out
    ]
    stats_df = (
        aliased_df.selectExpr(
            _unpivot_sql((aliases[name] for name, _ in column_types), "double")
        )
        .groupBy("slot")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(value IS NULL) AS n_null"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("sum(value) AS total"),
        )
    )
    columns_df = create_small_dataframe(
        wide_df.sparkSession,
        [(i, i + 1, *column) for i, column in enumerate(column_types)],
        "slot int, column_no int, column_name string, column_type string",
    )
    # The statistics have one row per column, so they are small enough to broadcast.
    return (
        columns_df.join(F.broadcast(stats_df), "slot", "left")
        .drop("slot")
        .fillna(0, ["n_rows", "n_null"])
    )


def count_indicators_by_period(wide_df: DataFrame, period_column: str) -> DataFrame:
    """Count ones and zeros per period and indicator. `is_new` flags the first period in which it is set."""
    aliased_df, aliases = alias_columns_by_position(wide_df)
    indicators = _get_indicator_aliases(aliases)
    counts_df = (
        aliased_df.selectExpr(
            f"{aliases[period_column]} AS period",
            _unpivot_sql(indicators.values(), "int"),
        )
        .groupBy("period", "slot")
        .agg(
            F.expr("count_if(value = 1) AS n_ones"),
            F.expr("count_if(value = 0) AS n_zeros"),
        )
    )
    return counts_df.select(
        F.col("period").alias(period_column),
        F.get(array_literal(list(indicators), "array<string>"), "slot").alias(
            "feature"
        ),
        "n_ones",
        "n_zeros",
        F.expr(
            "period <=> min(IF(n_ones > 0, period, NULL)) OVER (PARTITION BY slot) AS is_new"
        ),
    )
