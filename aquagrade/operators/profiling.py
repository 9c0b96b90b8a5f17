"""Data profiling for raw columns: non-numeric values and cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.literals import quoted
from aquagrade.functions.parsing import is_missing, is_number, null_if_missing
from aquagrade.operators.cleaning import is_below_detection
from aquagrade.runtime import create_small_dataframe

# 2^14 HyperLogLog registers give distinct counts a relative standard error of about 0.8%.
SKETCH_BITS = 14


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Count missing, numeric and non-numeric values per string column, and find the most frequent non-numeric value.

    Values are classified first, so only text that is neither missing nor numeric is grouped by distinct value.
    """
    columns = [name for name, data_type in df.dtypes if data_type == "string"]
    kind_sql = f"CASE WHEN {is_missing('cell')} THEN 'missing' WHEN {is_number('cell')} THEN 'number' ELSE 'text' END"
    counts_df = (
        df.unpivot([], [quoted(name) for name in columns], "column_name", "cell")
        .withColumn("kind", F.expr(kind_sql))
        .groupBy("column_name", "kind", F.expr("IF(kind = 'text', cell, NULL) AS text"))
        .agg(F.expr("count(*) AS n"))
    )
    zero_counts_df = create_small_dataframe(
        df.sparkSession,
        [(name, "missing", None, 0) for name in columns],
        counts_df.schema,
    )
    all_counts_df = counts_df.union(zero_counts_df)
    return all_counts_df.groupBy("column_name").agg(
        F.expr("sum(IF(kind = 'missing', n, 0)) AS n_missing"),
        F.expr("sum(IF(kind = 'number', n, 0)) AS n_numeric"),
        F.expr("sum(IF(kind = 'text', n, 0)) AS n_non_numeric"),
        F.expr(f"sum(IF({is_below_detection('text')}, n, 0)) AS n_bdl"),
        F.expr("bool_or(kind = 'text') AS is_text"),
        F.expr(
            "min_by(text, struct(-n, text)) FILTER (WHERE kind = 'text') AS top_text"
        ),
    )


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-missing count and a HyperLogLog distinct count estimate for each column."""
    normalised_df = df.selectExpr(
        *(
            f"{null_if_missing(f'string({name})')} AS {name}"
            for name in map(quoted, columns)
        )
    )
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"count({quoted(name)}) AS n_present"),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg({quoted(name)}, {SKETCH_BITS})) AS n_distinct"
            ),
        )
        for name in columns
    ]
    return normalised_df.agg(F.array(*summaries).alias("summaries")).selectExpr(
        "inline(summaries) AS (column_name, n_present, n_distinct)"
    )
