"""Helpers for unpivoting, null-safe joins and skew-tolerant lookup joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.literals import quoted

# Maximum row count for broadcasting a fixed-width lookup table (tens of megabytes).
BROADCAST_ROWS = 250_000


def unpivot_features(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into (`keep`, feature, value) rows, dropping null values."""
    long_df = df.unpivot(
        list(keep), [quoted(name) for name in columns], "feature", "value"
    )
    return long_df.filter("value IS NOT NULL")


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on `keys`, treating nulls as equal, as `groupBy` does."""
    key_aliases = {name: f"_group_{i}" for i, name in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in key_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), F.expr(join_condition)
    ).drop(*key_aliases.values())


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    """Join a lookup table with one fixed-width row per key, handling skewed join keys.

    `lookup_df` is counted, so materialize it first. A small lookup is broadcast. Otherwise `salt` spreads
    each key's rows across tasks, and each lookup row is replicated only for the salts that occur with its key.
    """
    if lookup_df.count() <= BROADCAST_ROWS:
        return null_safe_join(df, F.broadcast(lookup_df), keys)
    salted_df = df.withColumn("_salt", salt)
    salted_lookup_df = null_safe_join(
        salted_df.select(*keys, "_salt").distinct(), lookup_df, keys
    )
    return null_safe_join(salted_df, salted_lookup_df, [*keys, "_salt"]).drop("_salt")
