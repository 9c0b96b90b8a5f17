"""Feature vocabularies and one-hot encoding and decoding.

Categories are passed between steps as integer codes and expanded into indicator columns or arrays only
when an output requires them. Categories may differ only in case, which Spark's name resolution ignores
by default, so columns of wide tables are always referenced by position.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.literals import array_literal, double, quoted
from aquagrade.functions.numeric import total, utc_date
from aquagrade.operators.cleaning import get_existing_columns, require_columns
from aquagrade.operators.reshape import unpivot_features
from aquagrade.runtime import (
    checkpoint_dataframe,
    collect_bounded,
    create_small_dataframe,
)
from aquagrade.water import CATEGORIES, MEASUREMENTS

# Each category becomes a column and a feature in every model, so higher cardinality is treated as an error.
MAX_CATEGORIES = 20_000
LOCATOR_FIELDS = "_column: int, _code: double, _fill: double"


class Feature(NamedTuple):
    """A numeric measurement, or the 0/1 indicator for one category of a column."""

    column: str
    category: str | None = None

    @property
    def is_indicator(self) -> bool:
        return self.category is not None

    @property
    def name(self) -> str:
        return f"{self.column}_{self.category}" if self.is_indicator else self.column

    @classmethod
    def named(cls, name: str, categories: Sequence[str] = CATEGORIES) -> "Feature":
        """Parse a feature name into its source column and optional category."""
        for column in categories:
            if name.startswith(f"{column}_"):
                return cls(column, name.removeprefix(f"{column}_"))
        return cls(name)


class Vocabulary:
    """An ordered list of features with an integer code for each category."""

    def __init__(self, features: Iterable[Feature]):
        self.features = tuple(dict.fromkeys(features))
        self.columns = tuple(dict.fromkeys(feature.column for feature in self.features))
        self.categories: dict[str, list[str]] = {}
        self.codes: dict[Feature, int] = {}
        for feature in self.features:
            if feature.is_indicator:
                self.categories.setdefault(feature.column, []).append(feature.category)
                self.codes[feature] = len(self.categories[feature.column])

    @classmethod
    def in_order(
        cls, features: Iterable[Feature], columns: Sequence[str]
    ) -> "Vocabulary":
        """Build a vocabulary sorted by position in `columns`, then by category in code-point order."""
        return cls(
            sorted(
                set(features), key=lambda f: (columns.index(f.column), f.category or "")
            )
        )

    def select(self, requested: Iterable[Feature] | None) -> "Vocabulary":
        """Select the requested features in the given order, skipping unknown ones; `None` keeps all."""
        known = set(self.features)
        return (
            self
            if requested is None
            else Vocabulary(feature for feature in requested if feature in known)
        )

    def code_of(self, column: str) -> Column:
        """Return the 1-based category index, 0 for an unseen category, or null for a missing value."""
        known_categories = array_literal(
            self.categories.get(column, []), "array<string>"
        )
        return F.array_position(known_categories, F.col(quoted(column)))

    def coded(self, df: DataFrame) -> dict[str, Column]:
        """Return a numeric expression for each source column. Columns absent from `df` default to 0."""

        def encode_column(column: str) -> Column:
            if column not in df.columns:
                return F.lit(0.0)
            return (
                self.code_of(column)
                if column in self.categories
                else F.col(quoted(column))
            )

        return {column: encode_column(column) for column in self.columns}

    def coded_array(self, df: DataFrame, *extra_columns: str) -> Column:
        """Assemble the encoded source columns, followed by `extra_columns`, into an array of doubles."""
        elements = [*self.coded(df).values(), *map(F.col, extra_columns)]
        return F.array(*elements).cast("array<double>")

    def value_of(self, feature: Feature, fill: float | None = None) -> str:
        """Return SQL for the feature's value over encoded columns, replacing null measurements with `fill` if set."""
        column = quoted(feature.column)
        if feature.is_indicator:
            return f"int({column} <=> {self.codes[feature]})"
        return column if fill is None else f"coalesce({column}, {double(fill)})"

    def locator(self, feature: Feature, fill: float) -> dict:
        """Return a lookup entry with schema `LOCATOR_FIELDS` that locates the feature in `coded_array`."""
        return {
            "_column": self.columns.index(feature.column),
            "_code": self.codes.get(feature),
            "_fill": fill,
        }


def get_feature_value(
    encoded_array: Column, column_index: Column, code: Column, fill: Column
) -> Column:
    """Return the model input for the feature identified by the fields of a `Vocabulary.locator` entry."""
    value = F.get(encoded_array, column_index)
    return F.when(code.isNull(), F.coalesce(value, fill)).otherwise(
        value.eqNullSafe(code).cast("double")
    )


def fit_vocabulary(
    df: DataFrame,
    measurements: Sequence[str] = MEASUREMENTS,
    categories: Sequence[str] = CATEGORIES,
) -> Vocabulary:
    """Build a vocabulary of the measurements followed by an indicator for every observed category, however rare."""
    measurements, categories = get_existing_columns(
        df, measurements
    ), get_existing_columns(df, categories)
    features = [Feature(name) for name in measurements]
    if categories:
        category_rows = collect_bounded(
            unpivot_features(df, categories).distinct(), MAX_CATEGORIES, "categories"
        )
        features += [Feature(*row) for row in category_rows]
    return Vocabulary.in_order(features, measurements + categories)


def describe_vocabulary(
    df: DataFrame,
    measurements: Sequence[str] = MEASUREMENTS,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Return the vocabulary as a DataFrame, with the number of rows that have each measurement or category."""
    presence_df = df.selectExpr(
        *(
            f"IF({name} IS NULL, NULL, '') AS {name}"
            for name in map(quoted, measurements)
        ),
        *map(quoted, categories),
    )
    counts_df = (
        unpivot_features(presence_df, presence_df.columns)
        .groupBy("feature", "value")
        .count()
    )
    row_counts = {Feature(name): 0 for name in measurements}
    for column, value, n in collect_bounded(
        counts_df, MAX_CATEGORIES + len(measurements), "features"
    ):
        row_counts[Feature(column, value if column in categories else None)] = n
    features = Vocabulary.in_order(row_counts, presence_df.columns).features
    return create_small_dataframe(
        df.sparkSession,
        [
            (index, f.name, f.column, f.category, row_counts[f])
            for index, f in enumerate(features, start=1)
        ],
        "feature_no int, feature string, source_column string, category string, n_rows bigint",
    )


def encode_one_hot(
    df: DataFrame,
    vocabulary: Vocabulary,
    before: Sequence[str] = (),
    after: Sequence[str] = (),
) -> DataFrame:
    """One-hot encode into a wide table: the `before` columns, one column per feature, then the `after` columns."""
    feature_exprs = [vocabulary.value_of(feature) for feature in vocabulary.features]
    return (
        df.withColumns(vocabulary.coded(df))
        .selectExpr(*map(quoted, before), *feature_exprs, *map(quoted, after))
        .toDF(*before, *(feature.name for feature in vocabulary.features), *after)
    )


def _feature_array_sql(
    vocabulary: Vocabulary, features: Iterable[Feature], element_type: str
) -> str:
    return f"CAST(array({', '.join(map(vocabulary.value_of, features))}) AS array<{element_type}>)"


def encode_indicator_arrays(
    df: DataFrame, vocabulary: Vocabulary, columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Replace each categorical column with a one-hot array; a missing category encodes as all zeros."""
    indicator_arrays = {
        column: F.expr(
            _feature_array_sql(
                vocabulary, (f for f in vocabulary.codes if f.column == column), "int"
            )
        )
        for column in columns
    }
    return df.withColumns(vocabulary.coded(df)).withColumns(indicator_arrays)


def align_to_vocabulary(
    df: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str],
    categories: Sequence[str] = CATEGORIES,
    strict: bool = False,
) -> DataFrame:
    """Return the `keep` columns, `feature_values` in vocabulary order, and the unseen category count `n_unseen`.

    Columns outside the vocabulary are dropped. A vocabulary column absent from `df` defaults to 0, or
    raises an error if `strict` is set.
    """
    if strict:
        require_columns(df, vocabulary.columns)
    categories = get_existing_columns(df, categories)
    unfitted_codes = {
        name: vocabulary.code_of(name)
        for name in categories
        if name not in vocabulary.columns
    }
    return df.withColumns(vocabulary.coded(df) | unfitted_codes).selectExpr(
        *map(quoted, keep),
        f"{_feature_array_sql(vocabulary, vocabulary.features, 'double')} AS feature_values",
        f"{total(f'int({quoted(name)} <=> 0)' for name in categories)} AS n_unseen",
    )


def alias_columns_by_position(wide_df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return the DataFrame with unambiguous positional column names, and a mapping from old to new names."""
    aliases = {name: f"_{index}" for index, name in enumerate(wide_df.columns)}
    return wide_df.toDF(*aliases.values()), aliases


def align_to_columns(
    wide_df: DataFrame, columns: Sequence[str], categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Align a wide table to `columns`, filling absent indicators with 0 and other absent columns with null."""
    aliased_df, aliases = alias_columns_by_position(wide_df)
    defaults = {
        name: "0" if Feature.named(name, categories).is_indicator else "NULL"
        for name in columns
    }
    return aliased_df.selectExpr(
        *(aliases.get(name, defaults[name]) for name in columns)
    ).toDF(*columns)


def decode(wide_df: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Decode each group of one-hot columns into its category and a `<column>_known` flag.

    The category is the argmax of the indicators, with ties going to the first. An all-zero row therefore
    decodes to the first category, and only `<column>_known` distinguishes it from a real match.
    """
    aliased_df, aliases = alias_columns_by_position(wide_df)
    features = {
        Feature.named(name, categories): alias for name, alias in aliases.items()
    }
    columns = [
        F.col(alias).alias(f.name)
        for f, alias in features.items()
        if not f.is_indicator
    ]
    for column in categories:
        indicators = {
            f.category: alias
            for f, alias in features.items()
            if f.is_indicator and f.column == column
        }
        flags = f"CAST(array({', '.join(indicators.values())}) AS array<int>)"
        argmax_index = F.expr(f"int(array_position({flags}, array_max({flags}))) - 1")
        columns += [
            F.get(array_literal(list(indicators), "array<string>"), argmax_index).alias(
                column
            ),
            F.expr(f"array_max({flags}) <=> 1").alias(f"{column}_known"),
        ]
    return aliased_df.select(*columns)


def find_unseen_categories(
    readings: DataFrame,
    training_df: DataFrame,
    arrival_column: str,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Return categories absent from the training data, with their frequency and first-seen UTC date.

    Expects deduplicated readings. Both sides are reduced to distinct categories before the join, and nothing
    is collected to the driver.
    """
    category_stats_df = (
        readings.unpivot(
            [arrival_column], [quoted(name) for name in categories], "feature", "value"
        )
        .groupBy("feature", "value")
        .agg(
            F.expr("count(*) AS n_readings"),
            F.min(arrival_column).alias("first_arrival"),
        )
    )
    counts_df = checkpoint_dataframe(category_stats_df)
    total_readings = (
        counts_df.filter(F.col("feature") == categories[0])
        .agg(F.sum("n_readings"))
        .scalar()
    )
    known_categories_df = unpivot_features(training_df, categories).distinct()
    return (
        counts_df.filter("value IS NOT NULL")
        .join(known_categories_df, ["feature", "value"], "left_anti")
        .select(
            F.expr("feature AS source_column"),
            F.expr("value AS category"),
            "n_readings",
            (F.col("n_readings") / total_readings).alias("share"),
            F.expr(f"{utc_date('first_arrival')} AS first_seen"),
        )
    )
