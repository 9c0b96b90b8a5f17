"""Convert raw records to model inputs. Cleaning never drops a sample or imputes a missing value."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from aquagrade.functions.literals import double, quoted
from aquagrade.functions.numeric import finite_or_null
from aquagrade.functions.parsing import to_number, null_if_missing
from aquagrade.water import (
    BELOW_DETECTION,
    CATEGORIES,
    DETECTION_LIMITS,
    MEASUREMENTS,
    READING_KEY,
    SAMPLE_KEY,
)


class FeatureColumns(NamedTuple):
    """A model's input columns: numeric measurements, then categorical columns to be encoded."""

    measurements: Sequence[str] = MEASUREMENTS
    categories: Sequence[str] = CATEGORIES

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.measurements, *self.categories)

    @classmethod
    def union(cls, feature_sets: Iterable["FeatureColumns"]) -> "FeatureColumns":
        """Merge the feature sets, raising ValueError if a column is used as both numeric and categorical."""
        merged = cls(
            *(
                tuple(dict.fromkeys(name for names in lists for name in names))
                for lists in zip(*feature_sets)
            )
        )
        if conflicts := set(merged.measurements) & set(merged.categories):
            raise ValueError(
                f"Chosen both as numbers and as categories: {', '.join(sorted(conflicts))}"
            )
        return merged


def require_columns(rows: DataFrame, columns: Sequence[str]) -> None:
    """Raise a ValueError listing any required columns that are missing."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}")


def get_existing_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns that exist in the DataFrame, in the order given."""
    return [name for name in columns if name in rows.columns]


def is_below_detection(column: str) -> str:
    """Build a null-safe SQL predicate for an exact match with the below-detection marker."""
    return f"({quoted(column)} <=> '{BELOW_DETECTION}')"


def _parse_number_sql(
    column: str, data_type: str, detection_limit: float | None
) -> str:
    if data_type != "string":
        return f"nanvl(double({quoted(column)}), NULL)"
    number_sql = to_number(quoted(column))
    if detection_limit is None:
        return number_sql
    return (
        f"IF({is_below_detection(column)}, {double(detection_limit / 2)}, {number_sql})"
    )


def parse_numeric_columns(
    rows: DataFrame,
    columns: Sequence[str],
    detection_limits: Mapping[str, float] = DETECTION_LIMITS,
) -> DataFrame:
    """Parse the columns as doubles, converting NaN and unparseable values to null.

    If a column has a detection limit, the below-detection marker is replaced with half of that limit.
    """
    require_columns(rows, columns)
    return rows.selectExpr(
        *(
            (
                f"{_parse_number_sql(name, data_type, detection_limits.get(name))} AS {quoted(name)}"
                if name in columns
                else quoted(name)
            )
            for name, data_type in rows.dtypes
        )
    )


def model_inputs(
    rows: DataFrame,
    keep: Sequence[str] = SAMPLE_KEY,
    measurements: Sequence[str] = MEASUREMENTS,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Select `keep`, the categories and the measurements from raw records. Non-finite measurements become null.

    All other columns are dropped, in particular the laboratory values that would leak the label. Categories
    keep their exact spelling. Feature columns missing from the input are skipped.
    """
    measurements = get_existing_columns(rows, measurements)
    return parse_numeric_columns(rows, measurements).selectExpr(
        *map(quoted, keep),
        *(
            f"{null_if_missing(f'string({name})')} AS {name}"
            for name in map(quoted, get_existing_columns(rows, categories))
        ),
        *(f"{finite_or_null(name)} AS {name}" for name in map(quoted, measurements)),
    )


def deduplicate_readings(
    readings_df: DataFrame, keep: Sequence[str] = READING_KEY
) -> DataFrame:
    """Convert field readings to model inputs and drop the exact duplicates that kits send."""
    return model_inputs(readings_df, keep).distinct()
