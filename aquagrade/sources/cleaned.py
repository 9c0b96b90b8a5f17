"""The cleaned table: a wide CSV table of measurements, one-hot columns and the quality class, with nulls preserved."""

import csv
import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquagrade.operators.encoding import (
    Feature,
    Vocabulary,
    alias_columns_by_position,
    fit_vocabulary,
    encode_one_hot,
    align_to_columns,
)
from aquagrade.runtime import in_own_session
from aquagrade.sources.files import find_data_file, open_text, write_text
from aquagrade.sources.tables import CSV_OPTIONS
from aquagrade.sources.versions import VersionedFolder
from aquagrade.water import CATEGORIES, LABEL, MEASUREMENTS, SAMPLE_KEY

DELIVERY_COLUMN = "delivery"
_MANIFEST = "_deliveries.json"


def _is_feature(name: str) -> bool:
    return name in MEASUREMENTS or Feature.named(name).is_indicator


def _get_column_type(name: str) -> str:
    if name in MEASUREMENTS:
        return "double"
    return "int" if name == LABEL or _is_feature(name) else "bigint"


def _write_encoded_csv(
    samples: DataFrame, vocabulary: Vocabulary, key: Sequence[str], path: str
) -> None:
    encoded_df = encode_one_hot(samples, vocabulary, before=key, after=[LABEL])
    # Without case sensitivity, the writer rejects categories that differ only in case as duplicate columns.
    with in_own_session(
        alias_columns_by_position(encoded_df)[0], {"spark.sql.caseSensitive": "true"}
    ) as df:
        df.toDF(*encoded_df.columns).write.options(**CSV_OPTIONS).csv(path)


def _read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    with open_text(spark, find_data_file(spark, path)) as csv_file:
        return tuple(next(csv.reader(csv_file)))


def _read(
    spark: SparkSession, paths: Sequence[str], header: Sequence[str]
) -> DataFrame:
    """Read CSV files that share a header, using positional column names."""
    schema = ", ".join(
        f"_{index} {_get_column_type(name)}" for index, name in enumerate(header)
    )
    # Files stay splittable unless a column name in the header contains a line break.
    has_multiline_header = any("\n" in name or "\r" in name for name in header)
    return spark.read.options(**CSV_OPTIONS).csv(
        list(paths), schema, multiLine=has_multiline_header, lineSep="\n"
    )


def write_cleaned_table(
    samples: DataFrame, location: str, key: Sequence[str] = SAMPLE_KEY
) -> None:
    """One-hot encode and write labelled inputs, replacing any existing table. Key columns must be integers."""
    with VersionedFolder(samples.sparkSession, location).new_version() as path:
        _write_encoded_csv(samples, fit_vocabulary(samples), key, path)


def read_cleaned_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the cleaned table, deriving its schema from the header. Raises if the table does not exist."""
    path = VersionedFolder(spark, location).latest()
    header = _read_header(spark, path)
    return _read(spark, [path], header).toDF(*header)


class IncrementalCleanedTable:
    """A cleaned table built incrementally from named deliveries.

    Each delivery is written once, with the one-hot columns known at that time. Existing files are never rewritten:
    columns added later are filled with zeros on read. Reusing a delivery name replaces that delivery.

    Each delivery is committed with a manifest of all current deliveries. Schema evolution is additive, so deliveries
    with the same feature count share a header, and a reader opens only one header per layout.
    """

    def __init__(
        self, spark: SparkSession, location: str, key: Sequence[str] = SAMPLE_KEY
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, location)
        self._key = tuple(key)

    def _manifest(self) -> dict[str, dict]:
        """Load the latest manifest, which maps each delivery name to its relative `folder` and `n_features`."""
        versions = self._folder.versions()
        if not versions:
            return {}
        with open_text(
            self._spark, f"{versions[max(versions)]}/{_MANIFEST}"
        ) as manifest_file:
            return json.load(manifest_file)

    def _paths_by_layout(self, manifest: Mapping[str, dict]) -> list[list[str]]:
        """Group delivery paths by shared header, in ascending order of feature count."""
        paths = defaultdict(list)
        for delivery in manifest.values():
            paths[delivery["n_features"]].append(
                f"{self._folder.path}/{delivery['folder']}"
            )
        return [paths[n_features] for n_features in sorted(paths)]

    def deliver(self, name: str, samples: DataFrame) -> None:
        """Write labelled inputs as a delivery. `name` may contain letters, digits, dots, dashes and underscores."""
        if not re.fullmatch(r"[\w.-]+", name, re.ASCII):
            raise ValueError(f"Not a valid delivery name: {name!r}")
        manifest = self._manifest()
        widest_header = (
            _read_header(self._spark, self._paths_by_layout(manifest)[-1][0])
            if manifest
            else ()
        )
        features = [
            *map(Feature.named, filter(_is_feature, widest_header)),
            *fit_vocabulary(samples).features,
        ]
        vocabulary = Vocabulary.in_order(features, MEASUREMENTS + CATEGORIES)
        with self._folder.new_version() as version_path:
            path = f"{version_path}/{DELIVERY_COLUMN}-{name}"
            _write_encoded_csv(samples, vocabulary, self._key, path)
            relative_path = path.removeprefix(f"{self._folder.path}/")
            manifest[name] = {
                "folder": relative_path,
                "n_features": len(vocabulary.features),
            }
            write_text(self._spark, f"{version_path}/{_MANIFEST}", json.dumps(manifest))

    def read(self) -> DataFrame:
        """Read all deliveries aligned to the widest schema, with the `delivery` name as the last column."""
        paths_by_header = {
            _read_header(self._spark, paths[0]): paths
            for paths in self._paths_by_layout(self._manifest())
        }
        if not paths_by_header:
            raise FileNotFoundError(
                f"Nothing has been delivered to {self._folder.path}"
            )
        columns = [*max(paths_by_header, key=len), DELIVERY_COLUMN]
        delivery_name = F.expr(
            f"substring(split_part(_metadata.file_path, '/', -2), {len(DELIVERY_COLUMN) + 2})"
        )
        aligned_dfs = [
            align_to_columns(
                _read(self._spark, paths, header)
                .select("*", delivery_name)
                .toDF(*header, DELIVERY_COLUMN),
                columns,
            )
            for header, paths in paths_by_header.items()
        ]
        return reduce(
            DataFrame.union, (alias_columns_by_position(df)[0] for df in aligned_dfs)
        ).toDF(*columns)
