"""Helpers for building small DataFrames of synthetic samples."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aquagrade.runtime import create_small_dataframe
from aquagrade.sources.tables import SCHEMAS
from aquagrade.water import CATEGORIES, LABEL, MEASUREMENTS

LABELLED_SCHEMA = ", ".join(
    [
        "sample_id bigint",
        f"{LABEL} int",
        *(f"{c} string" for c in CATEGORIES),
        *(f"{m} double" for m in MEASUREMENTS),
    ]
)
DRINKABLE = {
    "ph_min": 7.0,
    "ph_max": 8.0,
    "do_min": "7",
    "bod_max": "1",
    "coliform_max": "10",
}
TREATABLE = DRINKABLE | {"coliform_max": "500"}
POLLUTED = DRINKABLE | {"do_min": "1"}
HEADER = "pH - Min,pH - Max,Dissolved - Min,BOD (mg/L) - Max,Total Coliform (MPN/100ml) - Max,Type Water Body"


def make_df(spark: SparkSession, records: Iterable[dict], schema: str) -> DataFrame:
    """Build a DataFrame from records. Missing columns default to null, and `sample_id` to the zero-based row index."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    indexed = ({"sample_id": index} | record for index, record in enumerate(records))
    return create_small_dataframe(
        spark,
        [[record.get(name) for name in struct.names] for record in indexed],
        struct,
    )


def make_raw_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return make_df(spark, records, "water_samples")


def make_labelled_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return make_df(spark, ({LABEL: 0} | record for record in records), LABELLED_SCHEMA)
