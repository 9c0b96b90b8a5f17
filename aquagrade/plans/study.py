"""End-to-end study pipeline: builds the cleaned table, model results and exploration tables from CSV deliveries."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.plans.evaluation import Tables
from aquagrade.plans.exploration import run_exploration
from aquagrade.plans.ingest import ingest_records, get_cleaned_location
from aquagrade.plans.modelling import ModellingSettings, run_modelling
from aquagrade.runtime import collect_bounded, create_small_dataframe
from aquagrade.sources.cleaned import read_cleaned_table
from aquagrade.sources.deliveries import LINE_KEY

FIGURES = tuple(f"figure_{number}" for number in range(1, 8))
_TRAINING_SET_OUTPUTS = ("cv_full", "cv_reduced", "attributions", "importance")


def _count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    names_df = reduce(
        DataFrame.union,
        (df.select(F.lit(name).alias("name")) for name, df in tables.items()),
    )
    return dict.fromkeys(tables, 0) | dict(
        collect_bounded(names_df.groupBy("name").count(), len(tables), "tables")
    )


@dataclass(frozen=True)
class Study:
    """A study's outputs as read from storage."""

    cleaned: DataFrame
    models: Mapping[str, Tables]
    figures: Tables

    def manifest(self, model_name: str) -> DataFrame:
        """Return the stage, input record count and row count of each output."""
        model_tables = self.models[model_name]
        row_counts = _count_rows(
            {"cleaned": self.cleaned}
            | model_tables
            | {name: self.figures[name] for name in FIGURES}
        )
        n_total = row_counts["cleaned"]
        n_test = row_counts["predictions_full"]
        entries = [
            ("cleaned", "model", n_total),
            *(
                (
                    name,
                    "model",
                    n_total - n_test if name in _TRAINING_SET_OUTPUTS else n_test,
                )
                for name in model_tables
            ),
            *((name, "explore", n_total) for name in FIGURES),
        ]
        return create_small_dataframe(
            self.cleaned.sparkSession,
            [
                (name, stage, n_records, row_counts[name])
                for name, stage, n_records in entries
            ],
            "output_name string, stage string, n_records bigint, n_rows bigint",
        )


def run_study(
    lines_df: DataFrame,
    output_dir: str,
    settings: ModellingSettings = ModellingSettings(),
    multiline: bool = False,
) -> Study:
    """Run modelling on a delivery's records, then exploration on the resulting cleaned table.

    Safe to rerun after a failure at any point: each stage commits its outputs atomically.
    """
    spark = lines_df.sparkSession
    records_df = ingest_records(
        lines_df, output_dir, settings.record_columns, multiline
    )
    models = run_modelling(records_df, output_dir, LINE_KEY, settings)
    figures = run_exploration(spark, output_dir)
    return Study(
        read_cleaned_table(spark, get_cleaned_location(output_dir)), models, figures
    )
