"""Exploration stage: builds the tables for seven figures from the stored cleaned table.

1. samples per class                          5. correlations of the key measurements
2. maximum temperature by class (box plots)   6. dissolved oxygen against maximum temperature
3. class shares by water body                 7. class shares by state
4. pair plot of the key measurements, with density curves on the diagonal
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquagrade.functions.classes import CLASS_SHARE_COLUMNS, class_name
from aquagrade.operators.boxes import (
    compute_box_stats,
    compute_exact_quartiles,
    find_outliers,
)
from aquagrade.operators.density import compute_density_curves
from aquagrade.operators.encoding import decode
from aquagrade.operators.pairs import (
    compute_correlations,
    get_pairwise_points,
    get_scatter_points,
)
from aquagrade.operators.shares import (
    compute_class_totals,
    compute_decoded_class_shares,
)
from aquagrade.plans.evaluation import Tables, store_tables
from aquagrade.plans.ingest import get_cleaned_location
from aquagrade.runtime import checkpoint_dataframe, persisted, create_small_dataframe
from aquagrade.sources.cleaned import read_cleaned_table
from aquagrade.sources.versions import VersionedFolder
from aquagrade.water import CATEGORIES, CLASS_NAMES, KEY_FEATURES, LABEL, MEASUREMENTS

BOX_FEATURE = "temp_max"
SCATTER_FEATURES = ("do_min", "temp_max")


def _read_decoded_samples(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the cleaned table and decode its indicator columns into categories, using null where none is set."""
    decoded_df = decode(read_cleaned_table(spark, get_cleaned_location(output_dir)))
    known_categories = {
        name: F.when(F.col(f"{name}_known"), F.col(name)) for name in CATEGORIES
    }
    return decoded_df.withColumns(known_categories).drop(
        *(f"{name}_known" for name in CATEGORIES)
    )


def _count_samples(df: DataFrame) -> DataFrame:
    """Compute `n_rows` per class, categories and null pattern. Key measurements become true if present, else null."""
    not_null_flags = [
        F.when(F.col(name).isNotNull(), True).alias(name) for name in KEY_FEATURES
    ]
    return checkpoint_dataframe(
        df.groupBy(LABEL, *CATEGORIES, *not_null_flags).agg(
            F.expr("count(*) AS n_rows")
        )
    )


def run_exploration(spark: SparkSession, output_dir: str) -> Tables:
    """Write the figure tables to `<output_dir>/explore`, replacing previous output, and return the stored tables.

    Reads only `<output_dir>/cleaned` and fails if it is missing. The result also includes `figure_4_counts`
    and `figure_6_counts`, which hold pre-aggregated point counts (`n_rows`) for those figures and are not stored.
    """
    with (
        persisted(_read_decoded_samples(spark, output_dir)) as df,
        VersionedFolder(spark, f"{output_dir}/explore").new_version() as folder,
    ):
        key_columns = [
            name
            for name in df.columns
            if name not in (*MEASUREMENTS, *CATEGORIES, LABEL)
        ]
        quartiles = compute_exact_quartiles(df, [BOX_FEATURE])
        counts_df = _count_samples(df)
        figure_builders = {
            "figure_1": lambda: compute_class_totals(counts_df, "n_rows"),
            "figure_2": lambda: compute_box_stats(df, [BOX_FEATURE], quartiles),
            "figure_2_outliers": lambda: find_outliers(
                df, [BOX_FEATURE], quartiles, key_columns
            ),
            "figure_3": lambda: compute_decoded_class_shares(
                counts_df, "water_body", "n_rows"
            ),
            "figure_4": lambda: get_pairwise_points(df, KEY_FEATURES, key_columns),
            "figure_4_densities": lambda: compute_density_curves(df, KEY_FEATURES),
            "figure_5": lambda: compute_correlations(df, KEY_FEATURES),
            "figure_6": lambda: get_scatter_points(df, *SCATTER_FEATURES, key_columns),
            "figure_7": lambda: compute_decoded_class_shares(
                counts_df, "state_name", "n_rows"
            ),
        }
        return store_tables(spark, figure_builders, folder) | {
            "figure_4_counts": get_pairwise_points(
                counts_df, KEY_FEATURES, ["n_rows"]
            ).drop("x", "y"),
            "figure_6_counts": get_scatter_points(
                counts_df, *SCATTER_FEATURES, ["n_rows"]
            ).drop(*SCATTER_FEATURES),
        }


def _unpivot_figure_values(
    df: DataFrame, group_sql: str, columns: Sequence[str]
) -> DataFrame:
    values_df = df.selectExpr(
        f"{group_sql} AS group_name", *(f"double({name}) AS {name}" for name in columns)
    )
    return values_df.unpivot("group_name", list(columns), "item", "value")


def _count_points(
    points_df: DataFrame,
    group_sql: str,
    item_sql: str,
    all_keys: Sequence[tuple[str, str]],
) -> DataFrame:
    counts_df = points_df.selectExpr(
        f"{group_sql} AS group_name", f"{item_sql} AS item", "double(n_rows) AS value"
    )
    zeros_df = create_small_dataframe(
        points_df.sparkSession, [(*key, 0.0) for key in all_keys], counts_df.schema
    )
    return (
        counts_df.union(zeros_df)
        .groupBy("group_name", "item")
        .agg(F.expr("sum(value) AS value"))
    )


def summarise_figures(figures: Tables) -> DataFrame:
    """Return the values shown in the figures as (figure, group_name, item, value) rows.

    Scatter plots are summarised as point counts. Their points are scanned only if precomputed counts are missing.
    """
    pairs_df, scatter_df = (
        figures.get(f"{name}_counts", figures[name].withColumn("n_rows", F.lit(1)))
        for name in ("figure_4", "figure_6")
    )
    pair_keys = [
        (f"{x}:{y}", name)
        for x, y in combinations(KEY_FEATURES, 2)
        for name in CLASS_NAMES.values()
    ]
    box_columns = ("q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")
    summary_dfs = [
        _unpivot_figure_values(figures["figure_1"], "quality_label", ["n"]),
        _unpivot_figure_values(figures["figure_2"], class_name(), box_columns),
        _unpivot_figure_values(
            figures["figure_3"], "water_body", ["n", *CLASS_SHARE_COLUMNS]
        ),
        _count_points(
            pairs_df, "concat(x_feature, ':', y_feature)", "quality_label", pair_keys
        ),
        figures["figure_5"].select("x_feature", "y_feature", "r"),
        _count_points(
            scatter_df,
            "quality_label",
            "'n'",
            [(name, "n") for name in CLASS_NAMES.values()],
        ),
        _unpivot_figure_values(
            figures["figure_7"], "state_name", ["n", *CLASS_SHARE_COLUMNS]
        ),
    ]
    numbered_dfs = (
        df.selectExpr(f"{number} AS figure", "*")
        for number, df in enumerate(summary_dfs, start=1)
    )
    return reduce(DataFrame.union, numbered_dfs)
