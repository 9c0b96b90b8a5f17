"""Queries that summarise the labelled samples for the exploratory plots."""

from pyspark.sql import DataFrame, SparkSession

from aquagrade.operators.boxes import (
    compute_box_stats,
    compute_exact_quartiles,
    find_outliers,
    compute_approx_quartiles,
)
from aquagrade.operators.cleaning import model_inputs
from aquagrade.operators.density import compute_density_curves
from aquagrade.operators.labelling import with_label
from aquagrade.operators.pairs import (
    compute_correlations,
    count_by_grid_cell,
    get_pairwise_points,
    get_scatter_points,
)
from aquagrade.operators.sampling import sample_per_class
from aquagrade.operators.shares import (
    compute_class_totals,
    crosstab,
    compute_decoded_class_shares,
    compute_ranked_class_shares,
)
from aquagrade.operators.stations import count_class_transitions
from aquagrade.plans.exploration import BOX_FEATURE, SCATTER_FEATURES
from aquagrade.queries.inputs import (
    read_cleaned_samples,
    read_labelled_samples,
    read_raw_samples,
)
from aquagrade.runtime import persisted
from aquagrade.water import KEY_FEATURES, LABEL, MEASUREMENTS, SAMPLE_KEY

POINTS_PER_CLASS = 1000


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples in each quality class."""
    return compute_class_totals(read_labelled_samples(spark, data_dir))


def water_body_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality class proportions for each water body type, ranked by sample count."""
    return compute_decoded_class_shares(
        read_labelled_samples(spark, data_dir), "water_body"
    )


def state_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality class proportions for each state, ranked by sample count."""
    return compute_decoded_class_shares(
        read_labelled_samples(spark, data_dir), "state_name"
    )


def class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate samples by state and water body against quality class."""
    return crosstab(
        read_labelled_samples(spark, data_dir), ["state_name", "water_body"]
    )


def station_size_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stations by sample count, with class proportions, to show which dominate the data."""
    station_labels = model_inputs(
        with_label(read_raw_samples(spark, data_dir)),
        [LABEL],
        (),
        categories=["stn_code"],
    )
    return compute_ranked_class_shares(station_labels, "stn_code")


def _compute_box_quartiles(samples: DataFrame) -> DataFrame:
    with persisted(samples.select(LABEL, BOX_FEATURE)) as values:
        return compute_exact_quartiles(values, [BOX_FEATURE])


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of maximum temperature for each class."""
    samples = read_labelled_samples(spark, data_dir)
    return compute_box_stats(
        samples, [BOX_FEATURE], _compute_box_quartiles(samples)
    ).drop("feature")


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples whose maximum temperature is an outlier within their class, with their station codes."""
    id_columns = [*SAMPLE_KEY, "stn_code"]
    samples = read_labelled_samples(spark, data_dir, id_columns)
    outliers = find_outliers(
        samples, [BOX_FEATURE], _compute_box_quartiles(samples), id_columns
    )
    return outliers.drop("feature").withColumnRenamed("value", BOX_FEATURE)


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of all five measurements for each class, using approximate quartiles."""
    samples = read_labelled_samples(spark, data_dir)
    return compute_box_stats(
        samples, MEASUREMENTS, compute_approx_quartiles(samples, MEASUREMENTS)
    )


def pairwise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points labelled by class for every pair of the four key measurements."""
    return get_pairwise_points(
        read_labelled_samples(spark, data_dir), KEY_FEATURES, SAMPLE_KEY
    )


def pairwise_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pair plot points per grid cell so that plotting scales to billions of points."""
    return count_by_grid_cell(read_labelled_samples(spark, data_dir), KEY_FEATURES)


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact kernel density curve of each key measurement within each class."""
    return compute_density_curves(read_labelled_samples(spark, data_dir), KEY_FEATURES)


def approx_class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density curves from binned values, to within 1% of the peak density."""
    return compute_density_curves(
        read_labelled_samples(spark, data_dir), KEY_FEATURES, exact=False
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the key measurements using pairwise-complete observations."""
    return compute_correlations(read_cleaned_samples(spark, data_dir), KEY_FEATURES)


def class_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter points of minimum dissolved oxygen against maximum temperature, labelled by class."""
    return get_scatter_points(
        read_labelled_samples(spark, data_dir), *SCATTER_FEATURES, SAMPLE_KEY
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically downsample scatter points for plotting, stratifying by class to retain the rare class."""
    sampled_points = sample_per_class(
        class_scatter(spark, data_dir), SAMPLE_KEY, POINTS_PER_CLASS
    )
    return sampled_points.selectExpr(
        LABEL,
        "int(slot) AS slot",
        "class_size AS n_points",
        *SAMPLE_KEY,
        *SCATTER_FEATURES
    )


def station_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations whose quality class stayed the same, declined or improved year over year."""
    return count_class_transitions(
        read_labelled_samples(spark, data_dir, ["stn_code", "sample_year"])
    )
