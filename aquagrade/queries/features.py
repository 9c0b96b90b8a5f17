"""Queries that encode, impute, weight and split samples for training."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquagrade.feature_stages import (
    VALUES,
    FeatureEncoder,
    FeatureSelector,
    MedianImputer,
    get_encoded_features,
)
from aquagrade.functions.numeric import utc_date
from aquagrade.operators.drift import count_leaked_rows, hash_record, compute_psi
from aquagrade.operators.encoding import (
    align_to_vocabulary,
    decode,
    describe_vocabulary,
    find_unseen_categories,
    encode_indicator_arrays,
    fit_vocabulary,
    encode_one_hot,
)
from aquagrade.operators.imputation import (
    estimate_medians,
    compute_exact_medians,
    impute_missing_values,
)
from aquagrade.operators.labelling import with_label
from aquagrade.operators.sampling import (
    assign_folds,
    split_train_test,
    with_balanced_weights,
)
from aquagrade.queries.inputs import (
    read_cleaned_samples,
    read_labelled_samples,
    read_raw_samples,
    readings,
    load_saved_trees,
)
from aquagrade.runtime import persisted, new_scratch_path, create_small_dataframe
from aquagrade.sources.tables import materialize_parquet
from aquagrade.sources.versions import VersionedFolder
from aquagrade.water import (
    CATEGORIES,
    LABEL,
    MEASUREMENTS,
    READING_KEY,
    RECORD_COLUMNS,
    SAMPLE_KEY,
)

REDUCED_TREE_NAME = "Reduced Decision Tree"


def _read_sample_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labelled_samples(spark, data_dir).select(*SAMPLE_KEY, LABEL)


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model features in order: the measurements, then one indicator per observed category."""
    return describe_vocabulary(read_cleaned_samples(spark, data_dir))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each sample's water body and state as arrays of 0/1 indicators."""
    samples = read_cleaned_samples(spark, data_dir)
    encoded = encode_indicator_arrays(samples, fit_vocabulary(samples, measurements=()))
    return encoded.selectExpr(
        *SAMPLE_KEY, "water_body AS water_body_flags", "state_name AS state_flags"
    )


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align field readings to the feature vocabulary fitted on the samples."""
    return align_to_vocabulary(
        readings(spark, data_dir),
        fit_vocabulary(read_cleaned_samples(spark, data_dir)),
        READING_KEY,
    )


def select_columns(
    spark: SparkSession, data_dir: str, model_name: str = REDUCED_TREE_NAME
) -> DataFrame:
    """Encode samples using only a saved model's features, or all features if the model does not exist."""
    samples = read_cleaned_samples(spark, data_dir)
    model = load_saved_trees(spark, data_dir).get(model_name)
    vocabulary = fit_vocabulary(samples).select(model.features if model else None)
    n_skipped = len(model.features) - len(vocabulary.features) if model else 0
    return align_to_vocabulary(samples, vocabulary, SAMPLE_KEY).select(
        *SAMPLE_KEY, "feature_values", F.lit(n_skipped).alias("n_skipped")
    )


def one_hot_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode water body and state using only their one-hot encoded columns."""
    samples = read_cleaned_samples(spark, data_dir)
    encoded = encode_one_hot(
        samples, fit_vocabulary(samples, measurements=()), before=SAMPLE_KEY
    )
    return decode(encoded).withColumnRenamed("state_name_known", "state_known")


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in field readings that are absent from the samples and would be silently encoded as zeros."""
    field_readings = readings(spark, data_dir, [*READING_KEY, "received_at"])
    return find_unseen_categories(
        field_readings, read_cleaned_samples(spark, data_dir), "received_at"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) for readings against samples, per UTC month received."""
    field_readings = readings(spark, data_dir, [*READING_KEY, "received_at"])
    readings_with_month = field_readings.withColumn(
        "received_month", F.expr(f"trunc({utc_date('received_at')}, 'month')")
    )
    return compute_psi(
        readings_with_month, read_cleaned_samples(spark, data_dir), ["received_month"]
    )


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in field readings with the exact medians of the samples."""
    imputed = impute_missing_values(
        readings(spark, data_dir),
        compute_exact_medians(read_cleaned_samples(spark, data_dir)),
    )
    return imputed.select(*READING_KEY, *MEASUREMENTS, "n_filled")


def approx_feature_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing sample measurements with approximate medians, write the result and return the medians."""
    samples = read_cleaned_samples(spark, data_dir).select(*SAMPLE_KEY, *MEASUREMENTS)
    estimates = estimate_medians(samples)
    fill_values = {
        estimate.feature: estimate.fill_value
        for estimate in estimates
        if estimate.n_present
    }
    with VersionedFolder(
        spark, output_dir or new_scratch_path(spark, "filled")
    ).new_version() as path:
        impute_missing_values(samples, fill_values).write.parquet(path)
    return create_small_dataframe(
        spark,
        estimates,
        "feature string, n_present bigint, n_filled bigint, fill_value double",
    )


def model_input_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = REDUCED_TREE_NAME,
) -> DataFrame:
    """Export samples and readings as imputed numeric input for any classifier, using a saved model's features.

    The encoding, feature selection and imputation stages are fitted on the samples, saved, then reloaded and applied.
    The stages, table and feature names are published as a single version that replaces the previous run's output.
    """
    model = load_saved_trees(spark, data_dir).get(model_name)
    selector = FeatureSelector(
        featureNames=[feature.name for feature in model.features] if model else None
    )
    with (
        VersionedFolder(
            spark, output_dir or new_scratch_path(spark, "model-input")
        ).new_version() as version_dir,
        persisted(read_labelled_samples(spark, data_dir)) as samples,
    ):
        Pipeline(stages=[FeatureEncoder(), selector, MedianImputer()]).fit(
            samples
        ).save(f"{version_dir}/stages")
        columns = [*CATEGORIES, *MEASUREMENTS]
        labelled = with_balanced_weights(samples).selectExpr(
            "'sample' AS source_name",
            "sample_id AS record_id",
            *columns,
            LABEL,
            "weight",
        )
        unlabelled = readings(spark, data_dir).selectExpr(
            "'reading'", *READING_KEY, *columns, "NULL", "NULL"
        )
        records = labelled.union(unlabelled)
        prepared = PipelineModel.load(f"{version_dir}/stages").transform(records)
        feature_rows = enumerate(
            (feature.name for feature in get_encoded_features(prepared)), start=1
        )
        create_small_dataframe(
            spark, feature_rows, "feature_no int, feature string"
        ).write.parquet(f"{version_dir}/feature_names")
        return materialize_parquet(
            prepared.select("source_name", "record_id", VALUES, LABEL, "weight"),
            f"{version_dir}/table",
        )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that give every quality class the same total weight."""
    return with_balanced_weights(_read_sample_labels(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic, stratified 80/20 train/test split with exact per-class counts."""
    return split_train_test(_read_sample_labels(spark, data_dir), SAMPLE_KEY)


def holdout_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test samples per class that duplicate a training record under another ID, inflating holdout scores."""
    records = read_raw_samples(spark, data_dir).withColumn(
        "record", hash_record(RECORD_COLUMNS)
    )
    split = split_train_test(
        with_label(records).select(*SAMPLE_KEY, LABEL, "record"), SAMPLE_KEY
    )
    return count_leaked_rows(split, "record", [LABEL])


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign samples to five stratified folds in a reproducible random order."""
    return assign_folds(_read_sample_labels(spark, data_dir), SAMPLE_KEY)
