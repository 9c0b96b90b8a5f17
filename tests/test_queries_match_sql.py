"""Compare every query that has a SQL equivalent against DuckDB, on both typical and edge-case data."""

import pytest

from aquagrade.queries import (
    cleaning,
    cleaning_sql,
    evaluation,
    evaluation_sql,
    explanation,
    explanation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    scoring,
    scoring_sql,
    storage,
    storage_sql,
    studies,
)
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    cleaning.text_column_profile: cleaning_sql.TEXT_COLUMN_PROFILE,
    cleaning.coerce_numeric: cleaning_sql.COERCE_NUMERIC,
    cleaning.detection_limit_fill: cleaning_sql.DETECTION_LIMIT_FILL,
    cleaning.threshold_predicate: cleaning_sql.THRESHOLD_PREDICATE,
    cleaning.rule_label: cleaning_sql.RULE_LABEL,
    cleaning.rule_table_label: cleaning_sql.RULE_TABLE_LABEL,
    cleaning.base_prepare: cleaning_sql.BASE_PREPARE,
    cleaning.label_gap_audit: cleaning_sql.LABEL_GAP_AUDIT,
    features.feature_vocabulary: features_sql.FEATURE_VOCABULARY,
    features.one_hot_encode: features_sql.ONE_HOT_ENCODE,
    features.align_features: features_sql.ALIGN_FEATURES,
    features.select_columns: features_sql.SELECT_COLUMNS,
    features.one_hot_decode: features_sql.ONE_HOT_DECODE,
    features.unseen_categories: features_sql.UNSEEN_CATEGORIES,
    features.median_impute: features_sql.MEDIAN_IMPUTE,
    features.balanced_weights: features_sql.BALANCED_WEIGHTS,
    storage.csv_scan: storage_sql.CSV_SCAN,
    storage.csv_file_validation: storage_sql.CSV_FILE_VALIDATION,
    storage.csv_type_inference: storage_sql.CSV_TYPE_INFERENCE,
    storage.csv_to_cleaned_table: storage_sql.CSV_TO_CLEANED_TABLE,
    storage.cleaned_table_export: storage_sql.CLEANED_TABLE_EXPORT,
    storage.cleaned_scan: storage_sql.CLEANED_SCAN,
    storage.cleaned_table_upsert: storage_sql.CLEANED_TABLE_UPSERT,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.weighted_scores: evaluation_sql.WEIGHTED_SCORES,
    evaluation.balanced_accuracy: evaluation_sql.BALANCED_ACCURACY,
    evaluation.log_loss: evaluation_sql.LOG_LOSS,
    evaluation.evaluation_report: evaluation_sql.EVALUATION_REPORT,
    evaluation.cv_summary: evaluation_sql.CV_SUMMARY,
    evaluation.calibration_curve: evaluation_sql.CALIBRATION_CURVE,
    evaluation.confidence_histogram: evaluation_sql.CONFIDENCE_HISTOGRAM,
    evaluation.variant_agreement: evaluation_sql.VARIANT_AGREEMENT,
    scoring.prediction_table: scoring_sql.PREDICTION_TABLE,
    scoring.leaf_class_counts: scoring_sql.LEAF_CLASS_COUNTS,
    scoring.saved_tree_scores_by_state: scoring_sql.SAVED_TREE_SCORES_BY_STATE,
    explanation.tree_shap: explanation_sql.TREE_SHAP,
    explanation.shap_class_slice: explanation_sql.SHAP_CLASS_SLICE,
    explanation.shap_importance: explanation_sql.SHAP_IMPORTANCE,
    explanation.shap_summary: explanation_sql.SHAP_SUMMARY,
    explanation.importance_prune: explanation_sql.IMPORTANCE_PRUNE,
    explanation.shap_importance_by_water_body: explanation_sql.SHAP_IMPORTANCE_BY_WATER_BODY,
    explanation.linear_shap: explanation_sql.LINEAR_SHAP,
    exploration.class_distribution: exploration_sql.CLASS_DISTRIBUTION,
    exploration.water_body_class_shares: exploration_sql.WATER_BODY_CLASS_SHARES,
    exploration.state_class_shares: exploration_sql.STATE_CLASS_SHARES,
    exploration.class_crosstab: exploration_sql.CLASS_CROSSTAB,
    exploration.station_size_ranking: exploration_sql.STATION_SIZE_RANKING,
    exploration.box_stats: exploration_sql.BOX_STATS,
    exploration.box_outliers: exploration_sql.BOX_OUTLIERS,
    exploration.pairwise_points: exploration_sql.PAIRWISE_POINTS,
    exploration.pairwise_grid_counts: exploration_sql.PAIRWISE_GRID_COUNTS,
    exploration.class_density: exploration_sql.CLASS_DENSITY,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.class_scatter: exploration_sql.CLASS_SCATTER,
    studies.exploration_report: exploration_sql.EXPLORATION_REPORT,
}


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
