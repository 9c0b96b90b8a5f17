"""The evaluation queries in DuckDB SQL."""

from aquagrade.queries.inputs_sql import null_if_nan

_EXPERIMENT_KEYS = "run_id, variant_name"
_FOLD_KEYS = f"{_EXPERIMENT_KEYS}, fold"

PREDICTION_LOG_CTE = f"""
logged AS (
  SELECT *, CASE WHEN proba_0 >= proba_1 AND proba_0 >= proba_2 THEN 0 WHEN proba_1 >= proba_2 THEN 1
    ELSE 2 END AS y_pred, greatest(proba_0, proba_1, proba_2) AS y_pred_confidence
  FROM (
    SELECT * REPLACE ({", ".join(f"coalesce({null_if_nan(f'proba_{k}')}, 0) AS proba_{k}" for k in range(3))})
    FROM prediction_log)
), judged AS (SELECT * FROM logged WHERE y_true IN (0, 1, 2))"""


def group_scores_cte(group_keys: str) -> str:
    """Build the `class_scores` and `group_scores` CTEs from the labelled predictions in the `judged` CTE."""
    return f"""
class_scores AS (
  SELECT {group_keys}, label, sum(is_true)::BIGINT AS support,
    coalesce(sum(is_hit) / nullif(sum(1 - is_true), 0), 0) AS "precision",
    coalesce(sum(is_hit) / nullif(sum(is_true), 0), 0) AS recall, 2 * sum(is_hit) / count(*) AS f1
  FROM (
    SELECT {group_keys}, y_true AS label, 1 AS is_true, (y_true = y_pred)::INT AS is_hit FROM judged
    UNION ALL SELECT {group_keys}, y_pred, 0, 0 FROM judged)
  GROUP BY ALL
), group_scores AS (
  SELECT * FROM (
    SELECT {group_keys}, row({group_keys}) AS group_key, count(*) AS n, avg((y_true = y_pred)::INT) AS accuracy,
      count(*) FILTER (p < pow(2, -52)) AS n_zero, avg(y_pred_confidence) AS mean_confidence,
      avg(-ln(greatest(least(p, 1 - pow(2, -52)), pow(2, -52)))) AS log_loss,
      count(*) FILTER (y_pred = 2 AND y_true != 2) AS n_false_drinkable
    FROM (SELECT *, [proba_0, proba_1, proba_2][y_true + 1] AS p FROM judged) GROUP BY {group_keys})
  JOIN (
    SELECT row({group_keys}) AS group_key, (count(*) FILTER (support > 0))::INT AS n_classes,
      sum("precision" * support) / sum(support) AS precision_weighted,
      sum(recall * support) / sum(support) AS recall_weighted, sum(f1 * support) / sum(support) AS f1_weighted,
      avg(recall) FILTER (support > 0) AS balanced_accuracy
    FROM class_scores GROUP BY {group_keys}) USING (group_key)
)"""


_FOLD_SCORES_CTE = f"{PREDICTION_LOG_CTE}, {group_scores_cte(_FOLD_KEYS)}"
_METRICS = (
    "f1_weighted, precision_weighted, recall_weighted, balanced_accuracy, log_loss"
)

CONFUSION_MATRIX = f"""
WITH {_FOLD_SCORES_CTE}, labels AS (SELECT {_FOLD_KEYS}, label FROM class_scores WHERE fold = 0)
SELECT {_EXPERIMENT_KEYS}, y_true, y_pred, count(row_no) AS n
FROM (SELECT {_FOLD_KEYS}, label AS y_true FROM labels) JOIN (SELECT {_FOLD_KEYS}, label AS y_pred FROM labels) USING ({_FOLD_KEYS})
LEFT JOIN judged USING ({_FOLD_KEYS}, y_true, y_pred) GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH {_FOLD_SCORES_CTE}, classes AS (SELECT * FROM class_scores WHERE fold = 0)
SELECT {_EXPERIMENT_KEYS}, label::VARCHAR AS row_name, "precision", recall, f1, support FROM classes
UNION ALL SELECT {_EXPERIMENT_KEYS}, 'accuracy', NULL, NULL, accuracy, n FROM group_scores WHERE fold = 0
UNION ALL SELECT {_EXPERIMENT_KEYS}, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
  FROM classes GROUP BY {_EXPERIMENT_KEYS}
UNION ALL SELECT {_EXPERIMENT_KEYS}, 'weighted avg', precision_weighted, recall_weighted, f1_weighted, n
  FROM group_scores WHERE fold = 0
"""

WEIGHTED_SCORES = f"""
WITH {_FOLD_SCORES_CTE} SELECT {_FOLD_KEYS}, n, precision_weighted, recall_weighted, f1_weighted FROM group_scores
"""

BALANCED_ACCURACY = f"WITH {_FOLD_SCORES_CTE} SELECT {_FOLD_KEYS}, n, n_classes, balanced_accuracy FROM group_scores"

LOG_LOSS = f"WITH {_FOLD_SCORES_CTE} SELECT {_FOLD_KEYS}, n, n_zero, log_loss FROM group_scores"

EVALUATION_REPORT = f"""
WITH {_FOLD_SCORES_CTE} SELECT {_EXPERIMENT_KEYS}, n, {_METRICS}, mean_confidence FROM group_scores WHERE fold = 0
"""

CV_SUMMARY = f"""
WITH {_FOLD_SCORES_CTE}
SELECT {_EXPERIMENT_KEYS}, metric, count(*)::INT AS n_folds, avg(score) AS cv_mean,
  CASE WHEN stddev_pop(score) < 1e-9 THEN 0 ELSE stddev_pop(score) END AS cv_std
FROM (SELECT {_EXPERIMENT_KEYS}, {_METRICS} FROM group_scores WHERE fold != 0) UNPIVOT (score FOR metric IN ({_METRICS}))
GROUP BY ALL
"""

CALIBRATION_CURVE = f"""
WITH {PREDICTION_LOG_CTE}
SELECT {_EXPERIMENT_KEYS}, len(list_filter(range(1, 10), lambda i: i * 1e-1 < y_pred_confidence))::INT AS bin,
  count(*) AS n, avg(y_pred_confidence) AS mean_confidence, avg((y_true = y_pred)::INT) AS accuracy
FROM judged WHERE fold = 0 GROUP BY ALL
"""

CONFIDENCE_HISTOGRAM = f"""
WITH {PREDICTION_LOG_CTE}, holdout AS (SELECT {_EXPERIMENT_KEYS}, y_pred_confidence AS c FROM logged WHERE fold = 0), ranges AS (
  SELECT {_EXPERIMENT_KEYS}, min(c) - if(min(c) = max(c), 0.5, 0) AS lo, max(c) + if(min(c) = max(c), 0.5, 0) AS hi
  FROM holdout GROUP BY ALL
), bins AS (
  SELECT {_EXPERIMENT_KEYS}, bin, lo + bin * ((hi - lo) / 20) AS bin_low,
    if(bin = 19, hi, lo + (bin + 1) * ((hi - lo) / 20)) AS bin_high
  FROM (SELECT *, unnest(range(20))::INT AS bin FROM ranges))
SELECT bins.*, count(*) FILTER (c >= bin_low AND (c < bin_high OR bin = 19)) AS n
FROM bins JOIN holdout USING ({_EXPERIMENT_KEYS}) GROUP BY ALL
"""

VARIANT_AGREEMENT = f"""
WITH {PREDICTION_LOG_CTE}
SELECT *, (n_only_reduced - n_only_full) / n_pairs AS accuracy_change
FROM (
  SELECT run_id, if(fold = 0, 'holdout', 'cv') AS stage, count(*) AS n_pairs,
    count(*) FILTER (f.y_pred = r.y_pred) AS n_same,
    count(*) FILTER (f.y_pred = f.y_true AND r.y_pred != f.y_true) AS n_only_full,
    count(*) FILTER (f.y_pred != f.y_true AND r.y_pred = f.y_true) AS n_only_reduced
  FROM judged f JOIN logged r USING (run_id, fold, row_no)
  WHERE f.variant_name = 'full' AND r.variant_name = 'reduced' GROUP BY ALL)
"""
