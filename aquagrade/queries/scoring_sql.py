"""DuckDB SQL for the queries that score data with saved trees."""

from aquagrade.queries.evaluation_sql import group_scores_cte
from aquagrade.queries.inputs_sql import (
    READINGS_CTE,
    SAMPLES_CTE,
    TREES_CTE,
    scored_cte,
)

_LABELLED_PREDICTIONS_CTE = f"""
{SAMPLES_CTE}, {TREES_CTE}, {scored_cte("samples", "sample_id")},
judged AS (SELECT scored.*, state_name, water_quality AS y_true FROM scored JOIN samples USING (sample_id))"""

PREDICTION_TABLE = f"WITH {READINGS_CTE}, {TREES_CTE}, {scored_cte('readings', 'reading_id')} SELECT * FROM scored"

LEAF_CLASS_COUNTS = f"""
WITH {_LABELLED_PREDICTIONS_CTE}, leaves AS (
  SELECT model_name, node AS leaf_node, (list_position(weights, list_max(weights)) - 1)::INT AS y_pred,
    list_max(shares) AS confidence
  FROM tree_nodes WHERE feature IS NULL)
SELECT leaves.*, count(*) FILTER (y_true = 0) AS n_0, count(*) FILTER (y_true = 1) AS n_1,
  count(*) FILTER (y_true = 2) AS n_2, avg((y_true = leaves.y_pred)::INT) AS accuracy
FROM leaves LEFT JOIN judged USING (model_name, leaf_node) GROUP BY ALL
"""

SAVED_TREE_SCORES_BY_STATE = f"""
WITH {_LABELLED_PREDICTIONS_CTE}, {group_scores_cte("model_name, state_name")}
SELECT model_name, state_name, n, accuracy, f1_weighted, balanced_accuracy, log_loss, n_false_drinkable
FROM group_scores
"""
