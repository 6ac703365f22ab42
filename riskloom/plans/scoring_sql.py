"""DuckDB SQL reference queries for the jobs that score with stored models."""

from riskloom.plans.common_sql import TRANSACTION_NUMERIC_COLUMNS, unpivot_numeric
from riskloom.plans.evaluation_sql import evaluation_ctes


def leaf_values_sql(features_sql: str, model_filter: str = "true") -> str:
    """Build a subquery returning ``(id, model_name, tree_id, leaf_value)`` from unpivoted ``(id, feature, x)`` rows."""
    return f"""(
    WITH RECURSIVE nodes AS (
        SELECT model_name, tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, recursive := true)
        FROM model_trees WHERE {model_filter}),
    given AS MATERIALIZED (SELECT * FROM {features_sql} WHERE feature IN (SELECT split_feature FROM nodes)),
    walk AS (
        SELECT id, tree_id, 0 AS place
        FROM (SELECT DISTINCT id FROM {features_sql}), (SELECT DISTINCT tree_id FROM nodes)
        UNION ALL
        SELECT walk.id, tree_id,
            CASE WHEN x IS NULL THEN missing_node WHEN x < threshold THEN yes_node ELSE no_node END
        FROM walk JOIN nodes USING (tree_id, place)
        LEFT JOIN given ON given.id = walk.id AND feature = split_feature
        WHERE split_feature IS NOT NULL)
    SELECT id, model_name, tree_id, leaf_value FROM walk JOIN nodes USING (tree_id, place)
    WHERE split_feature IS NULL)"""


def _transaction_leaves_sql(dataset: str, model_filter: str = "true") -> str:
    return leaf_values_sql(
        unpivot_numeric(
            f"{dataset}_transaction", TRANSACTION_NUMERIC_COLUMNS, "transactionid AS id"
        ),
        model_filter,
    )


STORED_MODEL_PREDICTIONS = f"""
SELECT id AS transactionid, round(sum(leaf_value), 9) AS margin,
    round(1 / (1 + exp(-margin)), 4) AS fraud_probability, (margin >= 0)::INT AS isfraud_predicted
FROM {_transaction_leaves_sql("test", "model_name = 'boost_weighted'")} GROUP BY id
"""

_LABELLED_LEAVES = f"""{_transaction_leaves_sql("train")}
    JOIN (SELECT transactionid AS id, isfraud FROM train_transaction WHERE isfraud IN (0, 1)) USING (id)"""

_FINAL_SCORES = f"""
    SELECT 0 AS run_date, model_name, id, isfraud, 1 / (1 + exp(-round(sum(leaf_value), 9))) AS score
    FROM {_LABELLED_LEAVES} GROUP BY model_name, id, isfraud"""

STORED_MODEL_EVALUATION = f"""{evaluation_ctes(_FINAL_SCORES)}
SELECT model_name, threshold, tp, fp, fn, tn, accuracy, precision, recall, f1, false_positive_rate,
    total_cost AS business_cost, auc_roc, auc_pr, model_rank, should_deploy
FROM board
"""

PRECISION_BY_TREE_COUNT = f"""
WITH staged AS (
    SELECT model_name, isfraud, (row_number() OVER so_far)::INT AS round_no,
        round(sum(leaf_value) OVER so_far, 9) AS score
    FROM {_LABELLED_LEAVES} WINDOW so_far AS (PARTITION BY model_name, id ORDER BY tree_id)),
measured AS (
    SELECT model_name, round_no, coalesce(avg(precision) FILTER (isfraud = 1), 0) AS auc_pr
    FROM (SELECT *, avg(isfraud) OVER (PARTITION BY model_name, round_no ORDER BY score DESC) AS precision
          FROM staged)
    GROUP BY ALL),
best AS (
    SELECT own.*, first(earlier.round_no ORDER BY round(earlier.auc_pr, 12) DESC, earlier.round_no) AS best_round
    FROM measured own JOIN measured earlier
        ON own.model_name = earlier.model_name AND earlier.round_no <= own.round_no
    GROUP BY ALL)
SELECT *, bool_or(round_no - best_round >= 30) OVER (PARTITION BY model_name ORDER BY round_no) AS stopped FROM best
"""
