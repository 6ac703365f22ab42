"""Boosted-tree model representation and scoring.

Stored and newly trained models share this representation, so the same code scores and explains both. Models are
small enough to ship in the task closure, and only the columns that they split on are read.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, count_if, posexplode

from riskloom.frames import Record, create_summary_df
from riskloom.functions.arrow import from_matrix, to_matrix
from riskloom.functions.payments import DEFAULT_THRESHOLD, logistic
from riskloom.functions.wide import (
    NULL_DOUBLE_SQL,
    typed_array,
    as_double,
    string_array_literal,
)
from riskloom.operators.matrix import FeatureMatrix
from riskloom.schema import ID_COL, LABEL_COL
from riskloom.sources.folders import Folder
from riskloom.sources.sinks import Table

MAX_STORED_TREES = 20_000
MARGIN_DECIMALS = 9


class Node(NamedTuple):
    """A split node, or a leaf if ``split_feature`` is None. ``cover`` is the training weight that reached it."""

    split_feature: str | None = None
    threshold: float | None = None
    yes_node: int | None = None
    no_node: int | None = None
    missing_node: int | None = None
    leaf_value: float | None = None
    cover: float = 1.0

    def says_yes(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of values routed to ``yes_node``: below the threshold, or NaN if it is also ``missing_node``."""
        return (
            ~(values >= self.threshold)
            if self.missing_node == self.yes_node
            else values < self.threshold
        )


Tree = Sequence[Node]


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble whose leaf values sum to the log-odds of fraud, with a probability threshold for flagging rows."""

    name: str
    trees: Sequence[Tree]
    threshold: float = DEFAULT_THRESHOLD

    @classmethod
    def load(cls, folder: Folder) -> "TreeModel":
        """Load a saved model."""
        model_json = folder.read_json("model.json")
        return cls(
            model_json["name"],
            [[Node(**node) for node in tree] for tree in model_json["trees"]],
            model_json["threshold"],
        )

    def save(self, folder: Folder) -> None:
        """Save the model as JSON, which round-trips every number exactly."""
        trees = [
            [
                {
                    field: value
                    for field, value in node._asdict().items()
                    if value is not None
                }
                for node in tree
            ]
            for tree in self.trees
        ]
        folder.write_json(
            "model.json",
            {"name": self.name, "threshold": self.threshold, "trees": trees},
        )

    @property
    def features(self) -> list[str]:
        """The sorted names of the features that the model splits on."""
        return sorted(
            {node.split_feature for tree in self.trees for node in tree} - {None}
        )


def load_models(
    model_trees: DataFrame, names: Sequence[str] | None = None
) -> list[TreeModel]:
    """Load the named models (all by default) from a ``(tree_id, model_name, nodes)`` table."""
    if names is not None:
        model_trees = model_trees.where(col("model_name").isin(list(names)))
    rows = (
        model_trees.orderBy("model_name", "tree_id")
        .limit(MAX_STORED_TREES + 1)
        .collect()
    )
    if len(rows) > MAX_STORED_TREES:
        raise ValueError(
            f"More than {MAX_STORED_TREES} trees are too many to send to every task"
        )
    trees_by_model = defaultdict(list)
    for row in rows:
        trees_by_model[row["model_name"]].append(
            [Node(**node.asDict()) for node in row["nodes"]]
        )
    return [TreeModel(name, trees) for name, trees in trees_by_model.items()]


def load_model(model_trees: DataFrame, name: str) -> TreeModel:
    """Load one model by name, raising ``LookupError`` if it is not in the table."""
    models = load_models(model_trees, [name])
    if not models:
        raise LookupError(f"There is no stored model named {name!r}")
    return models[0]


def model_to_dataframe(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Convert the model to a DataFrame with the schema that ``load_models`` expects."""
    rows = [
        (tree_id, model.name, [node._asdict() for node in tree])
        for tree_id, tree in enumerate(model.trees, 1)
    ]
    return create_summary_df(
        spark,
        rows,
        "tree_id bigint, model_name string, nodes array<struct<split_feature string, threshold double, yes_node int, "
        "no_node int, missing_node int, leaf_value double, cover double>>",
    )


def get_split_features(models: Sequence[TreeModel]) -> list[str]:
    """Return the sorted names of the features that any of the models splits on."""
    return sorted({name for model in models for name in model.features})


def with_model_inputs(
    data: DataFrame | FeatureMatrix, features: Sequence[str]
) -> DataFrame:
    """Add an ``inputs`` array with the values of ``features``. Absent columns are treated as missing values."""
    if isinstance(data, FeatureMatrix):
        df, feature_exprs = data.rows, data.elements()
    else:
        df, feature_exprs = data, {name: as_double(name) for name in data.columns}
    return df.withColumn(
        "inputs",
        typed_array(feature_exprs.get(name, NULL_DOUBLE_SQL) for name in features),
    )


def to_feature_arrays(
    inputs: pa.Array, features: Sequence[str]
) -> dict[str, np.ndarray]:
    """Convert a batch of ``inputs`` arrays to one contiguous NumPy array per feature."""
    return dict(zip(features, np.ascontiguousarray(to_matrix(inputs).T)))


def _predict_leaf_values(
    tree: Tree, columns: Mapping[str, np.ndarray], node_idx: int = 0
) -> np.ndarray | float:
    node = tree[node_idx]
    if node.split_feature is None:
        return node.leaf_value
    branches = (
        _predict_leaf_values(tree, columns, child)
        for child in (node.yes_node, node.no_node)
    )
    return np.where(node.says_yes(columns[node.split_feature]), *branches)


def recompute_node_covers(model: TreeModel, df: DataFrame) -> TreeModel:
    """Return a copy of the model with each node's ``cover`` set to the number of rows in ``df`` that reach it."""
    features = model.features
    max_nodes = max(map(len, model.trees))

    def count_rows_per_node(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        covers = np.zeros((len(model.trees), max_nodes), np.int64)
        for batch in batches:
            columns = to_feature_arrays(batch["inputs"], features)
            for tree, tree_covers in zip(model.trees, covers):
                stack = [(0, np.ones(len(batch), bool))]
                while stack:
                    node_idx, row_mask = stack.pop()
                    tree_covers[node_idx] += np.count_nonzero(row_mask)
                    if (node := tree[node_idx]).split_feature:
                        yes_mask = node.says_yes(columns[node.split_feature])
                        stack += [
                            (node.yes_node, row_mask & yes_mask),
                            (node.no_node, row_mask & ~yes_mask),
                        ]
        yield pa.record_batch({"place": np.arange(covers.size), "n": covers.ravel()})

    partial_counts = (
        with_model_inputs(df, features)
        .select("inputs")
        .mapInArrow(count_rows_per_node, "place bigint, n bigint")
    )
    covers = dict(partial_counts.groupBy("place").sum("n").collect())
    updated_trees = [
        [
            node._replace(cover=float(covers[tree_idx * max_nodes + node_idx]))
            for node_idx, node in enumerate(tree)
        ]
        for tree_idx, tree in enumerate(model.trees)
    ]
    return replace(model, trees=updated_trees)


def with_margins(
    data: DataFrame | FeatureMatrix, models: Sequence[TreeModel], staged: bool = False
) -> DataFrame:
    """Add the ``margins`` array: each model's log-odds or, if ``staged``, its log-odds after every tree.

    Trees are evaluated on whole Arrow batches, because a SQL expression with thousands of branches would exceed
    the JVM's compilation limits.
    """
    features = get_split_features(models)

    @arrow_udf("array<double>")
    def margins(inputs: pa.Array) -> pa.Array:
        columns = to_feature_arrays(inputs, features)
        outputs = []
        for model in models:
            margin = np.zeros(len(inputs))
            for n_trees, tree in enumerate(model.trees, 1):
                margin += _predict_leaf_values(tree, columns)
                if staged or n_trees == len(model.trees):
                    outputs.append(margin.round(MARGIN_DECIMALS))
        return from_matrix(np.reshape(outputs, (len(outputs), len(inputs))).T)

    # Mark the UDF as nondeterministic so the optimiser does not inline it into later filters and evaluate it twice.
    margins_udf = margins.asNondeterministic()
    return (
        with_model_inputs(data, features)
        .withColumn("margins", margins_udf("inputs"))
        .drop("inputs")
    )


def with_score(data: DataFrame | FeatureMatrix, model: TreeModel) -> DataFrame:
    """Add one model's ``margin`` (log-odds) and ``score`` (fraud probability)."""
    margin = col("margins")[0]
    return (
        with_margins(data, [model])
        .withColumns({"margin": margin, "score": logistic(margin)})
        .drop("margins")
    )


def score_models(
    data: DataFrame | FeatureMatrix,
    models: Sequence[TreeModel],
    *keep_cols: Column | str,
) -> DataFrame:
    """Return ``(keep_cols..., isfraud, model_name, score)`` for every row and model in a single pass."""
    model_names = string_array_literal(model.name for model in models)
    margins_df = with_margins(data, models).select(
        *keep_cols, LABEL_COL, posexplode("margins").alias("place", "margin")
    )
    score_cols = {
        "model_name": model_names[col("place")],
        "score": logistic(col("margin")),
    }
    return margins_df.withColumns(score_cols).drop("place", "margin")


def predictions(data: DataFrame | FeatureMatrix, model: TreeModel) -> DataFrame:
    """Return the id, margin, probability to four decimals, and the label predicted from the unrounded probability."""
    return with_score(data, model).select(
        ID_COL,
        "margin",
        F.round("score", 4).alias("fraud_probability"),
        (col("score") >= model.threshold).cast("int").alias("isfraud_predicted"),
    )


def write_predictions(
    predictions_df: DataFrame, model: TreeModel, folder: Folder
) -> tuple[DataFrame, Record]:
    """Overwrite the predictions CSV and write summary statistics as JSON. Return the saved data and the statistics."""
    saved_df = Table(folder / "predictions", "csv").replace(predictions_df)
    totals = saved_df.agg(
        count("*").alias("n_scored"),
        count_if(col("isfraud_predicted") == 1).alias("n_flagged"),
        avg("isfraud_predicted").alias("flag_rate"),
    )
    statistics = {
        **totals.first().asDict(),
        "threshold": model.threshold,
        "model_name": model.name,
    }
    folder.write_json("prediction_stats.json", statistics)
    return saved_df, statistics
