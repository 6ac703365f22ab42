"""Train gradient-boosted trees and the random forests used to rank features.

Small datasets go directly to MLlib. Large ones are binned first, which produces the same trees with far less storage.
"""

import math
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from statistics import median
from typing import NamedTuple

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from riskloom.frames import Record, materialised, union_all
from riskloom.functions.draws import SEED
from riskloom.functions.payments import is_labelled
from riskloom.operators import forest
from riskloom.operators.binning import BinnedExamples, get_id_columns
from riskloom.operators.boosting import Booster
from riskloom.operators.matrix import FEATURES_COL, FeatureMatrix
from riskloom.operators.sampling import ClassSizes, value_by_class
from riskloom.operators.trees import Node, Tree, TreeModel
from riskloom.schema import LABEL_COL
from riskloom.session import run_in_parallel, release_unused_files, small_batches
from riskloom.sources.folders import Folder, temporary_folder

# Every tree level is a Spark job, so tasks should be neither so small that scheduling overhead dominates nor so large
# that their cached rows strain executor memory. Within those bounds, use this many tasks regardless of cluster size.
DEFAULT_TASKS = 8
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 100_000
# Each wave (batch of partitions) rescans the input, so the number of waves is capped regardless of input size.
MAX_WAVES = 4
MIN_TASKS_PER_WAVE = 4


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for the boosted trees and the feature-ranking random forest."""

    trees: int = 300
    depth: int = 6
    rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    bins: int = 128
    forest_trees: int = 100
    forest_depth: int = 8
    seed: int = SEED


FULL_SETTINGS = TrainingSettings()
# Cheaper settings for model variants that are trained only for comparison.
COMPARISON_SETTINGS = TrainingSettings(trees=200, depth=5, rate=0.1)


class ModelSpec(NamedTuple):
    """Training options for one model variant."""

    name: str
    weighted: bool = False
    stops_early: bool = False
    selects_features: bool = False
    min_leaf_rows: int = 10


BOOST_PLAIN = ModelSpec("boost_plain")
BOOST_WEIGHTED = ModelSpec("boost_weighted", weighted=True)
EARLY_PLAIN = ModelSpec("early_plain", stops_early=True, min_leaf_rows=20)
EARLY_WEIGHTED = ModelSpec(
    "early_weighted", weighted=True, stops_early=True, min_leaf_rows=20
)
HYBRID = ModelSpec("hybrid", weighted=True, selects_features=True)
WEIGHTING_PAIRS = (BOOST_PLAIN, BOOST_WEIGHTED, EARLY_PLAIN, EARLY_WEIGHTED)
MODEL_SUITE = (*WEIGHTING_PAIRS, HYBRID)

FOREST_MIN_LEAF_ROWS = 20


class MissingClass(ValueError):
    """Raised when the training data has no fraud rows or no legitimate rows."""


def _require_both_classes(sizes: ClassSizes) -> None:
    if min(sizes) == 0:
        raise MissingClass(
            f"Training needs both classes, but got {sizes.fraud} frauds and {sizes.legit} legitimate rows"
        )


def task_count(n_rows: int) -> int:
    """Return the number of partitions (tasks) to use for ``n_rows`` training examples."""
    return max(
        min(DEFAULT_TASKS, n_rows // MIN_ROWS_PER_TASK),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
        1,
    )


def is_large_dataset(n_rows: int) -> bool:
    """Return whether ``n_rows`` is large enough to justify the fixed overhead of reducing storage use."""
    return n_rows > MAX_ROWS_PER_TASK


def release_disk_if_large(spark: SparkSession, n_rows: int) -> None:
    """Free disk space held by completed jobs, if the dataset is large enough to justify the wait."""
    if is_large_dataset(n_rows):
        release_unused_files(spark)


def _split_into_partition_batches(
    df: DataFrame, identity: Sequence[str], n_partitions: int
) -> list[DataFrame]:
    """Return the partitions of ``df.repartition(n_partitions, *identity)``, in order, as one or more DataFrames.

    Synthetic rows compress poorly but are cheap to regenerate, so they are shuffled one batch at a time.
    """
    n_batches = min(MAX_WAVES, n_partitions // MIN_TASKS_PER_WAVE)
    if n_batches < 2 or "synthetic_no" not in identity:
        return [df.repartition(n_partitions, *identity)]
    partition_id = pmod(F.hash(*identity), lit(n_partitions))
    return [
        df.where(partition_id.between(start, end - 1)).repartitionById(
            end - start, partition_id - start
        )
        for start, end in pairwise(
            n_partitions * i // n_batches for i in range(n_batches + 1)
        )
    ]


@dataclass(frozen=True)
class Examples:
    """Labelled rows materialised as MLlib vectors."""

    vectors: DataFrame
    names: list[str]
    sizes: ClassSizes

    @classmethod
    def of(cls, matrix: FeatureMatrix, sizes: ClassSizes | None = None) -> "Examples":
        """Materialise the labelled rows, so that the many small training jobs do not each carry a large lineage.

        MLlib samples by partition and row position, so partitioning and sort order depend only on the ids and the
        row count. This makes the model independent of input order and cluster size.
        """
        labelled_df = matrix.rows.where(is_labelled())
        sizes = sizes or ClassSizes.of(labelled_df)
        n_partitions = task_count(sum(sizes))
        id_cols = get_id_columns(labelled_df)
        vector = array_to_vector(FEATURES_COL).alias(
            FEATURES_COL, metadata={"ml_attr": {"num_attrs": len(matrix.names)}}
        )
        release_disk_if_large(labelled_df.sparkSession, sum(sizes))

        def materialise_batch(batch_df: DataFrame) -> DataFrame:
            # Keeping the id columns lets Spark skip the shuffle if the rows are already partitioned this way.
            vectors = batch_df.sortWithinPartitions(*id_cols).select(
                *id_cols, LABEL_COL, vector
            )
            materialised_df = materialised(vectors)
            if is_large_dataset(sum(sizes)):
                vectors.rdd.cleanShuffleDependencies(blocking=True)
            return materialised_df.drop(*id_cols)

        partitioned_df = union_all(
            map(
                materialise_batch,
                _split_into_partition_batches(labelled_df, id_cols, n_partitions),
            )
        )
        # Spark may hold a reference to its latest query, in which case the cleanup above missed that query's files.
        release_disk_if_large(labelled_df.sparkSession, sum(sizes))
        return cls(partitioned_df, matrix.names, sizes)

    def only(self, names: Sequence[str]) -> "Examples":
        """Return the same examples restricted to the named features."""
        if list(names) == self.names:
            return self
        indices = [self.names.index(name) for name in names]
        sliced = VectorSlicer(
            inputCol=FEATURES_COL, outputCol="sliced", indices=indices
        ).transform(self.vectors)
        return Examples(
            sliced.select(LABEL_COL, col("sliced").alias(FEATURES_COL)),
            list(names),
            self.sizes,
        )

    def weighted(self, fraud_weight: float) -> DataFrame:
        """Return the vectors with a ``weight`` of 1 for legitimate rows and ``fraud_weight`` for fraud rows."""
        return self.vectors.withColumn("weight", value_by_class(1.0, fraud_weight))


TrainingData = Examples | BinnedExamples


def materialize_training_data(
    specs: Sequence[ModelSpec],
    training: FeatureMatrix,
    validation: FeatureMatrix | None,
    settings: TrainingSettings,
) -> tuple[TrainingData, TrainingData | None]:
    """Materialise the training set once for all specs, plus the validation set if any spec uses early stopping."""
    spark = training.rows.sparkSession
    labelled = training.where(is_labelled())
    sizes = ClassSizes.of(labelled.rows)
    _require_both_classes(sizes)
    needs_validation = any(spec.stops_early for spec in specs)
    if not is_large_dataset(sum(sizes)):
        jobs = [
            lambda: Examples.of(training, sizes),
            lambda: Examples.of(validation) if needs_validation else None,
        ]
        return tuple(run_in_parallel(spark, jobs))
    class_weights = [
        (1.0, sizes.fraud_weight if spec.weighted else 1.0) for spec in specs
    ]
    if any(spec.selects_features for spec in specs):
        class_weights.append(sizes.balanced_weights)
    sampling_params = settings.trees, settings.row_share, settings.seed
    release_unused_files(spark)
    with small_batches(spark):
        train_data = BinnedExamples.of(
            labelled,
            sizes,
            task_count(sum(sizes)),
            class_weights,
            settings.bins,
            *sampling_params,
        )
        release_unused_files(spark)
        return train_data, (
            train_data.like(validation.where(is_labelled()))
            if needs_validation
            else None
        )


def compute_forest_importances(
    training: TrainingData, settings: TrainingSettings = FULL_SETTINGS
) -> dict[str, float]:
    """Return normalised impurity-based feature importances from a random forest with balanced class weights."""
    _require_both_classes(training.sizes)
    if isinstance(training, BinnedExamples):
        forest_params = (
            settings.forest_trees,
            settings.forest_depth,
            FOREST_MIN_LEAF_ROWS,
            settings.seed,
        )
        return dict(
            zip(
                training.names,
                forest.compute_feature_importances(training, *forest_params).tolist(),
            )
        )
    forest_model = RandomForestClassifier(
        labelCol=LABEL_COL,
        weightCol="weight",
        numTrees=settings.forest_trees,
        maxDepth=settings.forest_depth,
        maxBins=settings.bins,
        minInstancesPerNode=FOREST_MIN_LEAF_ROWS,
        seed=settings.seed,
    ).fit(training.vectors.withColumn("weight", training.sizes.balanced_weight()))
    return dict(zip(training.names, forest_model.featureImportances.toArray().tolist()))


def select_top_half_features(importances: dict[str, float]) -> list[str]:
    """Return the features with at least the median importance, preserving their order."""
    threshold = median(importances.values())
    return [name for name, importance in importances.items() if importance >= threshold]


@dataclass(frozen=True)
class Fit:
    """A fitted model and its training metadata. ``offered`` lists the features passed to the booster."""

    model: TreeModel
    offered: list[str]
    n_train: int
    n_fraud_train: int
    fraud_weight: float
    seconds: float

    @classmethod
    def load(cls, folder: Folder) -> "Fit":
        """Load a saved model and its training metadata."""
        return cls(TreeModel.load(folder), **folder.read_json("fit.json"))

    @staticmethod
    def is_saved(folder: Folder) -> bool:
        """Return whether the folder contains a completely saved fit."""
        return folder.has("fit.json")

    def save(self, folder: Folder) -> "Fit":
        """Save the model and its training metadata, and return the reloaded fit."""
        self.model.save(folder)
        folder.write_json(
            "fit.json",
            {name: value for name, value in vars(self).items() if name != "model"},
        )
        return Fit.load(folder)

    def summary(self) -> Record:
        """Return the training metadata as a report row."""
        return {
            "model_name": self.model.name,
            "n_train": self.n_train,
            "n_fraud_train": self.n_fraud_train,
            "fraud_weight": self.fraud_weight,
            "n_features": len(self.offered),
            "n_trees": len(self.model.trees),
            "fit_seconds": self.seconds,
        }


def fit(
    spec: ModelSpec,
    training: TrainingData,
    validation: TrainingData | None,
    settings: TrainingSettings = FULL_SETTINGS,
) -> Fit:
    """Fit one model. With early stopping, training ends at the first tree that does not reduce ``validation`` loss."""
    _require_both_classes(training.sizes)
    start_time = time.monotonic()
    if spec.selects_features:
        training = training.only(
            select_top_half_features(compute_forest_importances(training, settings))
        )
    fraud_weight = training.sizes.fraud_weight if spec.weighted else 1.0
    validation_data = None
    validation_fraud_weight = 1.0
    if spec.stops_early:
        validation_data = validation.only(training.names)
        # Validation loss is only comparable if fraud rows have the same fraction of the total weight as in training.
        weighted_odds = fraud_weight / training.sizes.fraud_weight
        validation_fraud_weight = (
            weighted_odds * validation.sizes.fraud_weight
            if min(validation.sizes)
            else 1.0
        )
    fit_gbt = (
        _fit_binned_gbt if isinstance(training, BinnedExamples) else _fit_mllib_gbt
    )
    trees = fit_gbt(
        training,
        fraud_weight,
        validation_data,
        validation_fraud_weight,
        spec.min_leaf_rows,
        settings,
    )
    elapsed_seconds = round(time.monotonic() - start_time, 1)
    sizes = training.sizes
    return Fit(
        TreeModel(spec.name, trees),
        training.names,
        sum(sizes),
        sizes.fraud,
        fraud_weight,
        elapsed_seconds,
    )


def _fit_binned_gbt(
    training: BinnedExamples,
    fraud_weight: float,
    watched: BinnedExamples | None,
    watched_weight: float,
    min_leaf_rows: int,
    settings: TrainingSettings,
) -> list[Tree]:
    booster_params = (
        settings.depth,
        settings.rate,
        settings.feature_share,
        min_leaf_rows,
        settings.seed,
    )
    return Booster(training, (1.0, fraud_weight), *booster_params).fit(
        settings.trees, watched, watched_weight
    )


def _fit_mllib_gbt(
    training: Examples,
    fraud_weight: float,
    watched: Examples | None,
    watched_weight: float,
    min_leaf_rows: int,
    settings: TrainingSettings,
) -> list[Tree]:
    classifier = GBTClassifier(
        labelCol=LABEL_COL,
        weightCol="weight",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        maxBins=settings.bins,
        stepSize=settings.rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        minInstancesPerNode=min_leaf_rows,
        seed=settings.seed,
    )
    df = training.weighted(fraud_weight)
    if watched:
        validation_df = watched.weighted(watched_weight).withColumn(
            "watched", lit(True)
        )
        df = df.withColumn("watched", lit(False)).unionByName(validation_df)
        classifier.setParams(validationIndicatorCol="watched", validationTol=0.0)
    return export_trees(df.sparkSession, classifier.fit(df), training.names)


def export_trees(
    spark: SparkSession, boosted: GBTClassificationModel, names: Sequence[str]
) -> list[Tree]:
    """Extract an MLlib model's trees from its saved Parquet data, since the Python API does not expose them."""
    with temporary_folder(spark, "mllib-model") as folder:
        boosted.save(folder.path)
        node_rows = spark.read.parquet((folder / "data").path).collect()
    trees = [[] for _ in boosted.treeWeights]
    # MLlib's probability is the logistic function of twice the weighted sum of the leaf values.
    scales = [2 * weight for weight in boosted.treeWeights]
    for tree_id, node in sorted(
        node_rows, key=lambda row: (row["treeID"], row["nodeData"]["id"])
    ):
        cover = node["impurityStats"][0]
        if node["leftChild"] < 0:
            trees[tree_id].append(
                Node(leaf_value=scales[tree_id] * node["prediction"], cover=cover)
            )
            continue
        # MLlib sends values <= its threshold to the left child, and missing values were imputed as 0 for training.
        mllib_threshold = node["split"]["leftCategoriesOrThreshold"][0]
        left = node["leftChild"]
        right = node["rightChild"]
        feature = names[node["split"]["featureIndex"]]
        threshold = math.nextafter(mllib_threshold, math.inf)
        trees[tree_id].append(
            Node(
                feature,
                threshold,
                left,
                right,
                left if mllib_threshold >= 0 else right,
                cover=cover,
            )
        )
    return trees


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return how many fits on ``n_rows`` rows may run concurrently: enough to give each core a full-size task.

    Every fit caches its own binned copy of the data, so more fits would only evict each other's caches to disk.
    """
    return max(
        spark.sparkContext.defaultParallelism * MAX_ROWS_PER_TASK // max(n_rows, 1), 1
    )


def fit_and_save(
    specs: Sequence[ModelSpec],
    training: FeatureMatrix,
    validation: FeatureMatrix | None,
    settings: TrainingSettings,
    folder: Folder,
) -> list[Fit]:
    """Fit all specs on the same data, save each model under its name and return the reloaded fits."""
    train_data, validation_data = materialize_training_data(
        specs, training, validation, settings
    )
    # With balanced classes the fraud weight is 1, so a weighted spec would duplicate its unweighted counterpart.
    is_imbalanced = train_data.sizes.legit != train_data.sizes.fraud
    configs = [
        spec._replace(name="", weighted=spec.weighted and is_imbalanced)
        for spec in specs
    ]
    unique_configs = list(dict.fromkeys(configs))

    def fit_and_release_disk(config: ModelSpec) -> Fit:
        result = fit(config, train_data, validation_data, settings)
        # Every level of every tree can leave histogram shuffle files behind.
        release_disk_if_large(folder.spark, sum(train_data.sizes))
        return result

    jobs = [partial(fit_and_release_disk, config) for config in unique_configs]
    fits = dict(
        zip(
            unique_configs,
            run_in_parallel(
                folder.spark,
                jobs,
                max_concurrent_fits(folder.spark, sum(train_data.sizes)),
            ),
        )
    )
    return [
        replace(fits[config], model=replace(fits[config].model, name=spec.name)).save(
            folder / spec.name
        )
        for spec, config in zip(specs, configs)
    ]
