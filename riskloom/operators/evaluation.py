"""Exact performance and cost metrics for scored rows: ``(keys..., isfraud, score)``.

``keys`` are the grouping columns to compare by, such as model, run or week. Rows without a score or a known label
are excluded. Ranking windows run over one row per model, never over the scored rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    floor,
    greatest,
    inline,
    isnan,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
)

from riskloom.frames import materialised
from riskloom.functions.measures import safe_divide
from riskloom.functions.payments import DEFAULT_THRESHOLD, is_labelled
from riskloom.functions.wide import typed_array, constant
from riskloom.operators.ordered import OrderedRows
from riskloom.schema import LABEL_COL

TARGET_RECALL = 0.82


@dataclass(frozen=True)
class CostMatrix:
    """Dollar cost per false negative and false positive, and dollars recovered per true positive."""

    missed_fraud: float = 200.0
    false_alarm: float = 5.0
    caught_fraud: float = 50.0


def _count_by_class(
    scores: DataFrame, *group_cols: Column | str, extra: Sequence[Column] = ()
) -> DataFrame:
    valid_df = scores.where(is_labelled() & col("score").isNotNull() & ~isnan("score"))
    return valid_df.groupBy(*group_cols).agg(
        count_if(col(LABEL_COL) == 1).alias("frauds"),
        count_if(col(LABEL_COL) == 0).alias("legit"),
        *extra,
    )


def _confusion_aggregates(flagged: Column) -> list[Column]:
    """Return aggregates that split ``frauds`` and ``legit`` into the four cells of the confusion matrix."""
    cells = {
        "tp": (flagged, "frauds"),
        "fp": (flagged, "legit"),
        "fn": (~flagged, "frauds"),
        "tn": (~flagged, "legit"),
    }
    return [
        F.sum(when(cond, col(count)).otherwise(0)).alias(name)
        for name, (cond, count) in cells.items()
    ]


def with_metrics(
    confusion_df: DataFrame, costs: CostMatrix = CostMatrix()
) -> DataFrame:
    """Add rate and cost metrics from ``tp``, ``fp``, ``fn`` and ``tn``. Rates with a zero denominator are 0."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    total_cost = fn * costs.missed_fraud + fp * costs.false_alarm
    return confusion_df.withColumns(
        {
            "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
            "false_positive_rate": safe_divide(fp, fp + tn),
            "fraud_loss": fn * costs.missed_fraud,
            "false_alarm_cost": fp * costs.false_alarm,
            "total_cost": total_cost,
            "value_recovered": tp * costs.caught_fraud,
            "net_cost": total_cost - tp * costs.caught_fraud,
        }
    )


def compute_confusion_matrix(
    scores: DataFrame,
    keys: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    costs: CostMatrix = CostMatrix(),
) -> DataFrame:
    """Compute the confusion matrix and its metrics, flagging scores at or above ``threshold``."""
    counts = _count_by_class(
        scores, *keys, (col("score") >= threshold).alias("flagged")
    )
    return with_metrics(
        counts.groupBy(*keys).agg(*_confusion_aggregates(col("flagged"))), costs
    )


def sweep_thresholds(
    scores: DataFrame,
    keys: Sequence[str],
    min_threshold: float = 0.1,
    max_threshold: float = 0.9,
    n_steps: int = 50,
    costs: CostMatrix = CostMatrix(),
) -> DataFrame:
    """Compute the confusion matrix and its metrics at evenly spaced thresholds, in a single pass over the scores."""
    thresholds = [
        min_threshold + step * (max_threshold - min_threshold) / (n_steps - 1)
        for step in range(n_steps - 1)
    ] + [max_threshold]
    n_thresholds_met = expr(
        " + ".join(f"INT(score >= {constant(threshold)})" for threshold in thresholds)
    )
    confusion_df = (
        _count_by_class(scores, *keys, n_thresholds_met.alias("reached"))
        .select(
            "*",
            posexplode(typed_array(map(constant, thresholds))).alias(
                "step_no", "threshold"
            ),
        )
        .groupBy(*keys, "step_no", "threshold")
        .agg(*_confusion_aggregates(col("reached") > col("step_no")))
    )
    return with_metrics(confusion_df, costs)


def build_score_curve(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return cumulative ``tp`` and ``fp`` counts with each distinct score as the threshold, highest first."""
    return counted_curve(_count_by_class(scores, *keys, "score"), keys)


def counted_curve(class_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the score curve from pre-aggregated ``frauds`` and ``legit`` counts per distinct ``score``."""
    ordered = OrderedRows.of(
        class_counts.withColumn("one", lit(1)), keys, ["score"], descending=True
    )
    running_sums = {"tp": "frauds", "fp": "legit", "point_no": "one"}
    return ordered.with_sums(
        running_sums, totals={"n_fraud": "frauds", "n_legit": "legit"}
    ).rows.drop("one")


def compute_roc_pr_curves(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the full ROC and precision-recall curves, including the origin where nothing is flagged."""
    point = struct("point_no", col("score").alias("threshold"), "tp", "fp")
    origin = expr(
        "named_struct('point_no', 0L, 'threshold', DOUBLE(NULL), 'tp', 0L, 'fp', 0L)"
    )
    points = when(col("point_no") == 1, array(origin, point)).otherwise(array(point))
    rates = {
        "recall": try_divide("tp", "n_fraud"),
        "false_positive_rate": try_divide("fp", "n_legit"),
        "precision": coalesce(try_divide("tp", col("tp") + col("fp")), lit(1.0)),
    }
    return (
        curve.select(*keys, "n_fraud", "n_legit", inline(points))
        .withColumns(rates)
        .drop("n_fraud", "n_legit")
    )


def average_precision() -> Column:
    """Aggregate a score curve into precision weighted by recall increments. Null if there are no frauds."""
    return try_divide(
        F.sum(col("frauds") * (col("tp") / (col("tp") + col("fp")))), F.sum("frauds")
    )


def _auc_roc() -> Column:
    """Aggregate a score curve into AUC-ROC. Pairs are counted as integers so that equal rankings tie exactly."""
    doubled_u_statistic = F.sum(
        col("legit").cast("decimal(18,0)")
        * (2 * col("tp") - col("frauds")).cast("decimal(19,0)")
    )
    return try_divide(
        doubled_u_statistic.cast("double"), 2.0 * F.sum("frauds") * F.sum("legit")
    )


def _operating_point(threshold: Column, tp: Column, fp: Column) -> Column:
    return struct(threshold.alias("threshold"), tp.alias("tp"), fp.alias("fp"))


def point_at_threshold(threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Aggregate a score curve into the operating point at a fixed threshold."""
    tp, fp = (
        F.max(when(col("score") >= threshold, col(name)).otherwise(0))
        for name in ("tp", "fp")
    )
    return _operating_point(lit(float(threshold)), tp, fp)


def point_at_recall(target_recall: float = TARGET_RECALL) -> Column:
    """Aggregate a score curve into the highest-precision operating point that meets the target recall.

    Ties go to the lowest threshold. Falls back to the default threshold if there are no frauds.
    """
    tp, fp = col("tp"), col("fp")
    sort_key = when(
        try_divide("tp", "n_fraud") >= target_recall, struct(tp / (tp + fp), tp + fp)
    )
    return coalesce(
        max_by(_operating_point(col("score"), tp, fp), sort_key), point_at_threshold()
    )


def _ranking_aggregates() -> list[Column]:
    return [
        F.sum("frauds").alias("n_fraud"),
        F.sum("legit").alias("n_legit"),
        _auc_roc().alias("auc_roc"),
        when(F.sum("legit") > 0, average_precision()).alias("auc_pr"),
    ]


def compute_ranking_metrics(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute class counts, AUC-ROC (ties count half) and average precision; the last two require both classes."""
    return curve.groupBy(*keys).agg(*_ranking_aggregates())


def evaluate_operating_points(
    scores: DataFrame,
    keys: Sequence[str],
    *points: Column,
    costs: CostMatrix = CostMatrix(),
) -> DataFrame:
    """Compute ranking, rate and cost metrics per operating point; ``point_no`` is its index in ``points``."""
    summary = (
        build_score_curve(scores, keys)
        .groupBy(*keys)
        .agg(*_ranking_aggregates(), array(*points).alias("points"))
    )
    confusion_df = (
        summary.select("*", posexplode("points").alias("point_no", "point"))
        .select("*", "point.*")
        .drop("points", "point")
        .withColumns(
            {"fn": col("n_fraud") - col("tp"), "tn": col("n_legit") - col("fp")}
        )
    )
    return with_metrics(confusion_df, costs)


def with_model_rank(results: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``model_rank``, ordered by descending AUC-ROC with nulls last and ties broken by model name."""
    window = Window.partitionBy(*group_cols).orderBy(
        desc_nulls_last("auc_roc"), "model_name"
    )
    return results.withColumn("model_rank", row_number().over(window))


def build_leaderboard(
    scores: DataFrame,
    group_cols: Sequence[str] = (),
    target_recall: float = TARGET_RECALL,
    costs: CostMatrix = CostMatrix(),
) -> DataFrame:
    """Evaluate each model at its own tuned threshold and rank the models within each ``group_cols`` group."""
    return with_model_rank(
        evaluate_operating_points(
            scores,
            [*group_cols, "model_name"],
            point_at_recall(target_recall),
            costs=costs,
        ),
        group_cols,
    )


def compute_weighting_gain(
    results: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean gain of ``*_weighted`` over ``*_plain`` models, and the best models by recall and net cost."""
    model_name = col("model_name")
    is_plain = model_name.endswith("_plain")
    is_weighted = model_name.endswith("_weighted")

    def avg_if(condition: Column, metric: str) -> Column:
        return avg(when(condition, col(metric)))

    return (
        results.where(is_plain | is_weighted)
        .groupBy(*group_cols)
        .agg(
            avg_if(is_plain, "recall").alias("plain_recall"),
            avg_if(is_weighted, "recall").alias("weighted_recall"),
            (100 * (avg_if(is_weighted, "recall") - avg_if(is_plain, "recall"))).alias(
                "recall_gain_points"
            ),
            (avg_if(is_plain, "net_cost") - avg_if(is_weighted, "net_cost")).alias(
                "net_saving"
            ),
            min_by(model_name, struct(-col("recall"), model_name)).alias(
                "best_recall_model"
            ),
            min_by(model_name, struct("net_cost", model_name)).alias(
                "lowest_cost_model"
            ),
        )
    )


def binned_auc(
    scores: DataFrame, keys: Sequence[str], tolerance: float, n_bins: int = 4096
) -> DataFrame:
    """Compute class counts and approximate AUC-ROC to within ``tolerance`` from a histogram of probabilities.

    Only pairs in the same bin can be misranked, which bounds the error. Groups whose scores are concentrated in
    too few bins to meet the tolerance fall back to the exact computation.
    """
    bin_index = floor(least(greatest(col("score"), lit(0.0)), lit(1.0)) * n_bins)
    has_distinct_scores = (F.min("score") < F.max("score")).alias("mixed")
    bins = _count_by_class(
        scores, *keys, bin_index.alias("bin_no"), extra=[has_distinct_scores]
    )
    ambiguous_pairs = F.sum(
        when(col("mixed"), col("frauds").cast("double") * col("legit"))
    )
    estimates = materialised(
        bins.withColumn(
            "tp",
            F.sum("frauds").over(Window.partitionBy(*keys).orderBy(desc("bin_no"))),
        )
        .groupBy(*keys)
        .agg(
            F.sum("frauds").alias("n_fraud"),
            F.sum("legit").alias("n_legit"),
            _auc_roc().alias("auc_roc"),
            (
                safe_divide(ambiguous_pairs, 2.0 * F.sum("frauds") * F.sum("legit"))
                > tolerance
            ).alias("unsure"),
        )
    )
    approx_df = estimates.where("NOT unsure").drop("unsure")
    fallback_keys = estimates.where("unsure").select(*keys)
    if fallback_keys.isEmpty():
        return approx_df
    exact_df = compute_ranking_metrics(
        build_score_curve(scores.join(fallback_keys, list(keys), "left_semi"), keys),
        keys,
    )
    return approx_df.unionByName(exact_df.select(approx_df.columns))
