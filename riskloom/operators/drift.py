"""Measure distribution drift between a baseline (period A) and current data (period B)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from riskloom.frames import create_summary_df, union_all
from riskloom.functions.wide import typed_array
from riskloom.operators.distributions import (
    DECILES,
    Tables,
    bin_edges,
    percentiles,
    value_counts,
    with_bin_index,
)
from riskloom.operators.lookup import materialise_for_join
from riskloom.operators.ordered import OrderedRows

MIN_VALUES = 10
MEDIUM_PSI = 0.1
HIGH_PSI = 0.2
SIGNIFICANCE_LEVEL = 0.05
EMPTY_BIN_SHARE = 0.0001


def bin_counts(weight: str = "1", n_bins: int = DECILES) -> Column:
    """Return an aggregate expression for an array of the total ``weight`` in each ``bin_no``."""
    return typed_array(
        (f"sum(IF(bin_no = {idx}, {weight}, 0))" for idx in range(n_bins)), "BIGINT"
    )


def effective_bin_count() -> Column:
    """Return the number of bins defined by ``edges``, or 0 if either period is empty (``n_a`` or ``n_b`` is 0)."""
    return when((col("n_a") > 0) & (col("n_b") > 0), size("edges") - 1).otherwise(0)


def population_stability_index() -> Column:
    """Compute the population stability index (PSI) from ``edges``, ``bins_a``, ``bins_b``, ``n_a`` and ``n_b``.

    Current values outside the baseline range are not assigned to a bin but still count towards ``n_b``.
    """

    def bin_proportion(count: Column, total_col: str) -> Column:
        return when(count > 0, count / col(total_col)).otherwise(EMPTY_BIN_SHARE)

    def psi_term(count_a: Column, count_b: Column) -> Column:
        proportion_a = bin_proportion(count_a, "n_a")
        proportion_b = bin_proportion(count_b, "n_b")
        return (proportion_b - proportion_a) * log(proportion_b / proportion_a)

    psi = aggregate(
        zip_with("bins_a", "bins_b", psi_term), lit(0.0), lambda acc, x: acc + x
    )
    return when(effective_bin_count() > 0, psi).otherwise(0.0)


def drift_level(psi: Column) -> Column:
    """Classify a PSI value as HIGH, MEDIUM or LOW drift."""
    return (
        when(psi > HIGH_PSI, "HIGH").when(psi > MEDIUM_PSI, "MEDIUM").otherwise("LOW")
    )


def ks_p_value(ks_stat: Column, n_a: Column, n_b: Column) -> Column:
    """Return the asymptotic two-sided p-value of a Kolmogorov-Smirnov statistic."""
    scaled_stat = ks_stat * sqrt(try_divide(n_a.cast("double") * n_b, n_a + n_b))
    series = aggregate(
        sequence(lit(1), lit(100)),
        lit(0.0),
        lambda acc, k: acc
        + F.pow(-1.0, k - 1) * exp(-2.0 * k * k * scaled_stat * scaled_stat),
    )
    return when(scaled_stat < 0.2, 1.0).otherwise(2 * series)


class DistributionComparison:
    """Compares the distributions of ``features`` in two periods, computing value counts once for all tests.

    Every broadcast table has at most two rows per feature. ``rank_error`` trades accuracy for a smaller shuffle.
    """

    def __init__(
        self,
        baseline: Tables,
        current: Tables,
        features: Sequence[str],
        rank_error: float = 0.0,
    ):
        counts_df = value_counts({"a": baseline, "b": current}, features, rank_error)
        ordered = OrderedRows.of(counts_df, ["feature"], ["value"])
        self._features = create_summary_df(
            counts_df.sparkSession, [(name,) for name in features], "feature string"
        )
        self._counts = ordered.rows
        self._ranked = ordered.with_sums(
            {"up_to_a": "a", "up_to_b": "b"}, {"n_a": "a", "n_b": "b"}
        ).rows

    def _outlines(self, n_bins: int = DECILES) -> DataFrame:
        cdf_diff = F.abs(try_divide("up_to_a", "n_a") - try_divide("up_to_b", "n_b"))
        return self._ranked.groupBy("feature").agg(
            F.sum("a").alias("n_a"),
            F.sum("b").alias("n_b"),
            F.max(cdf_diff).alias("ks_stat"),
            bin_edges("up_to_a", "n_a", n_bins).alias("edges"),
        )

    def _for_every_feature(self, results_df: DataFrame) -> DataFrame:
        return self._features.join(broadcast(results_df), "feature", "left").fillna(0)

    def distances(self) -> DataFrame:
        """Return the sample sizes ``n_a`` and ``n_b`` and the Kolmogorov-Smirnov statistic ``ks_stat`` per feature."""
        return self._for_every_feature(self._outlines().drop("edges"))

    def measures(self, open_ends: bool = False, n_bins: int = DECILES) -> DataFrame:
        """Return ``distances`` plus ``psi``, computed over ``n_bins`` bins, or fewer if values are tied.

        With ``open_ends``, current values outside the baseline range are counted in the outermost bins.
        """
        values_df = self._counts.join(broadcast(self._outlines(n_bins)), "feature")
        if open_ends:
            values_df = values_df.withColumn(
                "value", _clip(array_min("edges"), array_max("edges"))
            )
        binned_df = (
            with_bin_index(values_df, n_bins)
            .groupBy("feature", "n_a", "n_b", "ks_stat", "edges")
            .agg(
                bin_counts("a", n_bins).alias("bins_a"),
                bin_counts("b", n_bins).alias("bins_b"),
            )
        )
        return self._for_every_feature(
            binned_df.select(
                "feature",
                "n_a",
                "n_b",
                effective_bin_count().alias("n_bins"),
                population_stability_index().alias("psi"),
                "ks_stat",
            )
        )

    def verdicts(self, n_bins: int = DECILES) -> DataFrame:
        """Return test results, drift level and PSI rank for features with at least ``MIN_VALUES`` values in each period."""
        psi, p_value = col("psi"), col("p_value")
        return (
            self.measures(n_bins=n_bins)
            .where(least("n_a", "n_b") >= MIN_VALUES)
            .withColumn("p_value", ks_p_value(col("ks_stat"), col("n_a"), col("n_b")))
            .select(
                "feature",
                "n_a",
                "n_b",
                "psi",
                "ks_stat",
                F.round(p_value, 4).alias("p_value"),
                drift_level(psi).alias("drift_level"),
                ((psi > MEDIUM_PSI) | (p_value < SIGNIFICANCE_LEVEL)).alias("drifted"),
                row_number()
                .over(Window.orderBy(F.round(psi, 9).desc(), "feature"))
                .alias("psi_rank"),
            )
        )

    def histograms(self, features: Sequence[str], n_bins: int = 50) -> DataFrame:
        """Return density histograms per feature and period, clipped to the pooled 1st and 99th percentiles."""
        is_selected = col("feature").isin(list(features))
        min_max_aggs = [
            agg_fn(when(col(period) > 0, col("value"))).alias(f"{name}_{period}")
            for period in "ab"
            for name, agg_fn in (("least", F.min), ("most", F.max))
        ]
        bounds_df = (
            self._ranked.where(is_selected)
            .groupBy("feature")
            .agg(
                percentiles([1, 99], "(up_to_a + up_to_b)", "(n_a + n_b)").alias(
                    "clip"
                ),
                *min_max_aggs,
            )
        )
        lower_bound = col("clip")[0]
        upper_bound = col("clip")[1]
        counts_df = self._counts.where(is_selected).join(
            broadcast(bounds_df), "feature"
        )

        def get_period_counts(period: str) -> DataFrame:
            low, high = (
                _clip(lower_bound, upper_bound, f"{name}_{period}")
                for name in ("least", "most")
            )
            padding = when(low == high, 0.5).otherwise(0.0)
            return counts_df.where(col(period) > 0).select(
                "feature",
                lit(period.upper()).alias("period_name"),
                (low - padding).alias("low"),
                (high + padding).alias("high"),
                _clip(lower_bound, upper_bound).alias("value"),
                col(period).alias("n"),
            )

        return _density_bins(union_all(map(get_period_counts, "ab")), n_bins)


def _clip(lower_bound: Column, upper_bound: Column, col_name: str = "value") -> Column:
    return least(greatest(col(col_name), lower_bound), upper_bound)


def _density_bins(counts_df: DataFrame, n_bins: int) -> DataFrame:
    """Compute densities over equal-width bins from ``low`` to ``high`` per feature and period, including empty bins."""
    group_cols = ["feature", "period_name", "low", "high"]
    low = col("low")
    value_range = col("high") - col("low")
    bin_no = col("bin_no")
    raw_bin_no = floor(
        F.round(try_divide(n_bins * (col("value") - low), value_range), 9)
    )
    n_values = coalesce(try_element_at("counts", bin_no), lit(0))
    return (
        counts_df.groupBy(
            *group_cols, least(raw_bin_no, lit(n_bins - 1)).cast("int").alias("bin_no")
        )
        .agg(F.sum("n").alias("n"))
        .groupBy(*group_cols)
        .agg(
            map_from_entries(collect_list(struct("bin_no", "n"))).alias("counts"),
            F.sum("n").alias("n"),
        )
        .withColumn("bin_no", explode(sequence(lit(0), lit(n_bins - 1))))
        .select(
            "feature",
            "period_name",
            "bin_no",
            (low + value_range * bin_no / n_bins).alias("bin_low"),
            (low + value_range * (bin_no + 1) / n_bins).alias("bin_high"),
            n_values.alias("n_values"),
            try_divide(n_values, col("n") * value_range / n_bins).alias("density"),
        )
    )


def compute_baseline_bins(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute decile ``edges``, bin counts ``bins_a`` and the total ``n_a`` per group from ``(keys, value, n)`` counts."""
    ordered = OrderedRows.of(counts_df, keys, ["value"])
    cumulative_df = ordered.with_sums({"up_to": "n"}, {"total": "n"}).rows
    edges_df = cumulative_df.groupBy(*keys).agg(
        bin_edges("up_to", "total").alias("edges")
    )
    binned_df = with_bin_index(
        ordered.rows.join(materialise_for_join(edges_df), list(keys))
    )
    return binned_df.groupBy(*keys, "edges").agg(
        bin_counts("n").alias("bins_a"), F.sum("n").alias("n_a")
    )
