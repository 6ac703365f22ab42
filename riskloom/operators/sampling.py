"""Exact-size samples and splits, class weights and simulated scenarios. None of them shuffles the input table."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from riskloom.functions.draws import SEED, random_rank, uniform
from riskloom.functions.payments import is_labelled
from riskloom.functions.wide import number
from riskloom.operators.selection import RankFinder
from riskloom.schema import AMOUNT_COL, ID_COL, LABEL_COL, TIME_COL

EARLY_PERIOD_FRACTION = 0.7
VALIDATION_FRACTION = 0.2


class ClassSizes(NamedTuple):
    """Row counts by label: ``sizes[0]`` is legitimate, ``sizes[1]`` fraud."""

    legit: int
    fraud: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassSizes":
        """Count the rows labelled 0 and 1."""
        return cls(
            *df.agg(
                count_if(col(LABEL_COL) == 0), count_if(col(LABEL_COL) == 1)
            ).first()
        )

    @property
    def fraud_weight(self) -> float:
        """The fraud class weight that gives both classes the same total weight when legitimate rows have weight 1."""
        return self.legit / self.fraud

    @property
    def balanced_weights(self) -> tuple[float, float]:
        """The ``(legit, fraud)`` class weights that ``balanced_weight`` assigns."""
        return sum(self) / (2.0 * self.legit), sum(self) / (2.0 * self.fraud)

    def of_own_class(self) -> Column:
        """Return the size of each labelled row's class."""
        return value_by_class(self.legit, self.fraud).cast("bigint")

    def balanced_weight(self) -> Column:
        """Return row weights that sum to the row count and give each class half of the total."""
        return sum(self) / (2.0 * self.of_own_class())


def value_by_class(legit_value: float, fraud_value: float) -> Column:
    """Return ``fraud_value`` for fraud rows and ``legit_value`` otherwise."""
    return when(col(LABEL_COL) == 1, fraud_value).otherwise(legit_value)


class StratifiedSampler:
    """Samples exact row counts without replacement by taking the lowest random ranks in each stratum."""

    def __init__(
        self, df: DataFrame, salt: str, seed: int = SEED, stratified: bool = True
    ):
        self._stratum = (
            when(is_labelled(), col(LABEL_COL).cast("int")) if stratified else lit(0)
        )
        self._ticket = random_rank(ID_COL, salt, seed)
        self._finder = RankFinder(df, self._ticket, self._stratum)
        self.sizes = ClassSizes(self._finder.size(0), self._finder.size(1))

    def draw(self, quotas: Sequence[int]) -> Column:
        """Return a predicate that selects ``quotas[s]`` rows of stratum ``s``, or all of them if it has fewer."""
        cutoff_ranks = {
            stratum: quota
            for stratum, quota in enumerate(quotas)
            if 0 < quota < self.sizes[stratum]
        }
        is_sampled = self._stratum.isin(
            [s for s, quota in enumerate(quotas) if quota >= self.sizes[s]]
        )
        for stratum, cutoff in self._finder.find(cutoff_ranks).items():
            is_sampled |= (self._stratum == stratum) & (self._ticket <= cutoff.value)
        return coalesce(is_sampled, lit(False))


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {fraction}")


def uniform_sample(
    df: DataFrame,
    fraction: float | None = None,
    n_rows: int | None = None,
    seed: int = SEED,
) -> tuple[DataFrame, int]:
    """Sample exactly ``n_rows`` rows or, if omitted, a rounded ``fraction`` of them. Also return the input row count."""
    sampler = StratifiedSampler(df, "sample", seed, stratified=False)
    total_rows = sum(sampler.sizes)
    if n_rows is None:
        _validate_fraction(fraction)
        n_rows = round(fraction * total_rows)
    return df.where(sampler.draw([n_rows])), total_rows


def stratified_sample(
    df: DataFrame, fraction: float, seed: int = SEED
) -> tuple[DataFrame, ClassSizes]:
    """Sample ``fraction`` of each class, rounded down. Also return the input class sizes."""
    _validate_fraction(fraction)
    sampler = StratifiedSampler(df, "class sample", seed)
    return (
        df.where(sampler.draw([math.floor(fraction * size) for size in sampler.sizes])),
        sampler.sizes,
    )


def balanced_sample(df: DataFrame, seed: int = SEED) -> tuple[DataFrame, ClassSizes]:
    """Undersample the majority class to the size of the minority class. Also return the input class sizes."""
    sampler = StratifiedSampler(df, "undersample", seed)
    return df.where(sampler.draw([min(sampler.sizes)] * 2)), sampler.sizes


def fraud_enriched_sample(df: DataFrame, n_rows: int, seed: int = SEED) -> DataFrame:
    """Sample up to ``n_rows`` labelled rows, a quarter of them fraud if enough are available."""
    sampler = StratifiedSampler(df, "fraud-rich sample", seed)
    if sum(sampler.sizes) <= n_rows:
        return df.where(is_labelled())
    n_fraud = min(sampler.sizes.fraud, n_rows // 4)
    return df.where(sampler.draw([n_rows - n_fraud, n_fraud]))


def validation_quotas(sizes: ClassSizes, fraction: float) -> list[int]:
    """Return validation row counts per class: ``fraction`` of all rows, rounded up and allocated by largest remainder."""
    total = sum(sizes)
    n_validation = math.ceil(Fraction(str(fraction)) * total)
    quotas, remainders = map(
        list, zip(*(divmod(n_validation * size, max(total, 1)) for size in sizes))
    )
    quotas[remainders.index(max(remainders))] += n_validation - sum(quotas)
    return quotas


def held_out(
    df: DataFrame, fraction: float = VALIDATION_FRACTION, seed: int = SEED
) -> Column:
    """Return a predicate on id and label that selects a stratified validation set, preserving the fraud rate."""
    _validate_fraction(fraction)
    sampler = StratifiedSampler(df, "validation", seed)
    return sampler.draw(validation_quotas(sampler.sizes, fraction))


def split_name(is_held_out: Column) -> Column:
    """Return the ``split_name`` column: 'validation' or 'train'."""
    return when(is_held_out, "validation").otherwise("train").alias("split_name")


def early_period_row_count(n_rows: int, fraction: float) -> int:
    """Return how many of ``n_rows`` payments belong to the early period."""
    _validate_fraction(fraction)
    return math.floor(fraction * n_rows)


def in_early_period(df: DataFrame, fraction: float = EARLY_PERIOD_FRACTION) -> Column:
    """Return a predicate that selects the first ``fraction`` of rows by time, then id. It supports scan pruning."""
    event_time = col(TIME_COL)
    time_finder = RankFinder(df, event_time)
    n_early = early_period_row_count(time_finder.size(), fraction)
    if n_early == 0:
        return lit(False)
    cutoff = time_finder.find({0: n_early})[0]
    if cutoff.rows_below + cutoff.rows_equal == n_early:
        return event_time <= cutoff.value
    tie_breaker = among_lowest_ids(
        df.where(event_time == cutoff.value), n_early - cutoff.rows_below
    )
    return (event_time < cutoff.value) | ((event_time == cutoff.value) & tie_breaker)


def among_lowest_ids(df: DataFrame, n_rows: int) -> Column:
    """Return a predicate that selects the ``n_rows`` lowest ids."""
    id_finder = RankFinder(df, col(ID_COL))
    if not 0 < n_rows < id_finder.size():
        return lit(n_rows > 0)
    return col(ID_COL) <= id_finder.find({0: n_rows})[0].value


def with_class_weights(df: DataFrame) -> DataFrame:
    """Return the labelled rows with ``cost_weight`` and ``balanced_weight``; both are null if a class is absent."""
    sizes = ClassSizes.of(df)
    if min(sizes) == 0:
        cost_weight = balanced_weight = lit(None).cast("double")
    else:
        cost_weight = value_by_class(1.0, sizes.fraud_weight)
        balanced_weight = sizes.balanced_weight()
    return df.where(is_labelled()).withColumns(
        {"cost_weight": cost_weight, "balanced_weight": balanced_weight}
    )


def simulate_fraud_wave(
    df: DataFrame,
    growth_factor: float = 2.5,
    count_features: Sequence[str] = ("c1", "c2", "c3"),
    seed: int = SEED,
) -> DataFrame:
    """Simulate a surge in fraud, adding ``original_isfraud`` and ``amount_spiked`` columns.

    The fraud count is scaled by ``growth_factor`` by relabelling at most 10% of the legitimate rows. A third of the
    original fraud rows (at most 500) have their amount multiplied by 3 to 8, and all original fraud rows have their
    ``count_features`` multiplied by 1.5 to 3.
    """
    sampler = StratifiedSampler(df, "fraud wave", seed)
    n_legit, n_fraud = sampler.sizes
    is_sampled = sampler.draw(
        [
            min(math.floor((growth_factor - 1) * n_fraud), n_legit // 10),
            min(n_fraud // 3, 500),
        ]
    )
    was_fraud = col(LABEL_COL).eqNullSafe(1)

    def scale_column(name: str, condition: Column, low: float, high: float) -> Column:
        factor = when(
            condition, uniform(ID_COL, f"fraud wave {name}", seed, low, high)
        ).otherwise(1.0)
        return expr(number(name)) * factor

    column_updates: Mapping[str, Column] = {
        "original_isfraud": col(LABEL_COL),
        "amount_spiked": is_sampled & was_fraud,
        LABEL_COL: when(is_sampled, 1).otherwise(col(LABEL_COL)),
        AMOUNT_COL: scale_column(AMOUNT_COL, is_sampled & was_fraud, 3.0, 8.0),
        **{
            name: scale_column(name, was_fraud, 1.5, 3.0)
            for name in count_features
            if name in df.columns
        },
    }
    return df.withColumns(column_updates)
