"""Imputation and scaling of numeric features, fitted on training data and applied to any dataset."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, var_pop

from riskloom.functions.wide import typed_array, constant, number, quoted
from riskloom.operators.distributions import (
    Tables,
    cells,
    feature_name,
    percentiles,
    value_counts,
)
from riskloom.operators.matrix import (
    FEATURES_COL,
    FeatureMatrix,
    get_passthrough_columns,
)
from riskloom.operators.ordered import OrderedRows
from riskloom.schema import get_numeric_features
from riskloom.sources.folders import Folder


class Summary(NamedTuple):
    """Statistics of a feature's non-missing values. ``squares`` is the sum of squared deviations from the mean."""

    n: int = 0
    mean: float = 0.0
    squares: float = 0.0
    least: float | None = None
    most: float | None = None
    median: float = 0.0

    @property
    def deviation(self) -> float:
        """The population standard deviation; exactly 0 for a constant feature."""
        return 0.0 if self.least == self.most else math.sqrt(self.squares / self.n)

    def filled(self, n_rows: int, fill_value: float) -> "Summary":
        """Return the count, mean, squares, min and max after imputing ``fill_value`` in a column of ``n_rows`` rows."""
        n_missing = n_rows - self.n
        if n_missing == 0:
            return self
        if self.n == 0:
            return Summary(n_rows, fill_value, 0.0, fill_value, fill_value, fill_value)
        delta = fill_value - self.mean
        return self._replace(
            n=n_rows,
            mean=self.mean + delta * n_missing / n_rows,
            squares=self.squares + delta * delta * n_missing * self.n / n_rows,
            least=min(self.least, fill_value),
            most=max(self.most, fill_value),
        )


def _min_max_aggregates() -> list[Column]:
    return [F.min("value").alias("least"), F.max("value").alias("most")]


def _summaries_by_feature(
    stats_df: DataFrame, features: Sequence[str]
) -> dict[str, Summary]:
    summaries = {name: Summary(*stats) for name, *stats in stats_df.collect()}
    constant_summaries = {
        name: stats._replace(mean=stats.least)
        for name, stats in summaries.items()
        if stats.least == stats.most
    }
    return {name: Summary() for name in features} | summaries | constant_summaries


def moments(tables: Tables, features: Sequence[str]) -> dict[str, Summary]:
    """Compute each feature's statistics except the median, in one pass that shuffles one row per feature and task."""
    sum_of_squares = var_pop("value") * count("*")
    grouped = cells(tables, features).groupBy("place")
    stats_df = grouped.agg(
        feature_name(features),
        count("*"),
        avg("value"),
        sum_of_squares,
        *_min_max_aggregates(),
    )
    return _summaries_by_feature(stats_df.drop("place"), features)


def summarise(
    tables: Tables, features: Sequence[str], rank_error: float = 0.0
) -> dict[str, Summary]:
    """Compute each feature's statistics including the median, which is exact when ``rank_error`` is 0."""
    counts = value_counts({"n": tables}, features, rank_error).withColumn(
        "mass", col("value") * col("n")
    )
    cumulative = OrderedRows.of(counts, ["feature"], ["value"]).with_sums(
        {"up_to": "n"}, {"total": "n", "sum": "mass"}
    )
    mean = col("sum") / col("total")
    stats_df = cumulative.rows.groupBy("feature").agg(
        F.sum("n"),
        F.max(mean),
        F.sum(col("n") * F.pow(col("value") - mean, 2)),
        *_min_max_aggregates(),
        percentiles([50], "up_to", "total")[0],
    )
    return _summaries_by_feature(stats_df, features)


class ScalingRule(NamedTuple):
    """Parameters for ``(coalesce(value, fill) - centre) / divisor``. Without a ``fill``, missing values stay null."""

    fill: float | None = None
    centre: float = 0.0
    divisor: float = 1.0


@dataclass(frozen=True)
class NumericRules:
    """Imputation and scaling rules, keyed by feature name."""

    rules: Mapping[str, ScalingRule]

    @classmethod
    def median_fill(cls, summaries: Mapping[str, Summary]) -> "NumericRules":
        """Build rules that impute the median, or 0 for a feature with no observed values."""
        return cls(
            {name: ScalingRule(fill=stats.median) for name, stats in summaries.items()}
        )

    @classmethod
    def standard_scale(cls, summaries: Mapping[str, Summary]) -> "NumericRules":
        """Build rules that subtract the mean and divide by the standard deviation, or by 1 if it is 0."""
        return cls(
            {
                name: ScalingRule(None, stats.mean, stats.deviation or 1.0)
                for name, stats in summaries.items()
            }
        )

    @classmethod
    def fill_and_scale(
        cls, train_df: DataFrame, *extra_dfs: DataFrame
    ) -> "NumericRules":
        """Fit median imputation followed by standardisation for every numeric feature, in one pass.

        ``extra_dfs`` hold additional features for a subset of the training rows, such as identity data.
        """
        tables = [train_df, *extra_dfs]
        summaries = summarise(tables, get_numeric_features(*tables))
        n_rows = train_df.count()
        imputed = {
            name: stats.filled(n_rows, stats.median)
            for name, stats in summaries.items()
        }
        return cls(
            {
                name: ScalingRule(stats.median, stats.mean, stats.deviation or 1.0)
                for name, stats in imputed.items()
            }
        )

    @classmethod
    def load(cls, folder: Folder) -> "NumericRules":
        """Read saved rules."""
        return cls(
            {
                name: ScalingRule(**rule)
                for name, rule in folder.read_json("numeric_rules.json").items()
            }
        )

    def save(self, folder: Folder) -> None:
        """Write the rules as JSON."""
        folder.write_json(
            "numeric_rules.json",
            {name: rule._asdict() for name, rule in self.rules.items()},
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the id, the label and one column per transformed feature."""
        columns = [
            f"{expr} AS {quoted(name)}"
            for name, expr in zip(self.rules, self._expressions())
        ]
        return df.selectExpr(*get_passthrough_columns(df, ()), *columns)

    def matrix(self, df: DataFrame, keep: Sequence[str] = ()) -> FeatureMatrix:
        """Return the transformed features as a ``FeatureMatrix``. The rules must impute missing values."""
        values = typed_array(self._expressions()).alias(FEATURES_COL)
        return FeatureMatrix(
            df.select(*map(quoted, get_passthrough_columns(df, keep)), values),
            list(self.rules),
        )

    def _expressions(self) -> list[str]:
        return [
            (
                number(name, fill)
                if (centre, divisor) == (0.0, 1.0)
                else f"({number(name, fill)} - {constant(centre)}) / {constant(divisor)}"
            )
            for name, (fill, centre, divisor) in self.rules.items()
        ]
