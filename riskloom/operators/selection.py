"""Find the k-th smallest integer in each stratum without sorting or shuffling the rows.

Each pass builds a histogram of a single column and narrows the search to the bucket containing the target rank.
The result is a cutoff value, which turns an exact-size sample or split of a wide table into a plain filter.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, shiftright, when

HISTOGRAM_BITS = 12


class _ValueRange(NamedTuple):
    low: int
    high: int
    size: int
    rows_below: int


class Cutoff(NamedTuple):
    """A ``value``, the number of rows below it and the number of rows equal to it."""

    value: int
    rows_below: int
    rows_equal: int


class RankFinder:
    """Finds values by rank. ``stratum`` and ``value`` are integer columns; ``stratum`` must have low cardinality."""

    def __init__(self, df: DataFrame, value: Column, stratum: Column | None = None):
        stratum = lit(0) if stratum is None else stratum
        self._values = df.select(
            stratum.alias("stratum"), value.cast("bigint").alias("value")
        ).dropna()
        self._spans = {
            row["stratum"]: _ValueRange(row["low"], row["high"], row["size"], 0)
            for row in self._summarise(self._values, "stratum")
        }

    def size(self, stratum: int = 0) -> int:
        """Return the number of rows in the stratum."""
        return self._spans[stratum].size if stratum in self._spans else 0

    def find(self, ranks: Mapping[int, int]) -> dict[int, Cutoff]:
        """Return each stratum's cutoff at the given rank. Ranks run from 1 to the stratum's size."""
        spans = {stratum: self._spans[stratum] for stratum in ranks}
        while unresolved_spans := {
            stratum: span for stratum, span in spans.items() if span.low < span.high
        }:
            buckets = self._histogram(unresolved_spans)
            for stratum, span in unresolved_spans.items():
                rows_below = span.rows_below
                for bucket in (row for row in buckets if row["stratum"] == stratum):
                    if rows_below + bucket["size"] >= ranks[stratum]:
                        spans[stratum] = _ValueRange(
                            bucket["low"], bucket["high"], bucket["size"], rows_below
                        )
                        break
                    rows_below += bucket["size"]
                else:
                    raise ValueError(
                        f"Stratum {stratum} has fewer than {ranks[stratum]} rows"
                    )
        return {
            stratum: Cutoff(span.low, span.rows_below, span.size)
            for stratum, span in spans.items()
        }

    def _histogram(self, spans: Mapping[int, _ValueRange]) -> list:
        """Return the non-empty buckets in ascending order, at most about ``2 ** HISTOGRAM_BITS`` per span."""
        bucket_exprs = []
        for stratum, span in spans.items():
            is_small = span.size <= 2**HISTOGRAM_BITS
            shift = (
                0
                if is_small
                else max((span.high - span.low).bit_length() - HISTOGRAM_BITS, 0)
            )
            in_span = (col("stratum") == stratum) & col("value").between(
                span.low, span.high
            )
            bucket_exprs.append(when(in_span, shiftright("value", shift)))
        low = min(span.low for span in spans.values())
        high = max(span.high for span in spans.values())
        candidates = self._values.where(col("value").between(low, high))
        bucketed = candidates.withColumn("bucket", coalesce(*bucket_exprs)).where(
            "bucket IS NOT NULL"
        )
        return sorted(
            self._summarise(bucketed, "stratum", "bucket"), key=lambda row: row["low"]
        )

    @staticmethod
    def _summarise(df: DataFrame, *keys: str) -> list:
        agg_exprs = [
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("size"),
        ]
        return df.groupBy(*keys).agg(*agg_exprs).collect()
