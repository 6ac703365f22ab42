"""Spending statistics per card and per billing address."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnan, lit, stddev_samp, when

from riskloom.frames import materialised
from riskloom.functions.wide import number
from riskloom.operators.lookup import LookupSpec, lookup_join_all
from riskloom.operators.matrix import FeatureMatrix
from riskloom.schema import ADDRESS_COL, AMOUNT_COL, CARD_COL, ID_COL
from riskloom.session import run_in_parallel
from riskloom.sources.folders import Folder
from riskloom.sources.sinks import Table

ENTITY_STATISTICS = {CARD_COL: ("count", "mean", "std"), ADDRESS_COL: ("count", "mean")}
INPUT_COLUMNS = (CARD_COL, ADDRESS_COL, AMOUNT_COL)
DEVIATION_FEATURE = "amt_deviation_from_card_mean"

_AGGREGATES = {"count": count, "mean": avg, "std": stddev_samp}
_BYTES_PER_ENTITY = 64


def statistic_name(key: str, statistic: str) -> str:
    """Return the feature name for the given entity key and statistic."""
    return f"{key}_txn_{statistic}"


FEATURE_NAMES = (
    *(
        statistic_name(key, name)
        for key, names in ENTITY_STATISTICS.items()
        for name in names
    ),
    DEVIATION_FEATURE,
)


def _entity_key(col_name: str) -> Column:
    return when(~isnan(col_name), col(col_name))


@dataclass(frozen=True)
class EntityStatistics:
    """A statistics table and its row count for each key column. Null and NaN keys are excluded."""

    tables: Mapping[str, DataFrame]
    sizes: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame) -> "EntityStatistics":
        """Aggregate transaction amounts by each entity key column present in ``df``."""
        keys = [
            key for key in ENTITY_STATISTICS if {key, AMOUNT_COL} <= set(df.columns)
        ]
        amount = expr(number(AMOUNT_COL))

        def aggregate_by_key(key: str) -> tuple[DataFrame, int]:
            agg_exprs = [
                _AGGREGATES[name](amount).alias(statistic_name(key, name))
                for name in ENTITY_STATISTICS[key]
            ]
            stats_df = materialised(
                df.groupBy(_entity_key(key).alias("key"))
                .agg(*agg_exprs)
                .where("key IS NOT NULL")
            )
            return stats_df, stats_df.count()

        results = dict(
            zip(
                keys,
                run_in_parallel(
                    df.sparkSession,
                    [lambda key=key: aggregate_by_key(key) for key in keys],
                ),
            )
        )
        return cls(
            {key: results[key][0] for key in keys},
            {key: results[key][1] for key in keys},
        )

    @classmethod
    def load(cls, folder: Folder) -> "EntityStatistics":
        """Load saved statistics from ``folder``."""
        sizes = folder.read_json("entities.json")
        return cls(
            {key: Table(folder / f"{key}_statistics").read() for key in sizes}, sizes
        )

    def save(self, folder: Folder) -> None:
        """Write one table per key column, along with the row counts."""
        for key, stats_df in self.tables.items():
            Table(folder / f"{key}_statistics").replace(stats_df)
        folder.write_json("entities.json", self.sizes)

    @property
    def names(self) -> list[str]:
        """The names of the features that ``attach`` adds, in order."""
        names = [
            statistic_name(key, name)
            for key in self.tables
            for name in ENTITY_STATISTICS[key]
        ]
        return [*names, DEVIATION_FEATURE] if CARD_COL in self.tables else names

    def attach(self, df: DataFrame, id_col: str = ID_COL) -> DataFrame:
        """Join entity statistics (null for unseen entities) and add the amount's absolute deviation from the card mean."""

        def column_or_null(col_name: str) -> Column:
            return _entity_key(col_name) if col_name in df.columns else lit(None)

        lookups = [
            LookupSpec(
                column_or_null(key).try_cast(stats_df.schema["key"].dataType),
                stats_df,
                self.sizes[key] * _BYTES_PER_ENTITY,
            )
            for key, stats_df in self.tables.items()
        ]
        df = lookup_join_all(df, lookups, id_col)
        if CARD_COL not in self.tables:
            return df
        return df.withColumn(
            DEVIATION_FEATURE,
            F.abs(column_or_null(AMOUNT_COL) - col(statistic_name(CARD_COL, "mean"))),
        )

    def extend(self, matrix: FeatureMatrix, id_col: str = ID_COL) -> FeatureMatrix:
        """Append the statistics to a matrix that includes the raw ``INPUT_COLUMNS``, and add a ``card_seen`` flag."""
        enriched_df = self.attach(matrix.rows, id_col)
        card_seen = (
            col(statistic_name(CARD_COL, "count")).isNotNull()
            if CARD_COL in self.tables
            else lit(False)
        )
        return matrix.with_rows(enriched_df.withColumn("card_seen", card_seen)).extend(
            self.names
        )
