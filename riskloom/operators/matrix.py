"""Model input with each row's features packed into a single array of doubles.

Joins, shuffles and file I/O are much faster on one array than on four hundred columns, and MLlib and Arrow accept
the array directly.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat

from riskloom.frames import materialised
from riskloom.functions.wide import typed_array, number, quoted
from riskloom.schema import ID_COL, LABEL_COL
from riskloom.sources.folders import Folder
from riskloom.sources.sinks import Table

FEATURES_COL = "features"
# All features share one Parquet dictionary per row group. Once it is full, the rest of the group is plain-encoded.
ROWS_PER_GROUP = 20_000

_FEATURE_NAMES_FILE = "_feature_names.json"


def get_passthrough_columns(df: DataFrame, keep: Sequence[str]) -> list[str]:
    """Return the id, label and ``keep`` columns that exist in ``df``."""
    columns = set(df.columns)
    return [
        name for name in dict.fromkeys([ID_COL, LABEL_COL, *keep]) if name in columns
    ]


@dataclass(frozen=True)
class FeatureMatrix:
    """A DataFrame (``rows``) with a dense ``features`` array, and the feature ``names`` in array order."""

    rows: DataFrame
    names: list[str]

    @classmethod
    def pack(
        cls, df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
    ) -> "FeatureMatrix":
        """Assemble numeric columns into the feature array. Nulls, NaNs and missing columns become 0."""
        columns = set(df.columns)
        values = typed_array(
            number(name, fill=0) if name in columns else "0D" for name in names
        )
        return cls(
            df.select(*get_passthrough_columns(df, keep), values.alias(FEATURES_COL)),
            list(names),
        )

    @classmethod
    def load(cls, folder: Folder) -> "FeatureMatrix":
        """Read a saved matrix."""
        return cls(Table(folder).read(), folder.read_json(_FEATURE_NAMES_FILE))

    def save(self, folder: Folder) -> "FeatureMatrix":
        """Write the matrix and return a copy backed by the saved data."""
        saved_df = Table(folder, rows_per_group=ROWS_PER_GROUP).replace(self.rows)
        folder.write_json(_FEATURE_NAMES_FILE, self.names)
        return self.with_rows(saved_df)

    def materialised(self) -> "FeatureMatrix":
        """Materialise the matrix so that it can be reused without recomputation."""
        return self.with_rows(materialised(self.rows))

    def with_rows(self, df: DataFrame) -> "FeatureMatrix":
        """Return a matrix over ``df`` with the same feature names."""
        return FeatureMatrix(df, self.names)

    def where(self, condition: Column) -> "FeatureMatrix":
        """Filter the rows by ``condition``."""
        return self.with_rows(self.rows.where(condition))

    def extend(self, names: Sequence[str]) -> "FeatureMatrix":
        """Move the given columns to the end of the feature array, filling missing values with 0."""
        extended = concat(
            FEATURES_COL, typed_array(number(name, fill=0) for name in names)
        )
        return FeatureMatrix(
            self.rows.withColumn(FEATURES_COL, extended).drop(*names),
            [*self.names, *names],
        )

    def without(self, names: Collection[str]) -> "FeatureMatrix":
        """Drop the given features from the matrix."""
        keep_mask = typed_array(
            (str(name not in names) for name in self.names), "BOOLEAN"
        )
        df = self.rows.withColumn(
            FEATURES_COL, F.filter(FEATURES_COL, lambda _, i: keep_mask[i])
        )
        return FeatureMatrix(df, [name for name in self.names if name not in names])

    def elements(self) -> dict[str, str]:
        """Map each feature name to the SQL expression that extracts it from the array."""
        return {name: f"{FEATURES_COL}[{i}]" for i, name in enumerate(self.names)}

    def unpack(self, *keep: str) -> DataFrame:
        """Return a DataFrame with the ``keep`` columns and one column per feature."""
        columns = [
            f"{expr} AS {quoted(name)}" for name, expr in self.elements().items()
        ]
        return self.rows.selectExpr(*keep, *columns)
