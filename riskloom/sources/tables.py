"""Readers for input tables, stored in a data folder as ``<name>.parquet`` or ``<name>.csv`` (a file or directory)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    lit,
    raise_error,
    spark_partition_id,
    transform,
    when,
)
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from riskloom.frames import prepare_shuffle_hash_side
from riskloom.functions.parsing import decimal_number, parse_whole_number
from riskloom.functions.payments import is_labelled
from riskloom.functions.wide import typed_array, quoted, text
from riskloom.schema import (
    ID_COL,
    IDENTITY_SCHEMA,
    TRANSACTION_SCHEMA,
    normalize_column_name,
)
from riskloom.sources.folders import Folder, get_file_size

ROW_GROUP_BYTES = 128 * 1024 * 1024
SMALL_INPUT_BYTES = 8 * 1024 * 1024
MIN_BYTES_PER_TASK = 192 * 1024

_DECLARED_TYPES = {
    field.name: field.dataType for field in [*TRANSACTION_SCHEMA, *IDENTITY_SCHEMA]
}


def find_table_file(spark: SparkSession, data_dir: str, table_name: str) -> str | None:
    """Return the table's file name within ``data_dir``, or ``None`` if it is not found."""
    folder = Folder(spark, str(data_dir))
    return next(
        (
            file_name
            for file_name in (f"{table_name}.parquet", f"{table_name}.csv")
            if folder.has(file_name)
        ),
        None,
    )


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, infer_types: bool = False
) -> DataFrame:
    """Read an input table and normalize its column names. ``infer_types`` only applies to CSV; see ``read_csv``."""
    file_name = find_table_file(spark, data_dir, table_name)
    if file_name is None:
        raise FileNotFoundError(
            f"{data_dir} holds neither {table_name}.parquet nor {table_name}.csv"
        )
    if file_name.endswith(".csv"):
        return read_csv(spark, f"{data_dir}/{file_name}", infer_types)
    return normalize_column_names(spark.read.parquet(f"{data_dir}/{file_name}"))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that has too few splits, ahead of expensive per-row work.

    A small table may be a single Parquet row group, which is read by one task. It is then repartitioned by its
    unique ``key`` to use the idle cores. A table that already has enough splits is not shuffled.
    """
    spark = df.sparkSession
    input_files = df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if 2 * len(input_files) > num_cores or key not in df.columns:
        return df
    total_bytes = sum(get_file_size(spark, uri) for uri in input_files)
    if total_bytes > ROW_GROUP_BYTES:
        return df
    num_splits = (
        len(input_files)
        if total_bytes < SMALL_INPUT_BYTES
        else df.select(spark_partition_id()).distinct().count()
    )
    num_partitions = min(num_cores, total_bytes // MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions, key)
        if 0 < 2 * num_splits <= num_partitions
        else df
    )


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded CSV lines, repartitioning for parallelism if needed."""
    return spread(read_table(spark, data_dir, "upload_lines"), "line_id")


def read_transactions(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read the ``train`` or ``test`` transactions, repartitioning for parallelism if needed."""
    return spread(read_table(spark, data_dir, f"{dataset}_transaction"), ID_COL)


def read_csv(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Read a payment CSV file with a header row.

    Known columns use their declared types, and a malformed value fails the read. Other columns are read as
    strings. With ``infer_types``, types are inferred from the data instead, at the cost of a second pass.
    """
    reader = spark.read.options(
        header=True, escape='"', nanValue="nan", mode="FAILFAST"
    )
    if infer_types:
        return infer_numeric_types(normalize_column_names(reader.csv(path)))
    names = [normalize_column_name(name) for name in reader.csv(path).columns]
    column_types = {name: _DECLARED_TYPES.get(name, StringType()) for name in names}
    # Exports often write nullable integers as '12.0', which the CSV reader would reject.
    integer_types = {
        name: data_type.simpleString()
        for name, data_type in column_types.items()
        if isinstance(data_type, IntegralType)
    }
    fields = [
        StructField(name, StringType() if name in integer_types else column_types[name])
        for name in names
    ]
    df = reader.csv(path, schema=StructType(fields))
    return df.withColumns(
        {
            name: _parse_integer_strict(name, data_type)
            for name, data_type in integer_types.items()
        }
    )


def infer_numeric_types(raw_df: DataFrame) -> DataFrame:
    """Cast string columns declared as numeric, skipping any column that contains a non-numeric value."""
    candidate_cols = [
        name
        for name in raw_df.columns
        if isinstance(_DECLARED_TYPES.get(name), NumericType)
    ]

    def index_if_invalid(value: Column, index: Column) -> Column:
        return when(~value.isin("", "nan") & decimal_number(value).isNull(), index)

    invalid_indices = array_compact(
        transform(typed_array(map(quoted, candidate_cols), "STRING"), index_if_invalid)
    )
    numeric_cols = set(candidate_cols) - {
        candidate_cols[index]
        for (index,) in raw_df.select(explode(invalid_indices)).distinct().collect()
    }

    def build_cast_expr(name: str) -> str:
        return f"try_cast({text(name)} AS {'DECIMAL(38, 0)' if name == ID_COL else 'DOUBLE'}) AS {quoted(name)}"

    return raw_df.selectExpr(
        *(
            build_cast_expr(name) if name in numeric_cols else quoted(name)
            for name in raw_df.columns
        )
    )


def _parse_integer_strict(name: str, data_type: str) -> Column:
    value = col(quoted(name))
    parse_error = raise_error(
        concat(lit(f"Column {name} must hold whole numbers, not "), value)
    )
    return when(
        ~value.isin("", "nan"),
        coalesce(parse_whole_number(value, data_type), parse_error),
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns to their canonical form."""
    names = [normalize_column_name(name) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


@dataclass(frozen=True)
class Payments:
    """Transactions and their optional identity records. Identity records may contain duplicates."""

    transactions: DataFrame
    identities: DataFrame

    def __post_init__(self) -> None:
        overlapping_cols = set(self.transactions.columns) & set(
            self.identities.columns
        ) - {ID_COL}
        if overlapping_cols:
            raise ValueError(
                f"Transactions and identities both have the columns {sorted(overlapping_cols)}"
            )

    def where(self, condition: Column) -> "Payments":
        """Return the payments whose transactions match ``condition``."""
        return Payments(self.transactions.where(condition), self.identities)

    def merged(self, num_partitions: int = 0) -> DataFrame:
        """Left join transactions to deduplicated identities, returning one row per transaction.

        The larger table determines the partition count, so tasks stay small even if few transactions have an identity.
        Callers that will repartition the result by ID can pass ``num_partitions`` to avoid a second shuffle.
        """
        num_rows = max(self.transactions.count(), self.identities.count())
        identities_df = prepare_shuffle_hash_side(
            self.identities, ID_COL, num_rows, num_partitions
        ).dropDuplicates([ID_COL])
        return spread(self.transactions, ID_COL).join(
            identities_df.hint("shuffle_hash"), ID_COL, "left"
        )

    def column_groups(self) -> list[DataFrame]:
        """Return the transactions and their deduplicated identities as two DataFrames sharing only the ID column.

        Together they hold every non-null value of the joined table. That is enough for per-column statistics and
        avoids shuffling the wide transaction rows.
        """
        return [
            self.transactions,
            self.identities.dropDuplicates([ID_COL]).join(
                self.transaction_ids(), ID_COL, "left_semi"
            ),
        ]

    def transaction_ids(self) -> DataFrame:
        """Return the transaction IDs with a sort-merge join hint.

        Spark estimates one column out of hundreds as a proportional share of the compressed file size, so without
        the hint it would broadcast millions of IDs.
        """
        return self.transactions.select(ID_COL).hint("merge")


def read_payments(
    spark: SparkSession, data_dir: str, dataset: str, infer_types: bool = False
) -> Payments:
    """Read the ``train`` or ``test`` transactions and their identities."""
    table_names = (f"{dataset}_transaction", f"{dataset}_identity")
    return Payments(
        *(
            read_table(spark, data_dir, table_name, infer_types)
            for table_name in table_names
        )
    )


def read_labelled_payments(spark: SparkSession, data_dir: str) -> Payments:
    """Read the training payments that have a known label."""
    return read_payments(spark, data_dir, "train").where(is_labelled())
