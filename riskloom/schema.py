"""Column names, schemas and column roles for the payment tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

ID_COL = "transactionid"
LABEL_COL = "isfraud"
TIME_COL = "transactiondt"
AMOUNT_COL = "transactionamt"
PRODUCT_COL = "productcd"
CARD_COL = "card1"
ADDRESS_COL = "addr1"
PURCHASER_EMAIL_DOMAIN_COL = "p_emaildomain"

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS


def numbered(prefix: str, count: int) -> tuple[str, ...]:
    """Return the column names ``prefix1`` through ``prefix<count>``."""
    return tuple(f"{prefix}{number}" for number in range(1, count + 1))


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


TRANSACTION_SCHEMA = StructType(
    _make_fields(LongType(), ID_COL)
    + _make_fields(IntegerType(), LABEL_COL)
    + _make_fields(LongType(), TIME_COL)
    + _make_fields(DoubleType(), AMOUNT_COL)
    + _make_fields(StringType(), PRODUCT_COL)
    + _make_fields(LongType(), CARD_COL)
    + _make_fields(DoubleType(), "card2", "card3")
    + _make_fields(StringType(), "card4")
    + _make_fields(DoubleType(), "card5")
    + _make_fields(StringType(), "card6")
    + _make_fields(DoubleType(), ADDRESS_COL, "addr2", "dist1", "dist2")
    + _make_fields(StringType(), PURCHASER_EMAIL_DOMAIN_COL, "r_emaildomain")
    + _make_fields(DoubleType(), *numbered("c", 14), *numbered("d", 15))
    + _make_fields(StringType(), *numbered("m", 9))
    + _make_fields(DoubleType(), *numbered("v", 339))
)

# Suffixes of the id_NN columns that are strings; the rest are numeric.
_STRING_IDENTITY_NUMBERS = (12, 15, 16, 23, 27, 28, 29, 30, 31, 33, 34, 35, 36, 37, 38)

IDENTITY_SCHEMA = StructType(
    _make_fields(LongType(), ID_COL)
    + [
        StructField(
            f"id_{number:02d}",
            StringType() if number in _STRING_IDENTITY_NUMBERS else DoubleType(),
        )
        for number in range(1, 39)
    ]
    + _make_fields(StringType(), "devicetype", "deviceinfo")
)

# Core payment attributes, which are also the declared fields of a scoring request.
CORE_NUMERIC_COLUMNS = (
    TIME_COL,
    AMOUNT_COL,
    CARD_COL,
    "card2",
    "card3",
    "card5",
    ADDRESS_COL,
    "addr2",
    "dist1",
    "dist2",
)
CORE_CATEGORICAL_COLUMNS = (
    PRODUCT_COL,
    "card4",
    "card6",
    PURCHASER_EMAIL_DOMAIN_COL,
    "r_emaildomain",
)

# Columns whose types are validated by the data quality checks.
EXPECTED_NUMERIC_COLUMNS = CORE_NUMERIC_COLUMNS + numbered("c", 14) + numbered("d", 15)

# Features monitored for drift in live requests and in the payment history, respectively.
REQUEST_FEATURES = (AMOUNT_COL, CARD_COL, ADDRESS_COL, "dist1", "dist2")
MONITORED_FEATURES = (
    REQUEST_FEATURES + numbered("c", 9) + numbered("d", 9) + numbered("v", 49)
)


def normalize_column_name(name: str) -> str:
    """Return the canonical form of a column name, accepting variants such as ``TransactionID`` and ``id-01``."""
    lower_name = name.lower()
    return (
        "id_" + lower_name.removeprefix("id-")
        if lower_name.startswith("id-")
        else lower_name
    )


def column_role(field: StructField) -> str:
    """Classify a field as ``id``, ``label``, ``categorical``, ``numeric`` or ``other`` (unsupported by the models)."""
    if field.name in (ID_COL, LABEL_COL):
        return "id" if field.name == ID_COL else "label"
    if isinstance(field.dataType, StringType):
        return "categorical"
    return "numeric" if isinstance(field.dataType, NumericType) else "other"


def get_numeric_features(*dfs: DataFrame) -> list[str]:
    """Return the numeric column names in schema order, excluding the ID and label."""
    return [
        field.name
        for df in dfs
        for field in df.schema
        if column_role(field) == "numeric"
    ]


def get_categorical_features(df: DataFrame) -> list[str]:
    """Return the categorical (string) column names in schema order."""
    return [field.name for field in df.schema if column_role(field) == "categorical"]
