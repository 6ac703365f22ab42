"""Row-level feature and decision expressions for payments."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    floor,
    lit,
    log1p,
    pmod,
    when,
)

from riskloom.functions.wide import number, text
from riskloom.schema import (
    AMOUNT_COL,
    PURCHASER_EMAIL_DOMAIN_COL,
    CARD_COL,
    DAY_SECONDS,
    HOUR_SECONDS,
    LABEL_COL,
    TIME_COL,
    WEEK_SECONDS,
)

DEFAULT_THRESHOLD = 0.5
TIME_CYCLES = {
    "txn_hour": (HOUR_SECONDS, 24),
    "txn_day": (DAY_SECONDS, 7),
    "txn_week": (WEEK_SECONDS, 52),
}


def is_labelled() -> Column:
    """Check whether the row has a valid label: 1 for fraud, 0 for a legitimate payment."""
    return col(LABEL_COL).isin(0, 1)


def elapsed_time_units(unit_seconds: int) -> Column:
    """Convert the transaction time, a relative offset rather than a calendar timestamp, to whole elapsed units."""
    return floor(col(TIME_COL) / unit_seconds)


def build_row_features(available_cols: Collection[str]) -> dict[str, Column]:
    """Build the log amount, cyclic time and card-email key features, skipping any whose inputs are unavailable."""
    features = {}
    if AMOUNT_COL in available_cols:
        features["transactionamt_log"] = log1p(expr(number(AMOUNT_COL)))
    if TIME_COL in available_cols:
        for name, (unit_seconds, period) in TIME_CYCLES.items():
            features[name] = pmod(elapsed_time_units(unit_seconds), lit(period)).cast(
                "int"
            )
    if CARD_COL in available_cols and PURCHASER_EMAIL_DOMAIN_COL in available_cols:
        key_parts = (
            col(CARD_COL).try_cast("bigint").cast("string"),
            expr(text(PURCHASER_EMAIL_DOMAIN_COL)),
        )
        features["card1_email"] = concat_ws(
            "_", *(coalesce(part, lit("nan")) for part in key_parts)
        )
    return features


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def confidence(probability: Column) -> Column:
    """Return ``high``, ``medium`` or ``low`` based on the probability's distance from 0.5."""
    distance = F.abs(probability - 0.5)
    return when(distance > 0.3, "high").when(distance > 0.1, "medium").otherwise("low")
