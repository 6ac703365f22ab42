"""Reproducible orders from built-in functions alone: global positions, and keyed permutations of them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    lit,
    pmod,
    sequence,
    shiftright,
    sqrt,
    when,
    xxhash64,
)

from riskloom.llm.columns import integer_divide, get_shuffle_partitions
from riskloom.operators.lookup import materialise_for_join

FEISTEL_ROUNDS = 6
SLICES_PER_PARTITION = 8


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Where ``index`` goes under the permutation of ``0 .. count - 1`` that ``key`` selects.

    A Feistel network permutes the smallest square that holds ``count``. A result beyond ``count`` is sent through the
    network again until it lands inside: cycle walking (Black and Rogaway, 2002). A walk visits no spare value twice,
    so their number bounds it exactly, and only about two in ``sqrt(count)`` indices walk at all.
    """
    side = ceil(sqrt(count))
    side += (side * side < count).cast("bigint")

    def feistel_round(value: Column, number: Column) -> Column:
        left = integer_divide(value, side)
        right = value % side
        return right * side + (left + pmod(xxhash64(key, number, right), side)) % side

    def network(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(FEISTEL_ROUNDS)), value, feistel_round)

    def until_inside(step: Callable[[Column], Column]) -> Callable[[Column], Column]:
        turns = sequence(lit(1), ceil(sqrt(side * side - count)))
        return lambda start: aggregate(
            turns, start, lambda at, _: when(at < count, at).otherwise(step(at))
        )

    # Two nested loops, each as long as the root of the bound, spare building one long array of turns.
    first = network(index.cast("bigint"))
    walk = until_inside(until_inside(network))
    return when(first < count, first).otherwise(walk(first))


def with_hash_slice(rows: DataFrame, order: str) -> DataFrame:
    """Add ``slice``: which of some equally wide ranges the 64-bit hash ``order`` lies in. Slices rise with it."""
    bits = (SLICES_PER_PARTITION * get_shuffle_partitions(rows) - 1).bit_length()
    return rows.withColumn("slice", shiftright(order, 64 - bits))


def with_prefix_sums(
    rows: DataFrame, slices: DataFrame, group: list[str], order: list[str]
) -> DataFrame:
    """Add ``<name>_before``, the sum of column ``<name>`` over the earlier rows of the same group.

    ``slices`` holds the sums of those columns for each group and slice. A window then spans only one slice of the
    rows, or a group's slice totals, however large the group.
    """
    keys = [*group, "slice"]
    names = [name for name in slices.columns if name not in keys]

    def before(name: str, within: list[Column | str], by: list[str]) -> Column:
        earlier = (
            Window.partitionBy(*within)
            .orderBy(*by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(name).over(earlier) - col(name)

    starts = slices.select(
        *keys,
        *(before(name, group, ["slice"]).alias(f"{name}_before") for name in names),
    )
    totals = {
        f"{name}_before": col(f"{name}_before") + before(name, keys, order)
        for name in names
    }
    return rows.join(materialise_for_join(starts), keys).withColumns(totals)
