"""Mixing sources to target weights, from built-in functions alone.

Each source is a *tape*: its documents in a seeded random order, over and over, up to the source's target. Tapes are
cut into blocks of equal size, which gives each source an exact quota of blocks. A binary tree then splits the quotas
among the output shards, at each node by a multivariate hypergeometric draw, just as a shuffle of all blocks would
(Gustedt, 2008). Each shard takes its own range of every source's permuted blocks and shuffles what it got.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from riskloom.frames import materialised
from riskloom.functions.draws import SEED
from riskloom.llm.columns import (
    integer_divide,
    restore_passthrough_columns,
    alias_passthrough_columns,
    get_shuffle_partitions,
)
from riskloom.llm.permutation import permute_index, with_hash_slice, with_prefix_sums
from riskloom.operators.lookup import materialise_for_join

# Beyond this many standard deviations a hypergeometric tail is less likely than a double can tell.
_TAIL_STDDEVS = 9
_LEVELS_PER_TASK = 4


@dataclass(frozen=True)
class MixConfig:
    """What a mix is made of. Sizes are in the unit of the documents' sizes, such as words or tokens.

    ``weights`` maps sources to weights, where an unnamed source weighs 0; or it is a sequence that the sources take
    in turn, in code point order with null last. The sources share ``budget`` times the size of the corpus by weight.
    None gets more than ``max_repeats`` times its own size, and what it cannot take is shared among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 2.0
    block_size: int = 2048
    shard_size: int = 2**20
    seed: int = SEED

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "A recipe needs weights, and no weight, budget or repeat limit may be negative"
            )
        if not 0 < self.block_size <= self.shard_size:
            raise ValueError("block_size must be positive and at most shard_size")


def mix_sources(
    docs: DataFrame,
    recipe: MixConfig,
    size: Column,
    source_col: str = "source",
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The mix itself: the drawn rows of ``draw_mix`` with their ``slot``, shard by shard in shuffled order."""
    drawn = sample_mix(docs, recipe, size, source_col, key).where(
        col("shard").isNotNull()
    )
    identity = [source_col, "source_row", "epoch"]
    order = [xxhash64(lit(recipe.seed), *identity), *identity]
    shuffled = drawn.repartition("shard").sortWithinPartitions("shard", *order)
    slot = (
        row_number().over(Window.partitionBy("shard").orderBy(order)).cast("bigint") - 1
    )
    return shuffled.withColumn("slot", slot)


def sample_mix(
    docs: DataFrame,
    recipe: MixConfig,
    size: Column,
    source_col: str = "source",
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Each row of ``docs`` as often as the mix draws it, or once with null ``epoch`` and ``shard`` if it never does.

    Adds or replaces ``size``, ``source_size``, ``target``, ``source_row`` (the row's number within its source),
    ``epoch`` (0 for its first copy) and ``shard``. What a source gives differs from its target by at most half its
    largest document. The draw depends only on the recipe, the sizes and the ``key`` columns.

    Null is a source like any other. A null size is 0, and rows of size 0 are never drawn. Rows with equal or null
    keys are drawn each on its own. Documents are never cut, however long. An empty table gives an empty mix.
    Sources may be of any size, but one task must be able to hold a few numbers for each of them.
    """
    rows = alias_passthrough_columns(
        docs,
        source=struct(col(source_col).cast("string").alias("name")),
        size=greatest(size.cast("bigint"), lit(0)),
        n_rows=lit(1),
        order=xxhash64(lit(recipe.seed), *key),
        tie=struct(*key),
    )
    rows = with_hash_slice(rows, "order")
    slices = materialised(
        rows.groupBy("source", "slice").agg(
            *(F.sum(n).alias(n) for n in ("size", "n_rows"))
        )
    )
    sources = materialise_for_join(
        _with_source_targets(
            slices.groupBy("source").agg(F.sum("size").alias("source_size")), recipe
        )
    )
    rows = with_prefix_sums(
        rows.join(sources, "source"), slices, ["source"], ["order", "tie", "size"]
    )

    # A copy is drawn if its middle lies on the tape.
    to_go = col("target") - col("size_before") - col("size") / 2
    copies = when(col("size") > 0, ceil(to_go / col("source_size")).cast("int"))
    rows = rows.withColumn(
        "epoch", explode_outer(when(copies > 0, sequence(lit(0), copies - 1)))
    )
    block = integer_divide(
        col("epoch") * col("source_size") + col("size_before"), recipe.block_size
    )
    # Rows that are not drawn get distinct blocks that do not exist, rather than all meeting under null.
    rows = rows.withColumn("block", coalesce(block, -1 - col("n_rows_before")))
    rows = rows.join(
        materialise_for_join(assign_blocks_to_shards(sources, recipe)),
        ["source", "block"],
        "left",
    )
    results = {
        name: col(name) for name in ("size", "source_size", "target", "epoch", "shard")
    }
    return restore_passthrough_columns(
        rows, docs, {**results, "source_row": col("n_rows_before")}
    )


def _with_source_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add each source's ``target`` and its ``quota`` of blocks.

    Sources reach their limit in the order of limit over weight. Supposing that all before one have reached theirs
    gives a share per unit of weight for the rest. None of these exceeds the true share, and one equals it.
    """
    sources = sources.withColumn("weight", _source_weight(recipe.weights))
    limit = when(
        col("weight") > 0, col("source_size") * float(recipe.max_repeats)
    ).otherwise(0.0)
    in_turn = Window.orderBy(try_divide(limit, col("weight")), "source")
    everyone = in_turn.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    budget_left = F.sum("source_size").over(everyone) * float(
        recipe.budget
    ) - zeroifnull(F.sum(limit).over(earlier))
    weight_left = F.sum("weight").over(everyone) - zeroifnull(
        F.sum("weight").over(earlier)
    )
    sources = sources.withColumn("share", try_divide(budget_left, weight_left))
    target = least(limit, col("weight") * F.max("share").over(everyone))
    sources = sources.select("source", "source_size", target.alias("target"))
    return sources.withColumn("quota", ceil(col("target") / recipe.block_size))


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    name = col("source.name")
    if not isinstance(weights, Mapping):
        turn = row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
        return get(lit([float(weight) for weight in weights]), turn % len(weights))
    pairs = [
        lit(item)
        for source, weight in weights.items()
        if source is not None
        for item in (source, weight)
    ]
    named = try_element_at(create_map(*pairs).cast("map<string, double>"), name)
    return when(name.isNull(), float(weights.get(None, 0))).otherwise(zeroifnull(named))


def assign_blocks_to_shards(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """``(source, block, shard)`` for each block of the sources' ``quota``. Shards differ by at most one block.

    A node of the splitting tree is a row: its ``width`` shards from ``shard`` on, and for each source the range of
    draws that they share.
    """
    sources = sources.where("quota > 0")
    n_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    n_shards = max(-(-n_blocks // (recipe.shard_size // recipe.block_size)), 1)
    whole = struct(
        "source",
        "quota",
        lit(0).cast("bigint").alias("first"),
        col("quota").alias("count"),
    )
    nodes = sources.agg(sort_array(collect_list(whole)).alias("ranges"))
    nodes = nodes.select(
        lit(0).cast("bigint").alias("shard"),
        lit(n_shards).cast("bigint").alias("width"),
        "*",
    )
    split = _make_node_splitter(recipe.seed)
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = split(nodes)
        if level % _LEVELS_PER_TASK == 0:
            # Nodes are small but much work lies below them, so their tasks are counted rather than sized by bytes.
            nodes = nodes.repartition(
                min(2**level, get_shuffle_partitions(nodes)), "shard"
            )
    draws = nodes.select("shard", inline("ranges"))
    draws = draws.withColumn(
        "draw", explode(sequence("first", col("first") + col("count") - 1))
    )
    block = permute_index(
        col("draw"), col("quota"), xxhash64(lit(recipe.seed), "source")
    )
    return draws.select("source", block.alias("block"), col("shard").cast("int"))


def _make_node_splitter(seed: int) -> Callable[[DataFrame], DataFrame]:
    """The step from nodes to their halves. Source by source, the left half draws what it needs from what is left."""
    total = aggregate(
        "ranges", lit(0).cast("bigint"), lambda so_far, part: so_far + part["count"]
    )
    width = col("width")
    half = integer_divide(width, 2)

    def state(pool: Column, needed: Column, taken: Column) -> Column:
        return struct(pool.alias("pool"), needed.alias("needed"), taken.alias("taken"))

    def draw_source(before: Column, part: Column) -> Column:
        key = xxhash64(lit(seed), "shard", "width", part["source"])
        drawn = array(
            sample_hypergeometric(before["pool"], part["count"], before["needed"], key)
        )
        pool = before["pool"] - part["count"]
        return transform(
            drawn,
            lambda n: state(
                pool, before["needed"] - n, array_append(before["taken"], n)
            ),
        )[0]

    def child(shard: Column, n_shards: Column, first, count) -> Column:
        def narrowed(part: Column, left: Column) -> Column:
            return part.withField("first", first(part, left)).withField(
                "count", count(part, left)
            )

        ranges = F.filter(
            zip_with("ranges", "left", narrowed), lambda part: part["count"] > 0
        )
        return struct(
            shard.alias("shard"), n_shards.alias("width"), ranges.alias("ranges")
        )

    needed = integer_divide(total, width) * half + least(total % width, half)
    start = state(total, needed, array().cast("array<bigint>"))
    taken = aggregate("ranges", start, draw_source)["taken"]
    left = child(col("shard"), half, lambda part, n: part["first"], lambda part, n: n)
    right = child(
        col("shard") + half,
        width - half,
        lambda part, n: part["first"] + n,
        lambda part, n: part["count"] - n,
    )
    return (
        lambda nodes: nodes.withColumn("left", taken)
        .select(inline(array(left, right)))
        .where("width > 0")
    )


def sample_hypergeometric(
    pool: Column, marked: Column, draws: Column, key: Column
) -> Column:
    """How many of ``draws`` items, taken without replacement from ``pool``, are among the ``marked`` ones.

    One pass over the outcomes carries each one's probability, relative to the first, and lets it replace the choice
    so far with its share of the probability seen. The same ``key`` gives the same outcome.
    """
    mean = marked.cast("double") * draws / greatest(pool, lit(1))
    reach = _TAIL_STDDEVS * (sqrt(least(marked, draws)) / 2 + 1)
    low = greatest(lit(0), draws + marked - pool, floor(mean - reach))
    high = least(marked, draws, ceil(mean + reach))

    def state(choice: Column, weight: Column, seen: Column) -> Column:
        return struct(
            choice.alias("choice"), weight.alias("weight"), seen.alias("seen")
        )

    def consider(before: Column, outcome: Column) -> Column:
        seen = before["seen"] + before["weight"]
        chance = shiftrightunsigned(xxhash64(key, outcome), 11) / float(2**53)
        growth = (
            (marked - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (pool - marked - draws + outcome + 1)
        )
        choice = when(chance * seen < before["weight"], outcome).otherwise(
            before["choice"]
        )
        return state(choice, before["weight"] * growth, seen)

    return aggregate(sequence(low, high), state(low, lit(1.0), lit(0.0)), consider)[
        "choice"
    ]
