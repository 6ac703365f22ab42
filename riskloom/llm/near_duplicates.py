"""Near-duplicate clustering: circulant MinHash LSH proposes candidate pairs, and the full shingle sets verify them.

An LSH bucket (the documents that share a band) can be heavily skewed, for example by a text with many variants or by
unrelated pages with the same long boilerplate. Buckets are therefore neither expanded into all pairs nor capped:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's leader, its most central member. This connects almost every group.
3. A bucket whose other members still span several groups is unresolved. Its members are matched across groups by
   prefix filtering on their rarest shingles, which is exact (Xiao et al., 2008) and unaffected by common passages.

This preserves every connection that an all-pairs comparison within each bucket would find.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sha2,
    size,
    struct,
    xxhash64,
)

from riskloom.frames import materialised
from riskloom.llm.columns import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    utf8_bytes,
)
from riskloom.llm.components import connected_components
from riskloom.llm.minhash import MinHashConfig
from riskloom.llm.scratch import Materializer, scratch_tables
from riskloom.operators.lookup import broadcast_if_small, materialise_for_join

DEFAULT_MINHASH = MinHashConfig()


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    minhash: MinHashConfig = DEFAULT_MINHASH,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component of verified pairs, and ``kept`` flags that document.
    Null texts and texts without words match nothing. Rows with the same id are treated as one document with the
    matches of all its texts. A row with a null id matches nothing, has a null component and is kept. Texts are never
    truncated, and other columns are ignored.
    """
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"), utf8_bytes(text_col).alias("body")
    )
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        assignments = materialised(_NearDuplicateSearch(minhash, store).groups(texts))
    return assignments.select(
        col("id").alias(id_col),
        col("size").alias("n_shingles"),
        col("final").alias("component_id"),
        col("id").eqNullSafe(col("final")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    minhash: MinHashConfig = DEFAULT_MINHASH,
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all their columns, deduplicated by id and text."""
    groups = near_duplicate_groups(docs, id_col, text_col, minhash).select(
        col(id_col).alias("id"), "kept"
    )
    id_counts = groups.where("id IS NOT NULL").groupBy("id", "kept").count()
    duplicate_ids = materialise_for_join(
        id_counts.where("NOT kept OR count > 1").drop("count")
    )
    df = alias_passthrough_columns(
        docs, id=col(id_col).cast("bigint"), digest=sha2(utf8_bytes(text_col), 256)
    )
    deduplicated = df.join(
        duplicate_ids.where("kept"), "id", "left_semi"
    ).dropDuplicates(["id", "digest"])
    return restore_passthrough_columns(
        df.join(duplicate_ids, "id", "left_anti").unionByName(deduplicated), docs, {}
    )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Pipeline that assigns texts to near-duplicate groups.

    Aggregates are materialised before they are joined back, because Spark only splits skewed join keys in that case.
    """

    minhash: MinHashConfig
    store: Materializer

    def groups(self, texts: DataFrame) -> DataFrame:
        """Return ``(id, size, final)``, the shingle count and group id, for each ``(id, body)`` row."""
        store = self.store
        profiles = store(
            texts.select("id", self.minhash.profile("body").alias("set")).select(
                "id", "set.*"
            )
        )
        eligible = profiles.where("id IS NOT NULL AND size > 0")
        id_ranges = eligible.groupBy("digest").agg(
            F.min("id").alias("original"), F.max("id").alias("last")
        )
        eligible = eligible.join(
            self._summary(id_ranges.where("original < last").drop("last")),
            "digest",
            "left",
        )
        is_duplicate = coalesce(col("id") > col("original"), lit(False))

        members = self._bucket_members(eligible.where(~is_duplicate))
        candidates = store(
            texts.join(
                self._summary(members.select("id").distinct()), "id", "left_semi"
            ).distinct()
        )
        edges = self._confirmed(
            members.where("id != leader").select("id", "leader"), candidates
        )
        groups = connected_components(
            edges.union(eligible.where(is_duplicate).select("id", "original")), store
        )

        cross_pairs = self._pairs_across_groups(
            candidates.join(self._in_open_buckets(members, groups), "id")
        )
        merges = connected_components(
            self._confirmed(cross_pairs, candidates).select("group", "other_group"),
            store,
        )
        assignments = _with_group_id(
            profiles.select("id", "size"), "id", groups, "group"
        )
        return _with_group_id(assignments, "group", merges, "final").drop("group")

    def _summary(self, df: DataFrame) -> DataFrame:
        """Materialise a DataFrame that is usually far smaller than the corpus, and broadcast it if small enough."""
        return broadcast_if_small(self.store(df))

    def _bucket_members(self, profiles: DataFrame) -> DataFrame:
        """Return ``(band, id, leader)`` for buckets with at least two members.

        The leader is the member with the most collisions across all its bands. Among variants of one text, this is the
        one closest to the original. It leads most bands, so each variant is compared with few distinct leaders.
        """
        members = profiles.select("id", explode("bands").alias("band"))
        bucket_sizes = self.store(members.groupBy("band").count().where("count > 1"))
        members = members.join(bucket_sizes, "band").distinct()
        members = self.store(
            members.select(
                "band",
                "id",
                F.sum("count").over(Window.partitionBy("id")).alias("mates"),
            )
        )
        leader = min_by("id", struct(-col("mates"), "id")).alias("leader")
        return self.store(
            members.join(self.store(members.groupBy("band").agg(leader)), "band").drop(
                "mates"
            )
        )

    def _confirmed(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the distinct rows of ``pairs`` whose first two columns are the ids of verified near-duplicates.

        The second column may be skewed. It is joined last, once the rows carry a text, so Spark sees their real size.
        """
        left, right = pairs.columns[:2]
        joined = (
            pairs.distinct()
            .join(texts.toDF(left, "one_text"), left)
            .join(texts.toDF(right, "other_text"), right)
        )
        return joined.where(
            self.minhash.are_near_copies("one_text", "other_text")
        ).select(pairs.columns)

    def _in_open_buckets(self, members: DataFrame, groups: DataFrame) -> DataFrame:
        """Return ``(id, group)`` for non-leaders that share a bucket with a non-leader from another group."""
        non_leaders = self.store(
            _with_group_id(
                members.where("id != leader").drop("leader"), "id", groups, "group"
            )
        )
        unresolved = broadcast_if_small(self._in_several_groups(non_leaders, "band"))
        return self._summary(
            non_leaders.join(unresolved, "band", "left_semi")
            .select("id", "group")
            .distinct()
        )

    def _in_several_groups(self, df: DataFrame, key: str) -> DataFrame:
        """Return the values of ``key`` that occur in more than one group, with their row ``count``."""
        counts = df.groupBy(key).agg(
            count("*").alias("count"),
            (F.min("group") < F.max("group")).alias("several"),
        )
        return self.store(counts.where("several").drop("several"))

    def _pairs_across_groups(self, texts: DataFrame) -> DataFrame:
        """Return ``(other, id, group, other_group)`` for all candidate pairs of texts from different groups."""
        prefixes = self._rare_shingles(texts)
        could_be_near = self.minhash.could_be_near
        group_stats = prefixes.groupBy("shingle", "group").agg(
            count("*").alias("count"), F.min("size").alias("size")
        )
        largest_group = max_by("group", struct("count", "group")).alias("largest")
        shingles = self._summary(
            group_stats.groupBy("shingle").agg(
                largest_group, F.min("size").alias("smallest")
            )
        )

        # Probe only from outside each shingle's largest group, so that group is never self-joined.
        is_viable = could_be_near(col("most"), col("size") + col("smallest"))
        probes = self.store(
            prefixes.join(shingles, "shingle").where(
                (col("group") != col("largest")) & is_viable
            )
        )
        postings = prefixes.toDF(
            "shingle", "other", "other_group", "other_size", "other_most"
        )
        can_match = could_be_near(
            least("most", "other_most"), col("size") + col("other_size")
        )
        pairs = probes.join(postings, "shingle").where(
            (col("group") != col("other_group")) & can_match
        )
        return pairs.select("other", "id", "group", "other_group")

    def _rare_shingles(self, texts: DataFrame) -> DataFrame:
        """Return ``(shingle, id, group, size, most)`` for each shingle that could be the rarest shared with a match.

        ``most`` is an upper bound on the overlap in that case: this shingle plus the text's more frequent ones. The
        bound is too low for almost every shingle of almost every text, so few rows pass this prefix filter.
        """
        text_hash = xxhash64("body").alias("version")
        shingles = self.minhash.shingles("body").alias("members")
        sets = self.store(
            texts.select("id", "group", text_hash, shingles).withColumn(
                "size", size("members")
            )
        )
        df = sets.withColumn("shingle", explode("members")).drop("members")
        max_overlap = row_number().over(
            Window.partitionBy("id", "version").orderBy(desc("count"), "shingle")
        )
        df = df.join(self._in_several_groups(df, "shingle"), "shingle").withColumn(
            "most", max_overlap.cast("bigint")
        )
        prefixes = df.where(
            self.minhash.could_be_near(col("most"), col("size") + col("most"))
        )
        return self.store(prefixes.select("shingle", "id", "group", "size", "most"))


def _with_group_id(
    df: DataFrame, id_col: str, groups: DataFrame, out_col: str
) -> DataFrame:
    return df.join(groups.toDF(id_col, out_col), id_col, "left").withColumn(
        out_col, coalesce(out_col, id_col)
    )
