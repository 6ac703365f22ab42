"""Column expressions for word shingles and circulant MinHash signatures (Li and Li, 2022)."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from riskloom.functions.draws import SEED
from riskloom.llm.columns import apply_text_udf
from riskloom.llm.ragged import (
    changes,
    dictionary_encode,
    list_array,
    sizes_to_offsets,
    ranges,
    mix_hash64,
    split_words,
    struct_array,
)

_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class MinHashConfig:
    """Shingling, similarity threshold and LSH banding parameters for near-duplicate detection.

    A text's shingle set contains its distinct n-grams of ``shingle_words`` words, after ASCII lowercasing. A shorter
    text has a single shingle, and a text without words has none. Two texts are near-duplicates if their Jaccard
    similarity is at least ``percent`` / 100. With the default ``bands`` and ``band_rows``, the false negative rate is
    about 5e-6 at that threshold and below 1e-10 at 85% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4
    universe: int = 2**20
    seed: int = SEED

    def shingles(self, text_col: str) -> Column:
        """Return the text's shingle set as an array of 64-bit hashes."""

        def hash_shingles(texts: pa.Array) -> pa.Array:
            shingle_sets = self._hashed_sets(texts)
            return list_array(
                np.concatenate(shingle_sets).view(np.int64),
                sizes_to_offsets([len(hashes) for hashes in shingle_sets]),
            )

        return apply_text_udf(text_col, lambda: hash_shingles, "array<bigint>")

    def profile(self, text_col: str) -> Column:
        """Return a struct of the shingle set's ``size``, its 128-bit ``digest`` and its LSH keys (``bands``)."""

        def make_profiler():
            compute_signature = self.signer()

            def compute_profiles(texts: pa.Array) -> pa.Array:
                shingle_sets = self._hashed_sets(texts)
                signatures = np.array(
                    [compute_signature(hashes) for hashes in shingle_sets], np.uint64
                )
                band_keys = mix_hash64(np.arange(1, self.bands + 1, dtype=np.uint64))
                for row in range(self.band_rows):
                    band_keys = mix_hash64(
                        band_keys + signatures[:, row :: self.band_rows]
                    )
                return struct_array(
                    size=pa.array([len(hashes) for hashes in shingle_sets], pa.int64()),
                    digest=pa.array(
                        [
                            xxhash.xxh3_128_digest(hashes.tobytes())
                            for hashes in shingle_sets
                        ]
                    ),
                    bands=list_array(
                        band_keys.view(np.int64).ravel(),
                        self.bands * np.arange(len(shingle_sets) + 1),
                    ),
                )

            return compute_profiles

        return apply_text_udf(
            text_col,
            make_profiler,
            "struct<size: bigint, digest: binary, bands: array<bigint>>",
        )

    def signer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function that computes the MinHash signature of a hashed shingle set (all zeros if it is empty).

        An initial permutation maps shingles to buckets in the universe. Coordinate ``k`` selects the shingle with the
        minimum value under a second permutation, circularly shifted by ``k``, so a shingle's values for all
        coordinates form one contiguous slice of that permutation.

        The signature stores the selected shingle hashes rather than the minimum values, because long texts fill much
        of the universe and their minima would collide by chance. Within a bucket, the smallest hash is used.
        """
        rng = np.random.default_rng(self.seed)
        n_hashes = self.bands * self.band_rows
        bucket_perm, value_perm = (
            rng.permutation(self.universe).astype(np.int32) for _ in range(2)
        )
        shifts = sliding_window_view(
            np.resize(value_perm, self.universe + n_hashes - 1), n_hashes
        )
        inverse_perm = np.empty_like(value_perm)
        hash_by_bucket = np.zeros(self.universe, np.uint64)
        inverse_perm[value_perm] = np.arange(self.universe, dtype=np.int32)

        def compute_signature(hashes: np.ndarray) -> np.ndarray:
            if not len(hashes):
                return np.zeros(n_hashes, np.uint64)
            buckets = bucket_perm[hashes % np.uint64(self.universe)]
            minima = np.full(n_hashes, self.universe, np.int32)
            for start in range(0, len(buckets), _SHINGLES_PER_BATCH):
                np.minimum(
                    minima,
                    shifts[buckets[start : start + _SHINGLES_PER_BATCH]].min(axis=0),
                    out=minima,
                )
            hash_by_bucket[buckets] = hashes
            np.minimum.at(hash_by_bucket, buckets, hashes)
            return hash_by_bucket[
                (inverse_perm[minima] - np.arange(n_hashes)) % self.universe
            ]

        return compute_signature

    def are_near_copies(self, left_col: str, right_col: str) -> Column:
        """Check two UTF-8 binary columns against the Jaccard threshold, using exact shingles rather than hashes."""

        def verify_pairs(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            get_shingle_set = lru_cache(maxsize=4)(self._exact_set)
            matches = []
            for pair in zip(left_texts, right_texts, strict=True):
                left, right = (get_shingle_set(text.as_py()) for text in pair)
                overlap = len(left & right)
                matches.append(
                    overlap > 0
                    and 100 * overlap
                    >= self.percent * (len(left) + len(right) - overlap)
                )
            return pa.array(matches, pa.bool_())

        return arrow_udf(verify_pairs, "boolean")(left_col, right_col)

    def could_be_near(self, max_overlap: Column, total_size: Column) -> Column:
        """Check whether two sets can reach the Jaccard threshold, given their maximum overlap and summed sizes."""
        return (100 + self.percent) * max_overlap >= self.percent * total_size.cast(
            "bigint"
        )

    def _exact_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ),
                strict=False
            )
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words, n_words = split_words(pc.ascii_lower(texts.view(pa.string())))
        codes, vocab = dictionary_encode(words)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab.to_numpy(False)), np.uint64, len(vocab)
        )
        # Zero-pad each text so that one shorter than a shingle still produces a single shingle.
        text_offsets = sizes_to_offsets(n_words + self.shingle_words)
        padded = np.zeros(text_offsets[-1] + self.shingle_words, np.uint64)
        padded[ranges(text_offsets[:-1], n_words)] = word_hashes[codes]
        hashes = np.zeros(text_offsets[-1], np.uint64)
        for offset in range(self.shingle_words):
            hashes = mix_hash64(hashes + padded[offset : offset + len(hashes)])
        n_shingles = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        hashes = hashes[ranges(text_offsets[:-1], n_shingles)]
        sorted_hashes = (
            np.sort(hashes[start:end])
            for start, end in pairwise(sizes_to_offsets(n_shingles))
        )
        return [text_hashes[changes(text_hashes)] for text_hashes in sorted_hashes]
