"""Document-level text statistics and the features derived from them for the quality models."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from riskloom.functions.arrow import from_matrix, to_matrix
from riskloom.functions.draws import random_rank, uniform
from riskloom.llm.columns import apply_text_udf
from riskloom.llm.ragged import (
    dictionary_encode,
    flatten_binary_array,
    sizes_to_offsets,
    row_indices,
    row_sums,
    split_words,
    struct_array,
)
from riskloom.llm.stop_words import STOP_WORDS

# Byte values counted within words for each statistic. Counting non-continuation UTF-8 bytes counts code points.
_COUNTED_BYTES = {
    "word_chars": bytes([*range(0x80), *range(0xC0, 0x100)]),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_exclamations": b"!?",
    "n_full_stops": b".",
}
COUNT_NAMES = (
    "n_words",
    *_COUNTED_BYTES,
    "n_stop_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)

# Every feature except log_words is a ratio of two counts, given as (numerator, denominator).
_RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "exclamations": ("n_exclamations", "word_chars"),
    "full_stops": ("n_full_stops", "word_chars"),
    "stop_words": ("n_stop_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "repeat_words": ("n_repeat_words", "n_words"),
    "dup_lines": ("n_dup_lines", "n_lines"),
}
FEATURE_NAMES = ("log_words", *_RATIO_FEATURES)


def text_statistics(
    text: str | Column, model: Callable[[np.ndarray], np.ndarray] | None = None
) -> Column:
    """Return a struct column with the exact counts in ``COUNT_NAMES``, a ``features`` array and the model's ``score``.

    Words are delimited by ASCII whitespace. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by trigrams that occur more than once in
    the text. All counts and features are 0 for null or blank text.
    """
    stop_word_variants = sorted(
        {
            variant.encode()
            for word in STOP_WORDS
            for variant in (word, word.capitalize())
        }
    )

    def compute_statistics(texts: pa.Array) -> pa.Array:
        counts = _compute_text_counts(texts, pa.array(stop_word_variants))
        ratios = [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in _RATIO_FEATURES.values()
        ]
        features = np.column_stack([np.log1p(counts["n_words"]), *ratios])
        score = model(features) if model else pa.nulls(len(texts), pa.float64())
        return struct_array(**counts, features=from_matrix(features), score=score)

    count_fields = ", ".join(f"{name}: bigint" for name in COUNT_NAMES)
    return apply_text_udf(
        text,
        lambda: compute_statistics,
        f"struct<{count_fields}, features: array<double>, score: double>",
    )


def bounded_sample(df: DataFrame, max_rows: int, purpose: str) -> DataFrame:
    """Sample at most ``max_rows`` rows of a materialised DataFrame for model fitting.

    Sampling uses a hash of ``id``, so it is reproducible on any cluster. A pre-filter keeps about twice ``max_rows``
    rows, so the total task output does not grow with the number of tasks.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(uniform("id", purpose) < fraction)
        .orderBy(random_rank("id", purpose), *df.columns)
        .limit(max_rows)
    )


def collect_example_matrix(examples_df: DataFrame, width: int) -> np.ndarray:
    """Collect a bounded sample's single array column as a matrix, sorted to make fitting independent of row order."""
    matrix = to_matrix(examples_df.toArrow().column(0)).reshape(-1, width)
    return matrix[np.lexsort(matrix.T)]


def _compute_text_counts(
    texts: pa.Array, stop_words: pa.Array
) -> dict[str, np.ndarray]:
    words, n_words = split_words(texts)
    codes, vocabulary = dictionary_encode(words)
    vocabulary_bytes, byte_offsets = flatten_binary_array(vocabulary)
    offsets = sizes_to_offsets(n_words)

    counts = {"n_words": n_words}
    for name, byte_values in _COUNTED_BYTES.items():
        is_counted = np.isin(np.arange(256), list(byte_values))
        counts[name] = row_sums(
            row_sums(is_counted[vocabulary_bytes], byte_offsets)[codes], offsets
        )
    counts["n_stop_words"] = row_sums(
        pc.is_in(vocabulary, stop_words).to_numpy(False)[codes], offsets
    )
    counts["n_distinct_words"] = _count_distinct_per_text(codes, n_words)
    counts["n_repeat_words"] = row_sums(
        _repeated_trigram_mask(codes, len(vocabulary), n_words), offsets
    )

    lines = pc.split_pattern(texts, b"\n")
    trimmed = pc.ascii_trim_whitespace(lines.flatten().view(pa.string()))
    has_word = pc.binary_length(trimmed).to_numpy() > 0
    counts["n_lines"] = n_lines = row_sums(has_word, lines.offsets.to_numpy())
    counts["n_dup_lines"] = n_lines - _count_distinct_per_text(
        dictionary_encode(lines.flatten().filter(has_word))[0], n_lines
    )
    return counts


def _count_distinct_per_text(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    distinct_pairs = pc.unique(codes * len(sizes) + row_indices(sizes)).to_numpy()
    return np.bincount(distinct_pairs % len(sizes), minlength=len(sizes))


def _repeated_trigram_mask(
    codes: np.ndarray, n_codes: int, sizes: np.ndarray
) -> np.ndarray:
    text_ids = row_indices(sizes)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigrams, _ = dictionary_encode(
        (text_ids[starts] * n_codes + codes[starts]) * n_codes + codes[starts + 1]
    )
    is_repeated_bigram = np.bincount(bigrams)[bigrams] > 1
    starts = starts[is_repeated_bigram]
    trigrams, _ = dictionary_encode(
        bigrams[is_repeated_bigram] * n_codes + codes[starts + 2]
    )
    mask = np.zeros(len(codes), bool)
    mask[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True
    return mask
