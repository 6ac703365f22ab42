"""Token counting for byte-level BPE tokenizers, with merges vectorised across all pre-tokens in a batch."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from riskloom.llm.columns import (
    apply_text_udf,
    restore_passthrough_columns,
    alias_passthrough_columns,
    utf8_bytes,
)
from riskloom.llm.ragged import (
    changes,
    dictionary_encode,
    sizes_to_offsets,
    row_sums,
    split_words,
)

_NO_MERGE = np.iinfo(np.int32).max
_CHUNK_BYTES = 4 * 1024 * 1024
_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_BYTES = 64


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, replacing any existing columns with those names.

    ``tokenizer_path`` is the JSON file of a byte-level BPE tokenizer. Counts match the ``tokenizers`` library without
    BOS/EOS tokens, truncation or padding. A special token that appears in the text counts as one token. Null text is
    treated as empty and counts as 0. Each text is tokenized in full and independently, so no shuffle is needed.
    """
    bpe = _BytePairs.from_json(
        json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    n_bytes = octet_length(utf8_bytes(text_col)).cast("bigint")
    counts_df = alias_passthrough_columns(
        docs_df,
        n_bytes=n_bytes,
        n_tokens=apply_text_udf(text_col, bpe.counter, "bigint", _CHUNK_BYTES),
    )
    return restore_passthrough_columns(
        counts_df, docs_df, {name: col(name) for name in ("n_bytes", "n_tokens")}
    )


@dataclass(frozen=True)
class _BytePairs:
    """Array-based representation of a BPE tokenizer.

    ``first_symbols[ends_word, code_point]`` is the initial symbol ID of a character in the byte-level alphabet.
    ``pairs`` holds the sorted keys of the mergeable pairs, ``ranks`` their merge ranks, and ``merged[rank]`` the
    resulting symbol ID. ``preparation`` is the tokenizer JSON without its vocabulary, used for normalisation and
    pre-tokenization.
    """

    preparation: str
    specials: tuple[str, ...]
    first_symbols: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def from_json(cls, config: dict) -> "_BytePairs":
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported_options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ]
        unsupported_options += [
            token["normalized"] and config["normalizer"] for token in added_tokens
        ]
        if (
            model["type"] != "BPE"
            or '"ByteLevel"' not in json.dumps(config["pre_tokenizer"])
            or any(unsupported_options)
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")

        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        alphabet = [token for token in vocab if len(token) == 1]
        first_symbols = np.zeros((2, ord(max(alphabet)) + 1), np.int64)
        for char in alphabet:
            first_symbols[:, ord(char)] = vocab[char], vocab[char + word_suffix]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
            + [np.iinfo(np.int64).max]
        )
        ranks = np.argsort(pairs, kind="stable")
        merged = np.array([vocab[left + right] for left, right in merges], np.int64)
        preprocessor_config = {
            **config,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        special_tokens = tuple(
            sorted((token["content"] for token in added_tokens), key=len, reverse=True)
        )
        return cls(
            json.dumps(preprocessor_config),
            special_tokens,
            first_symbols,
            pairs[ranks],
            ranks,
            merged,
        )

    def counter(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that maps a batch of texts to their token counts.

        If the tokenizer discards whitespace, a text's token count is the sum over its words. In that case each
        distinct word is tokenized once, and the counts are kept in a bounded per-task cache.
        """
        preprocessor = Tokenizer.from_str(self.preparation)
        word_cache = {}
        special_pattern = regex.compile(
            "|".join(map(regex.escape, self.specials)) or "(?!)"
        )
        normalise = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        pre_tokenize = preprocessor.pre_tokenizer.pre_tokenize_str

        def count_batch(texts: list[bytes]) -> np.ndarray:
            pre_tokens, offsets, n_specials = [], [0], []
            for text in texts:
                segments = special_pattern.split(text.decode(errors="replace"))
                pre_tokens += [
                    token
                    for segment in segments
                    for token, _ in pre_tokenize(normalise(segment))
                ]
                offsets.append(len(pre_tokens))
                n_specials.append(len(segments) - 1)
            return row_sums(
                self.surviving_symbols(pre_tokens), np.array(offsets)
            ) + np.array(n_specials, np.int64)

        def count_with_word_cache(texts: pa.Array) -> pa.Array:
            words, n_words = split_words(texts)
            codes, distinct_words = dictionary_encode(words)
            distinct_words = distinct_words.to_numpy(zero_copy_only=False)
            counts = np.array(
                [word_cache.get(word, -1) for word in distinct_words], np.int64
            )
            cache_misses = np.flatnonzero(counts < 0)
            counts[cache_misses] = count_batch(distinct_words[cache_misses])
            cache_misses = cache_misses[: _WORD_CACHE_SIZE - len(word_cache)]
            new_entries = zip(
                distinct_words[cache_misses], counts[cache_misses].tolist(), strict=True
            )
            word_cache.update(
                (word, n_tokens)
                for word, n_tokens in new_entries
                if len(word) <= _MAX_CACHED_WORD_BYTES
            )
            return pa.array(row_sums(counts[codes], sizes_to_offsets(n_words)))

        preserves_whitespace = any(
            pre_tokenize(normalise(space)) for space in " \t\n\v\f\r"
        )
        return (
            (lambda texts: pa.array(count_batch(texts.to_pylist())))
            if preserves_whitespace
            else count_with_word_cache
        )

    def surviving_symbols(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the number of symbols in each pre-token after applying all BPE merges.

        In each pass, every active pre-token merges all occurrences of its lowest-ranked pair. Only ranks adjacent to
        a merge are looked up again, and fully merged pre-tokens are dropped from the working arrays.
        """
        sizes = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        is_last = np.zeros(sizes.sum(), bool)
        is_last[sizes_to_offsets(sizes)[1:] - 1] = True
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        symbols = self.first_symbols[is_last.astype(np.int8), code_points]
        ranks = np.full(len(symbols), _NO_MERGE)
        stale = np.flatnonzero(~is_last)
        active = np.arange(len(sizes))
        while len(active):
            keys = symbols[stale] << 32 | symbols[stale + 1]
            pair_indices = np.searchsorted(self.pairs, keys)
            ranks[stale] = np.where(
                self.pairs[pair_indices] == keys, self.ranks[pair_indices], _NO_MERGE
            )

            lengths = sizes[active]
            offsets = sizes_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            keep_mask = np.repeat(min_ranks < _NO_MERGE, lengths)
            positions = np.flatnonzero(
                keep_mask & (ranks == np.repeat(min_ranks, lengths))
            )
            # Pairs overlap in a run of identical symbols, so merge every second pair, starting from the left.
            run_starts = np.maximum.accumulate(
                positions * changes(positions - np.arange(len(positions)))
            )
            positions = positions[(positions - run_starts) % 2 == 0]

            sizes[active] -= np.diff(np.searchsorted(positions, offsets))
            symbols[positions], is_last[positions] = (
                self.merged[ranks[positions]],
                is_last[positions + 1],
            )
            ranks[positions], keep_mask[positions + 1] = _NO_MERGE, False
            merged_positions = np.cumsum(keep_mask)[positions] - 1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            is_last = is_last[keep_mask]
            stale = np.concatenate([merged_positions, merged_positions - 1])
            stale = stale[~is_last[stale]]
            active = active[min_ranks < _NO_MERGE]
        return sizes
