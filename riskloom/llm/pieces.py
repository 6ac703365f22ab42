"""SentencePiece N-best encoding and decoding."""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
    transform,
    unhex,
)
from sentencepiece import SentencePieceProcessor

from riskloom.llm.columns import (
    apply_text_udf,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from riskloom.llm.lattice import Lattice, PieceMatcher, PieceTrie
from riskloom.llm.ragged import (
    binary_array,
    dictionary_encode,
    flatten_binary_array,
    list_array,
    sizes_to_offsets,
    row_indices,
    ranges,
    row_sums,
    struct_array,
)

_SPACE = ord(" ")
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_COST_SCALE = 2**20
_CHUNK_BYTES = 512 * 1024
_SEGMENTATIONS_SCHEMA = "array<struct<score: double, ids: array<int>>>"
_CHECKED_SEGMENTATIONS_SCHEMA = (
    "array<struct<score: double, ids: array<int>, round_trip: boolean>>"
)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: the bytes of each piece id, and a trie of the normal (non-special) pieces."""

    spellings: tuple[bytes, ...]
    trie: PieceTrie

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a lossless model: one that has byte fallback and whose only normalisation is prepending a space.

        A unigram model's scores are log-probabilities. A BPE model stores merge ranks instead, which are converted to
        probabilities using Zipf's law. Its most likely segmentation often, but not always, matches the greedy one.
        """
        model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        piece_bytes = [
            model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in range(len(model))
        ]
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        vocab = {
            text: piece
            for piece, text in enumerate(piece_bytes)
            if not any(check(piece) for check in special_checks)
        }

        probe = " \N{LATIN SMALL LIGATURE FI}  A\n"
        is_lossless = (
            all(map(model.is_byte, byte_ids))
            and model.decode(model.encode(probe)) == probe
        )
        adds_prefix_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
        if not (is_lossless and adds_prefix_space):
            raise ValueError(
                f"{path} is not a lossless model that puts a space before each text"
            )

        piece_ids = np.array(list(vocab.values()))
        scores = np.array([model.get_score(piece) for piece in vocab.values()])
        costs = np.zeros(len(model))
        if (scores == scores.round()).all():
            frequencies = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(frequencies / frequencies.sum())
        costs[piece_ids] = -scores * _COST_SCALE
        id_to_bytes = {piece: text for text, piece in vocab.items()}
        id_to_bytes |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
        trie = PieceTrie.build(vocab, byte_ids, costs.round().astype(np.int64))
        return cls(
            tuple(id_to_bytes.get(piece, b"") for piece in range(len(model))), trie
        )

    def segmentations(
        self, text: str | Column, n_best: int = 1, checked: bool = False
    ) -> Column:
        """Return up to ``n_best`` of the most likely segmentations of the full text, best first.

        Each is a struct of its log-probability ``score`` and its ``ids``. Ties are broken deterministically. A null or
        empty text has one segmentation with no ids. Out-of-vocabulary characters fall back to byte pieces.
        If ``checked``, each is also decoded, and ``round_trip`` indicates whether the result matches the input bytes.
        """
        if n_best < 1:
            raise ValueError("n_best must be at least 1")
        trie = self.trie
        spellings = pa.array(self.spellings, pa.binary()) if checked else None
        schema = _CHECKED_SEGMENTATIONS_SCHEMA if checked else _SEGMENTATIONS_SCHEMA
        return apply_text_udf(
            text,
            lambda: partial(_segment_texts, PieceMatcher(trie), n_best, spellings),
            schema,
            _CHUNK_BYTES,
        )

    def decoded(self, ids: str | Column) -> Column:
        """Decode an array of piece ids to text. A null array decodes to null.

        Null, unknown and control ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        hex_lookup = split(
            lit(",".join(piece_bytes.hex() for piece_bytes in self.spellings)), ","
        )
        text = unhex(
            array_join(transform(ids, lambda piece: get(hex_lookup, piece)), "")
        ).cast("string")
        return regexp_replace(make_valid_utf8(text), r"\A ", "")


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    n_best: int = 1,
    text_col: str = "text",
    checked: bool = False,
) -> DataFrame:
    """Add or replace the ``segmentations`` column; see ``PieceModel.segmentations``.

    Each text is encoded independently and without a shuffle, so duplicate rows get identical results.
    """
    df = alias_passthrough_columns(
        docs, segmentations=model.segmentations(text_col, n_best, checked)
    )
    return restore_passthrough_columns(
        df, docs, {"segmentations": col("segmentations")}
    )


def _pretokenize(matcher: PieceMatcher, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to non-empty texts and split where no piece can cross. Return the words and per-text offsets."""
    data, offsets = flatten_binary_array(texts)
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], _SPACE)
    offsets = offsets + sizes_to_offsets(non_empty)
    is_word_start = matcher.cuts(data)
    is_word_start[offsets[:-1][non_empty]] = True
    starts = np.flatnonzero(is_word_start)
    return binary_array(data, np.append(starts, len(data))), np.searchsorted(
        starts, offsets
    )


def _check_round_trip(spellings: pa.Array, ids: pa.Array, texts: pa.Array) -> pa.Array:
    """Return whether each list of ids decodes to its text, ignoring the space prepended to non-empty texts."""
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(ids.offsets, spellings.take(ids.values)), b""
    )
    return pc.equal(
        pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        ),
        texts,
    )


def _segment_texts(
    matcher: PieceMatcher, n_best: int, spellings: pa.Array | None, texts: pa.Array
) -> pa.Array:
    """Compute the N-best segmentations of a batch of texts.

    Pieces never cross word boundaries, so a text's lattice is the concatenation of its word lattices, and each distinct
    word's lattice is built only once. The N best paths can deviate from the best path only in the N - 1 words where
    deviating costs least, so only those words are searched.
    """
    words, word_offsets = _pretokenize(matcher, texts)
    codes, distinct = dictionary_encode(words)
    longest_first = pc.array_sort_indices(
        pc.binary_length(distinct), order="descending"
    ).to_numpy()
    inverse_order = np.empty(len(distinct), np.int64)
    inverse_order[longest_first] = np.arange(len(distinct))
    codes = inverse_order[codes]
    lattice = Lattice(matcher, *flatten_binary_array(distinct.take(longest_first)))
    pieces, piece_offsets, word_costs, margins = lattice.best_paths()
    n_pieces = np.diff(piece_offsets)[codes]
    best_ids = pieces[ranges(piece_offsets[codes], n_pieces)]
    id_offsets = sizes_to_offsets(n_pieces)
    best_costs = row_sums(word_costs[codes], word_offsets)

    paths, costs, n_paths = [], [], []
    for (first_word, end_word), best_cost in zip(
        pairwise(word_offsets.tolist()), best_costs.tolist(), strict=True
    ):
        ambiguous = first_word + np.sort(
            np.argsort(margins[codes[first_word:end_word]], kind="stable")[: n_best - 1]
        )
        ranked = (
            list(lattice.ranked_paths(codes[ambiguous].tolist(), n_best))
            if len(ambiguous)
            else [(0, [])]
        )
        bounds = id_offsets[
            [
                first_word,
                *(idx for word in ambiguous.tolist() for idx in (word, word + 1)),
                end_word,
            ]
        ].tolist()
        parts = [best_ids[start:stop] for start, stop in pairwise(bounds)]
        for extra_cost, word_paths in ranked:
            parts[1::2] = word_paths
            paths.append(np.concatenate(parts, dtype=np.int32))
            costs.append(best_cost + extra_cost)
        n_paths.append(len(ranked))
    ids = list_array(
        np.concatenate(paths), sizes_to_offsets([len(path) for path in paths])
    )
    fields = {"score": pa.array(-np.array(costs) / _COST_SCALE), "ids": ids}
    if spellings is not None:
        fields["round_trip"] = _check_round_trip(
            spellings, ids, texts.take(row_indices(n_paths))
        )
    return list_array(struct_array(**fields), sizes_to_offsets(n_paths))
