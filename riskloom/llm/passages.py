"""Exact substring deduplication: remove passages found in an earlier document, using a distributed suffix array.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is its minimizer, the smallest hash among its
substrings of half that length. Equal windows have equal anchors, and adjacent windows usually share one, forming a
*run*. Documents are hash-partitioned into *blocks*, and anchors into the same number of *buckets*. Texts are shuffled
once, into their blocks. After that, blocks and buckets exchange *messages*: rows whose array columns batch the items
from one sender to one receiver.

1. Blocks report their anchors, and buckets reply with those that occur more than once. No other window can repeat.
2. Blocks send the bytes of those runs, deduplicated. The windows of a hot anchor are sent individually, partitioned
   by their own hash, so a very common line or passage does not skew any bucket.
3. Buckets sort their suffixes so that equal windows are adjacent, and report all but the earliest document's.
4. Blocks remove the reported windows from their texts.

Hashes are used only for routing. Duplicates are identified by comparing the actual bytes.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from riskloom.llm.columns import (
    release_memory,
    restore_passthrough_columns,
    alias_passthrough_columns,
    get_shuffle_partitions,
)
from riskloom.llm.ragged import (
    binary_array,
    bounded_slices,
    changes,
    dictionary_encode,
    range_coverage_mask,
    flatten_binary_array,
    list_array,
    sizes_to_offsets,
    row_indices,
    ranges,
    row_sums,
    mix_hash64,
    struct_array,
)
from riskloom.llm.suffix_sort import (
    uint64_window_view,
    truncate_to_prefix,
    suffix_ranks,
)

BLOCK_BYTES = 4 * 1024 * 1024
HOT_ANCHOR_RUNS = 4096

_ROW_BYTES = 64
_WINDOWS_PER_BATCH = 64 * 1024
_RUN_BYTES_PER_BATCH = 4 * 1024 * 1024
# Runs are short text fragments. Spark's shuffle codec finds few repeats in them, but entropy coding compresses them.
_CODEC = "zstd"
_MAX_DOC_ID = np.iinfo(np.int64).max

_ANCHORS_SCHEMA = "to int, sender int, fingerprint array<int>, n_runs array<int>"
_SHARED_ANCHORS_SCHEMA = (
    "to int, sender int, fingerprint array<int>, crowded array<boolean>"
)
_REPEATS_SCHEMA = "to int, sender int, start array<int>, n_windows array<smallint>, copy_of array<int>"
_RUNS_SCHEMA = (
    f"{_REPEATS_SCHEMA}, fingerprint array<int>, doc array<bigint>, content binary"
)
_RESULT_SCHEMA = "n_bytes bigint, removed_spans array<struct<start: bigint, end: bigint>>, kept_bytes binary, kept_text binary"


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    crowded_runs: int = HOT_ANCHOR_RUNS,
) -> DataFrame:
    """Remove each byte covered by a substring of ``length`` bytes that also occurs in a document with a smaller id.

    Returns every row of ``docs``, with these columns added or replaced:

    - ``n_bytes``: the UTF-8 size of the original text.
    - ``removed_spans``: the maximal removed byte ranges ``[start, end)``.
    - ``kept_bytes``: exactly the bytes that remain.
    - the text column: the remaining text, excluding any partially removed character.

    Substrings are matched against the original input and never span documents. A null text is treated as empty and
    stays null. Rows with the same id, including duplicate rows, are not deduplicated against each other, and null ids
    sort last. ``block_bytes`` and ``crowded_runs`` control task size and never affect the result; a text longer than
    ``block_bytes`` is not split.
    """
    if not 2 <= length < 2**15:
        raise ValueError("length must be between 2 and 32,767 bytes")
    doc_id = coalesce(col(id_col).cast("bigint"), lit(_MAX_DOC_ID))
    df = alias_passthrough_columns(
        docs, without=text_col, doc=doc_id, body=col(text_col).cast("binary")
    )
    total_bytes = (
        df.agg(F.sum(zeroifnull(octet_length("body")) + _ROW_BYTES)).first()[0] or 0
    )
    search = _RepeatedPassageSearch(
        length,
        max(get_shuffle_partitions(docs), total_bytes // block_bytes + 1),
        crowded_runs,
    )
    df = df.withColumn(
        "block", pmod(xxhash64("doc", "body"), lit(search.n_buckets)).cast("int")
    )

    def apply_per_block(
        messages: DataFrame, step, schema: StructType | str
    ) -> DataFrame:
        return (
            df.groupBy("block")
            .cogroup(messages.groupBy("to"))
            .applyInArrow(lambda a, b: _run_step(step, a, b), schema)
        )

    def apply_per_bucket(messages: DataFrame, step, schema: str) -> DataFrame:
        return messages.groupBy("to").applyInArrow(
            lambda bucket: _run_step(step, bucket), schema
        )

    anchors = df.groupBy("block").applyInArrow(
        lambda block: _run_step(search.report_anchors, block), _ANCHORS_SCHEMA
    )
    shared_anchors = apply_per_bucket(
        anchors, search.shared_anchors, _SHARED_ANCHORS_SCHEMA
    )
    runs = apply_per_block(shared_anchors, search.send_runs, _RUNS_SCHEMA)
    repeats = apply_per_bucket(runs, search.find_repeats, _REPEATS_SCHEMA)
    passthrough_schema = df.drop("doc", "body", "block").schema
    cleaned = apply_per_block(
        repeats,
        search.cut,
        StructType([*passthrough_schema, *StructType.fromDDL(_RESULT_SCHEMA)]),
    )
    result_cols = {
        name: col(name) for name in ("n_bytes", "removed_spans", "kept_bytes")
    }
    return restore_passthrough_columns(
        cleaned, docs, {text_col: col("kept_text").cast("string"), **result_cols}
    )


def _run_step(step, *tables: pa.Table) -> pa.Table:
    """Run a step on one group and release its working memory before returning the result."""
    result = step(*tables)
    release_memory()
    return result


class _DocumentBlock:
    """A block's concatenated texts. They are sorted so that byte positions are stable across steps and task retries."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc", "ascending"), ("body", "ascending")])
        self.number = rows["block"][0].as_py()
        self.data, self.offsets = flatten_binary_array(self.rows["body"])

    def row_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, places, "right") - 1

    def doc_at(self, places: np.ndarray) -> np.ndarray:
        return self.rows["doc"].to_numpy()[self.row_at(places)]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given byte ranges removed."""
        keep_mask = ~range_coverage_mask(len(self.data), starts, ends)
        return binary_array(
            self.data[keep_mask], sizes_to_offsets(row_sums(keep_mask, self.offsets))
        )

    def character_edge(
        self, places: np.ndarray, direction: int, limits: np.ndarray
    ) -> np.ndarray:
        """Align byte positions to UTF-8 character boundaries by moving them in ``direction``."""
        for _ in range(3):
            places = places + direction * (
                (places != limits) & (self.data.take(places, mode="clip") >> 6 == 2)
            )
        return places


@dataclass(frozen=True)
class _RepeatedPassageSearch:
    """The steps that run on executors. An *address* is a bucket number followed by a 32-bit fingerprint."""

    length: int
    n_buckets: int
    crowded_runs: int

    def report_anchors(self, rows: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        addresses, n_runs = np.unique(self._runs(block)[2], return_counts=True)
        return _pack_messages(
            block.number, addresses >> 32, fingerprint=addresses, n_runs=n_runs
        )

    def shared_anchors(self, messages: pa.Table) -> pa.Table:
        senders, fingerprints, n_runs = _unpack_messages(
            messages, "fingerprint", "n_runs"
        )
        codes, _ = dictionary_encode(fingerprints)
        totals = np.bincount(codes, n_runs)[codes]
        is_shared = totals > 1
        replies = {
            "fingerprint": fingerprints[is_shared],
            "crowded": totals[is_shared] > self.crowded_runs,
        }
        return _pack_messages(messages["to"][0].as_py(), senders[is_shared], **replies)

    def send_runs(self, rows: pa.Table, replies: pa.Table) -> pa.Table:
        """Build messages of distinct runs. Duplicate runs become back-references that the block sends to itself."""
        block = _DocumentBlock(rows)
        all_starts, all_counts, all_addresses = self._shared_runs(block, replies)
        messages = []
        for batch in [
            *bounded_slices(all_counts + self.length - 1, _RUN_BYTES_PER_BATCH)
        ] or [slice(0)]:
            starts = all_starts[batch]
            counts = all_counts[batch]
            addresses = all_addresses[batch]
            sizes = counts + self.length - 1
            codes, contents = dictionary_encode(
                binary_array(block.data[ranges(starts, sizes)], sizes_to_offsets(sizes))
            )
            is_first = changes(np.maximum.accumulate(codes))
            runs = {
                "start": starts[is_first],
                "n_windows": counts[is_first],
                "fingerprint": addresses[is_first],
            }
            runs |= {"doc": block.doc_at(starts[is_first]), "content": contents}
            backrefs = {
                "start": starts[~is_first],
                "n_windows": counts[~is_first],
                "copy_of": starts[is_first][codes[~is_first]],
            }
            messages.append(
                _pack_messages(block.number, addresses[is_first] >> 32, **runs)
            )
            messages.append(
                _pack_messages(
                    block.number,
                    np.full(len(backrefs["start"]), block.number),
                    **backrefs,
                )
            )
        return pa.concat_tables(messages, promote_options="default")

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        """Build messages of the windows that also occur in an earlier document, and forward the back-references."""
        backrefs = messages.filter(messages["copy_of"].is_valid()).drop_columns(
            ["fingerprint", "doc", "content"]
        )
        runs = messages.filter(messages["copy_of"].is_null())
        senders, starts, counts, fingerprints, doc_ids = _unpack_messages(
            runs, "start", "n_windows", "fingerprint", "doc"
        )
        stream = pa.CompressedInputStream(
            pa.BufferReader(flatten_binary_array(runs["content"])[0]), _CODEC
        )
        contents = binary_array(
            np.frombuffer(stream.read(), np.uint8),
            sizes_to_offsets(counts + self.length - 1),
        )

        order = np.argsort(fingerprints)
        group_offsets = np.append(
            np.flatnonzero(changes(fingerprints[order])), len(order)
        )
        matches = [np.zeros((3, 0), np.int64)]
        for batch in bounded_slices(
            row_sums(counts[order], group_offsets), _WINDOWS_PER_BATCH
        ):
            indices = order[group_offsets[batch.start] : group_offsets[batch.stop]]
            run_idx = np.repeat(indices, counts[indices])
            window_idx = ranges(0, counts[indices])
            is_repeat = (
                self._earliest_docs(
                    contents.take(indices), fingerprints[indices], doc_ids[indices]
                )
                < doc_ids[run_idx]
            )
            boundaries = np.flatnonzero(changes(is_repeat) | (window_idx == 0))
            segments = np.stack(
                [
                    run_idx[boundaries],
                    window_idx[boundaries],
                    np.diff(boundaries, append=len(run_idx)),
                ]
            )
            matches.append(segments[:, is_repeat[boundaries]])
        matches = np.concatenate(matches, axis=1)
        run_idx, window_idx, n_windows = matches[:, np.argsort(matches[0])]
        repeats = _pack_messages(
            messages["to"][0].as_py(),
            senders[run_idx],
            start=starts[run_idx] + window_idx,
            n_windows=n_windows,
        )
        return pa.concat_tables([repeats, backrefs], promote_options="default")

    def cut(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        boundaries = np.flatnonzero(
            np.diff(
                self._repeated_windows(block, messages), prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        ends = boundaries[1::2] + self.length - 1
        is_span_start = changes(block.row_at(starts)) | (starts > np.roll(ends, 1))
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        row_idx = block.row_at(starts)
        row_starts = block.offsets[row_idx]
        row_ends = block.offsets[row_idx + 1]
        spans = struct_array(start=starts - row_starts, end=ends - row_starts)
        text = block.without(
            block.character_edge(starts, -1, row_starts),
            block.character_edge(ends, 1, row_ends),
        )
        result_cols = {
            "n_bytes": pa.array(np.diff(block.offsets)),
            "removed_spans": list_array(
                spans, sizes_to_offsets(np.bincount(row_idx, minlength=len(rows)))
            ),
            "kept_bytes": block.without(starts, ends),
            "kept_text": pc.if_else(block.rows["body"].is_valid(), text, None),
        }
        passthrough = block.rows.drop_columns(["doc", "body", "block"])
        return pa.table(
            dict(zip(passthrough.column_names, passthrough.columns, strict=True))
            | result_cols
        )

    def _runs(self, block: _DocumentBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and address of every run. Long runs, as in periodic text, are split."""
        ngram_size = (self.length + 1) // 2
        ngrams_per_window = self.length - ngram_size + 1
        n_windows = max(len(block.data) - self.length + 1, 0)
        anchors = np.empty(n_windows, np.uint64)
        for offset in range(0, n_windows, _WINDOWS_PER_BATCH):
            data = block.data[offset : offset + _WINDOWS_PER_BATCH + self.length - 1]
            anchors[offset : offset + _WINDOWS_PER_BATCH] = _rolling_min_hashes(
                data, ngram_size, ngrams_per_window
            )
        has_window = np.diff(block.offsets) >= self.length
        in_doc = range_coverage_mask(
            n_windows,
            block.offsets[:-1][has_window],
            block.offsets[1:][has_window] - self.length + 1,
        )
        boundaries = np.flatnonzero(changes(anchors) | changes(in_doc))
        starts = boundaries[in_doc[boundaries]]
        counts = np.diff(boundaries, append=n_windows)[in_doc[boundaries]]
        _, starts, counts = _split_runs(
            starts, counts, np.full(len(starts), ngrams_per_window)
        )
        return starts, counts, self._address(anchors[starts])

    def _shared_runs(
        self, block: _DocumentBlock, replies: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the runs with a shared anchor, sorted by address and position. Hot anchors get one run per window."""
        starts, counts, addresses = self._runs(block)
        buckets, fingerprints, is_hot = _unpack_messages(
            replies, "fingerprint", "crowded"
        )
        reply_idx = (
            pc.index_in(addresses, pa.array(buckets << 32 | fingerprints & 0xFFFFFFFF))
            .fill_null(-1)
            .to_numpy()
        )
        is_shared = reply_idx >= 0
        is_hot = is_hot[reply_idx[is_shared]] > 0
        run_idx, starts, counts = _split_runs(
            starts[is_shared], counts[is_shared], np.where(is_hot, 1, counts[is_shared])
        )
        addresses = addresses[is_shared][run_idx]
        is_hot_window = is_hot[run_idx]

        words = uint64_window_view(block.data)
        positions = starts[is_hot_window]
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(0, self.length, 8):
            hashes = mix_hash64(
                hashes
                + truncate_to_prefix(words[positions + offset], self.length - offset)
            )
        addresses[is_hot_window] = self._address(hashes)
        order = np.argsort(addresses, kind="stable")
        return starts[order], counts[order], addresses[order]

    def _address(self, hashes: np.ndarray) -> np.ndarray:
        return (mix_hash64(hashes) % np.uint64(self.n_buckets << 32)).astype(np.int64)

    def _earliest_docs(
        self, contents: pa.Array, fingerprints: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the smallest id of any document containing each window of the runs, using a suffix array."""
        codes, distinct = dictionary_encode(contents)
        data, offsets = flatten_binary_array(distinct)
        counts = np.diff(offsets) - self.length + 1
        groups = np.empty(len(distinct), np.int64)
        groups[codes] = np.cumsum(changes(fingerprints)) - 1
        ranks = suffix_ranks(
            data, ranges(offsets[:-1], counts), np.repeat(groups, counts), self.length
        )

        min_doc_ids = np.full(len(ranks), _MAX_DOC_ID)
        ranks = ranks[ranges(sizes_to_offsets(counts)[codes], counts[codes])]
        np.minimum.at(min_doc_ids, ranks, np.repeat(doc_ids, counts[codes]))
        return min_doc_ids[ranks]

    @staticmethod
    def _repeated_windows(block: _DocumentBlock, messages: pa.Table) -> np.ndarray:
        _, starts, counts = _unpack_messages(
            messages.filter(messages["copy_of"].is_null()), "start", "n_windows"
        )
        is_repeat = range_coverage_mask(len(block.data), starts, starts + counts)
        backrefs = messages.filter(messages["copy_of"].is_valid())
        _, starts, counts, source_starts = _unpack_messages(
            backrefs, "start", "n_windows", "copy_of"
        )
        in_later_doc = block.doc_at(starts) > block.doc_at(source_starts)
        is_repeat[ranges(starts, counts)] = is_repeat[
            ranges(source_starts, counts)
        ] | np.repeat(in_later_doc, counts)
        return is_repeat


def _rolling_min_hashes(
    data: np.ndarray, ngram_size: int, ngrams_per_window: int
) -> np.ndarray:
    """Return the minimum hash over each ``ngrams_per_window`` consecutive substrings of ``ngram_size`` bytes.

    Both the hashes and the rolling minimum are computed by doubling.
    """
    span = min(ngram_size, 8)
    hashes = mix_hash64(
        truncate_to_prefix(uint64_window_view(data)[: len(data) - span + 1], span)
    )
    while step := min(span, ngram_size - span):
        hashes = mix_hash64(hashes[:-step] * np.uint64(3) + hashes[step:])
        span = span + step
    span = 1
    while step := min(span, ngrams_per_window - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _split_runs(
    starts: np.ndarray, counts: np.ndarray, max_windows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split runs into chunks of at most ``max_windows``. Return each chunk's run index, start and window count."""
    n_chunks = -(-counts // max_windows)
    run_idx = row_indices(n_chunks)
    offsets = ranges(0, n_chunks) * max_windows[run_idx]
    return (
        run_idx,
        starts[run_idx] + offsets,
        np.minimum(max_windows[run_idx], counts[run_idx] - offsets),
    )


def _pack_messages(
    sender: int,
    receivers: np.ndarray,
    content: pa.Array | None = None,
    **fields: np.ndarray,
) -> pa.Table:
    """Pack consecutive items with the same receiver into one message row."""
    dtypes = {"doc": np.int64, "n_windows": np.int16, "crowded": bool}
    offsets = np.append(np.flatnonzero(changes(receivers)), len(receivers))
    columns = {
        "to": receivers[offsets[:-1]].astype(np.int32),
        "sender": np.full(len(offsets) - 1, sender, np.int32),
    }
    columns |= {
        name: list_array(values.astype(dtypes.get(name, np.int32)), offsets)
        for name, values in fields.items()
    }
    if content is not None:
        data, byte_offsets = flatten_binary_array(content)
        codec = pa.Codec(_CODEC)
        byte_ranges = pairwise(byte_offsets[offsets])
        columns["content"] = pa.array(
            [codec.compress(data[a:b], asbytes=True) for a, b in byte_ranges],
            pa.binary(),
        )
    return pa.table(columns)


def _unpack_messages(messages: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten messages into per-item arrays: the senders, followed by each named column."""
    lists = [messages[name].combine_chunks() for name in names]
    senders = np.repeat(
        messages["sender"].to_numpy(), lists[0].value_lengths().to_numpy()
    )
    values = [items.flatten().to_numpy(zero_copy_only=False) for items in lists]
    return [column.astype(np.int64) for column in (senders, *values)]
