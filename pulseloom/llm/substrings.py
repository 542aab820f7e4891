"""Corpus-wide substring deduplication using fixed-size blocks as anchors.

1. Split each text into non-overlapping reference blocks of half a window, so that every window
   contains a full block. Index these blocks and probe the index with every n-gram of that length.
2. Extend each hit left and right to every window that contains it. Windows are matched by
   fingerprint rather than pairwise, so the cost is linear, not quadratic, in the number of copies.
3. Merge overlapping or adjacent matched windows into maximal repeats and remove them.

Documents are batched into compressed, equal-sized packs that are materialized once. This avoids
skew from any id, source or group of duplicates, and gives retried tasks exactly the same rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from pulseloom.llm.arrays import (
    Words,
    rebatch_by_bytes,
    hash_strings,
    list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from pulseloom.llm.columns import text_or_empty
from pulseloom.llm.fingerprint_exchange import REQUEST_SCHEMA, FingerprintProbe, answer
from pulseloom.llm.frames import limit_arrow_batches
from pulseloom.workspace import materialize

_OUTPUT_FIELDS = "n_words long, n_removed long, repeats array<struct<start:long,end:long>>, kept_text string"
# Odd multipliers of two independent polynomial hashes.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)


@dataclass(frozen=True)
class SubstringDedupSettings:
    """``window`` is the minimum repeat length in words; the other fields limit per-task memory."""

    window: int = 35
    pack_bytes: int = 8 << 20
    bucket_words: int = 2_000_000

    @property
    def block(self) -> int:
        return (self.window + 1) // 2


def _coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of ``size`` positions, true within any ``[start, start + length)`` range."""
    opened, closed = (
        np.bincount(pos.clip(0), minlength=size) for pos in (starts, starts + length)
    )
    return np.cumsum(opened[:size] - closed[:size]) > 0


class _DocumentPack:
    """A deserialized pack of documents, with zero-based word positions across the whole pack."""

    def __init__(
        self, pack_row: pa.Table, settings: SubstringDedupSettings, buckets: int
    ):
        self.number = pack_row["pack"][0].as_py()
        self._rows = pa.ipc.open_stream(
            pack_row["rows"][0].as_buffer()
        ).read_next_batch()
        self._words = Words.of(self._rows["text"])
        self._coded = self._words.values.dictionary_encode()
        self._settings, self._buckets = settings, buckets

    def anchors(self) -> FingerprintProbe:
        """Build a probe of all sliding blocks, indexing those at block-aligned text offsets."""
        block = self._settings.block
        counts = self._words.counts
        starts = self._words.window_starts(block)
        text_starts = np.repeat(
            lengths_to_offsets(counts)[:-1], np.maximum(counts - block + 1, 0)
        )
        is_reference = (starts - text_starts) % block == 0
        empty_checksums = np.empty(0, np.uint64)
        return FingerprintProbe(
            self._hash_runs(starts, block, 0),
            empty_checksums,
            is_reference,
            self._buckets,
        )

    def extensions(
        self, anchor_replies: pa.Table
    ) -> tuple[np.ndarray, FingerprintProbe]:
        """Return start positions and a probe for the windows that contain a matched anchor."""
        window = self._settings.window
        block = self._settings.block
        hits = self._words.window_starts(block)[self.anchors().hits(anchor_replies)]
        contains_hit = _coverage_mask(
            hits - (window - block), window - block + 1, len(self._coded)
        )
        starts = self._words.window_starts(window)
        starts = starts[contains_hit[starts]]
        hashes, checksums = (
            self._hash_runs(starts, window, hash_index) for hash_index in (0, 1)
        )
        return starts, FingerprintProbe(
            hashes, checksums, np.ones(len(starts), bool), self._buckets
        )

    def without_repeats(self, replies: pa.Table) -> pa.Table:
        starts, probe = self.extensions(replies.filter(replies["to_anchors"]))
        repeat_starts = starts[
            probe.hits(replies.filter(pc.invert(replies["to_anchors"])))
        ]
        is_removed = _coverage_mask(
            repeat_starts, self._settings.window, len(self._coded)
        )

        counts = self._words.counts
        row_ids = lengths_to_segment_ids(self._words.counts)
        continues_span = (
            is_removed[1:] & is_removed[:-1] & (row_ids[1:] == row_ids[:-1])
        )
        first = np.flatnonzero(is_removed & ~np.append(False, continues_span))
        last = np.flatnonzero(is_removed & ~np.append(continues_span, False))
        text_starts = lengths_to_offsets(counts)[row_ids[first]]
        spans = pa.StructArray.from_arrays(
            [first - text_starts, last + 1 - text_starts], ["start", "end"]
        )
        n_removed = np.bincount(row_ids[is_removed], minlength=len(counts))
        retained_words = list_array(
            self._words.values.filter(~is_removed), counts - n_removed
        )
        return pa.table(
            {
                "row": self._rows["row"],
                "n_words": counts,
                "n_removed": n_removed,
                "repeats": list_array(
                    spans, np.bincount(row_ids[first], minlength=len(counts))
                ),
                "kept_text": pc.binary_join(retained_words, " "),
            }
        )

    def _hash_runs(
        self, starts: np.ndarray, length: int, hash_index: int
    ) -> np.ndarray:
        """Compute a rolling polynomial hash, modulo 2^64, of the ``length`` words at each start."""
        base = _HASH_BASES[hash_index]
        size = len(self._coded)
        word_hashes = hash_strings(self._coded.dictionary, hash_index)[
            self._coded.indices.to_numpy()
        ]
        prefix_sums = np.cumulative_sum(
            word_hashes * _powers(base, size), include_initial=True
        )
        inverse_powers = _powers(pow(base, -1, 1 << 64), size)[starts]
        hashes = (prefix_sums[starts + length] - prefix_sums[starts]) * inverse_powers
        return hashes ^ hashes >> 32


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _serialize_pack(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.concat_batches(batches)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_batch(rows)
    n_words = Words.of(rows["text"]).counts.sum()
    return pa.record_batch({"words": [n_words], "rows": [sink.getvalue().to_pybytes()]})


def _pack_batches(
    pack_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in rebatch_by_bytes(batches, "text", math.ceil(pack_bytes / 8)):
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= pack_bytes:
            yield _serialize_pack(buffer)
            buffer = []
    if buffer:
        yield _serialize_pack(buffer)


def remove_repeated_substrings(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove every occurrence of each repeated passage, including the first.

    A word is removed if it lies in a window that also occurs elsewhere, even in the same document.
    ``text`` is replaced by ``n_words``, ``n_removed``, ``repeats`` and ``kept_text``. ``repeats``
    holds the removed word ranges (zero-based, end-exclusive), and ``kept_text`` holds the remaining
    words joined by single spaces.

    Null and empty texts have no words. Each row is a separate document regardless of its id, so
    duplicate rows count as repeats of each other. Other columns pass through unless their names
    collide with the added columns.
    """
    limit_arrow_batches(docs.sparkSession)
    added_fields = StructType.fromDDL(_OUTPUT_FIELDS)
    passthrough = struct("*").dropFields("text", *added_fields.names).alias("row")
    rows = docs.select(passthrough, text_or_empty().alias("text"))
    packs = rows.mapInArrow(
        partial(_pack_batches, settings.pack_bytes), "words long, rows binary"
    )
    packs = materialize(
        packs.withColumn("pack", monotonically_increasing_id()), "packs"
    )
    n_buckets = math.ceil(
        (packs.agg(F.sum("words")).first()[0] or 1) / settings.bucket_words
    )
    load_pack = partial(_DocumentPack, settings=settings, buckets=n_buckets)

    def probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                pack = load_pack(batch.slice(i, 1))
                yield from pack.anchors().requests(pack.number).to_batches()

    def extend_hits(pack_row: pa.Table, replies: pa.Table) -> pa.Table:
        pack = load_pack(pack_row)
        return pack.extensions(replies)[1].requests(pack.number)

    def remove_repeats(pack_row: pa.Table, replies: pa.Table) -> pa.Table:
        return load_pack(pack_row).without_repeats(replies)

    by_pack = packs.groupBy("pack")
    anchor_hits = materialize(
        answer(packs.mapInArrow(probe_index, REQUEST_SCHEMA)), "anchor-hits"
    )
    window_hits = answer(
        by_pack.cogroup(anchor_hits.groupBy("pack")).applyInArrow(
            extend_hits, REQUEST_SCHEMA
        )
    )
    replies = anchor_hits.withColumn("to_anchors", lit(True)).unionByName(
        window_hits.withColumn("to_anchors", lit(False))
    )
    output_schema = StructType([rows.schema["row"], *added_fields])
    deduplicated = by_pack.cogroup(replies.groupBy("pack")).applyInArrow(
        remove_repeats, output_schema
    )
    return deduplicated.select("row.*", *added_fields.names)
