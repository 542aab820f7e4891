"""Detect duplicate fingerprints at scale, shuffling only a few bytes per fingerprint.

One row per fingerprint would shuffle several times the corpus size. Instead, each *pack* (batch of
documents) sends every hash bucket one array of its distinct fingerprints and receives a bitmap in
response. A pack sends each fingerprint only once, however common the passage is.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

REQUEST_SCHEMA = "pack long, bucket long, entries binary, checks binary"
_RESPONSE_SCHEMA = "pack long, bucket long, bits binary"

# An entry's two low bits flag whether it is indexed and whether it is duplicated within its pack.
_INDEXED, _TWICE = np.uint32(1), np.uint32(2)
_FLAGS = _INDEXED | _TWICE


def _factorize(
    keys: np.ndarray, checksums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's zero-based dense rank and one element index per distinct value."""
    order = np.lexsort((checksums, keys)) if len(checksums) else np.argsort(keys)
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = np.diff(keys[order]) != 0
    if len(checksums):
        is_group_start[1:] |= np.diff(checksums[order]) != 0
    codes = np.empty(len(keys), np.int64)
    codes[order] = np.cumsum(is_group_start) - 1
    return codes, order[is_group_start]


@dataclass(frozen=True)
class FingerprintProbe:
    """One pack's fingerprints. A *hit* occurs at least twice globally, at least once ``indexed``.

    ``hashes`` are compared by bucket plus 30 bits, so some false positives occur. ``checks`` is
    empty or adds 64 bits per fingerprint, reducing the false positive rate to below 1 in 10^21.
    """

    hashes: np.ndarray
    checks: np.ndarray
    indexed: np.ndarray
    buckets: int

    def requests(self, pack_id: int) -> pa.Table:
        keys, codes, unique_indices = self._distinct
        entries = keys[unique_indices].astype(np.uint32)
        entries[codes[self.indexed]] |= _INDEXED
        entries[np.bincount(codes) > 1] |= _TWICE
        checksums = self.checks[unique_indices] if len(self.checks) else self.checks
        slices = self._runs()
        return pa.table(
            {
                "pack": np.full(len(slices), pack_id),
                "bucket": pa.array(slices, pa.int64()),
                "entries": pa.array(
                    (entries[s].tobytes() for s in slices.values()), pa.binary()
                ),
                "checks": pa.array(
                    (checksums[s].tobytes() for s in slices.values()), pa.binary()
                ),
            }
        )

    def hits(self, responses: pa.Table) -> np.ndarray:
        """Decode the responses to ``requests`` into a boolean hit mask over the fingerprints."""
        _, codes, unique_indices = self._distinct
        is_hit = np.zeros(len(unique_indices), bool)
        slices = self._runs()
        for response in responses.select(["bucket", "bits"]).to_pylist():
            bucket_hits = is_hit[slices[response["bucket"]]]
            bucket_hits[:] = np.unpackbits(
                np.frombuffer(response["bits"], np.uint8), count=len(bucket_hits)
            )
        return is_hit[codes]

    @cached_property
    def _distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bucket = (self.hashes >> 32) * np.uint64(self.buckets) >> 32
        keys = bucket << 32 | self.hashes.astype(np.uint32) & ~_FLAGS
        return keys, *_factorize(keys, self.checks)

    def _runs(self) -> dict[int, slice]:
        """Map each bucket to its slice of the sorted distinct fingerprints."""
        keys, _, unique_indices = self._distinct
        buckets, counts = np.unique_counts(keys[unique_indices] >> 32)
        ends = np.cumsum(counts)
        return dict(zip(buckets.tolist(), map(slice, ends - counts, ends), strict=True))


def _process_bucket_requests(requests: pa.Table) -> pa.Table:
    arrays = [
        np.frombuffer(entries, np.uint32) for entries in requests["entries"].to_pylist()
    ]
    entries = np.concatenate(arrays)
    checksums = np.frombuffer(b"".join(requests["checks"].to_pylist()), np.uint64)
    codes, unique_indices = _factorize(entries & ~_FLAGS, checksums)
    in_index = np.zeros(len(unique_indices), bool)
    in_index[codes[entries & _INDEXED > 0]] = True
    is_hit = in_index[codes] & (
        (np.bincount(codes) > 1)[codes] | (entries & _TWICE > 0)
    )
    masks = np.split(
        is_hit, np.cumsum([len(array) for array in arrays[:-1]], dtype=np.int64)
    )
    bitmaps = pa.array(
        [np.packbits(m).tobytes() if m.any() else None for m in masks], pa.binary()
    )
    return (
        requests.select(["pack", "bucket"]).append_column("bits", bitmaps).drop_null()
    )


def answer(requests: DataFrame) -> DataFrame:
    """Return the responses to all packs' requests, omitting requests with no hits."""
    return requests.groupBy("bucket").applyInArrow(
        _process_bucket_requests, _RESPONSE_SCHEMA
    )
