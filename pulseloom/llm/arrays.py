"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split into slices whose total weight, excluding the last element, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)]))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of ``column`` to bound a task's temporary memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slices_by_weight(sizes, target_bytes)
        )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list column and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def hash_strings(strings: pa.Array, seed: int) -> np.ndarray:
    """Compute the XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as a flat array of words and a word count per text."""

    values: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. Null texts produce no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(word_lists.flatten(), counts.astype(np.int64))

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` words within a single text."""
        return concat_ranges(
            lengths_to_offsets(self.counts)[:-1], np.maximum(self.counts - size + 1, 0)
        )

    def take(self, indices: np.ndarray) -> "Words":
        """Select the texts at ``indices``, in the given order."""
        counts = self.counts[indices]
        return Words(
            self.values.take(
                concat_ranges(lengths_to_offsets(self.counts)[indices], counts)
            ),
            counts,
        )

    def expanded(self, split_fn: Callable[[pa.Array], "Words"]) -> "Words":
        """Replace each word with its parts, computed by ``split_fn`` once per distinct word."""
        encoded = self.values.dictionary_encode()
        parts = split_fn(encoded.dictionary).take(encoded.indices.to_numpy())
        return Words(
            parts.values,
            np.diff(lengths_to_offsets(parts.counts)[lengths_to_offsets(self.counts)]),
        )

    def frequencies(self) -> list[pa.ListArray]:
        """Return each text's distinct words and their counts as two list arrays."""
        encoded = self.values.dictionary_encode()
        packed_keys = (
            lengths_to_segment_ids(self.counts) << 32 | encoded.indices.to_numpy()
        )
        packed_keys, freqs = np.unique(packed_keys, return_counts=True)
        num_distinct = np.bincount(packed_keys >> 32, minlength=len(self.counts))
        words = encoded.dictionary.take(packed_keys & 0xFFFFFFFF)
        return [
            list_array(words, num_distinct),
            list_array(freqs.astype(np.int32), num_distinct),
        ]
