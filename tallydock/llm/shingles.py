"""Bottom-k sketches of word shingle sets, with approximate and exact Jaccard similarity checks."""

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallydock.llm.arrays import (
    to_list_array,
    to_struct_array,
    from_list_array,
    sizes_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    slice_by_size,
    sum_segments,
    hash_windows,
)
from tallydock.llm.texts import Words

SKETCH_SCHEMA = "n_shingles long, digest binary, sketch array<long>, least_shared long"

# A pair is pruned only if its sketch overlap is this many standard deviations below the threshold. With the
# default parameters, the false negative rate for pairs exactly at the threshold is under one in a billion.
_DEVIATIONS = 6.5

_VALUES_PER_STEP = 1 << 20
_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: the Jaccard similarity of ``words``-word shingle sets is at least ``threshold``.

    Words are split on ASCII whitespace and ASCII-lowercased. A text shorter than a shingle yields one shingle,
    and a text with no words yields none. A sketch keeps the ``sketch_size`` smallest hashes of a set.
    """

    words: int = 5
    threshold: float = 0.75
    sketch_size: int = 128

    def __post_init__(self):
        if not (self.words > 0 and self.sketch_size > 0 and 0 < self.threshold <= 1):
            raise ValueError(
                "shingles and sketches cannot be empty, and the threshold lies above 0 and up to 1"
            )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Compute each shingle set's size, digest, sketch and minimum sketch overlap with a near duplicate."""
        words = Words.of(pc.ascii_lower(texts))
        padded, starts, counts = self._padded(words.hashes(), words.counts)
        hashes = hash_windows(padded, self.words)[starts].view(np.int64)
        hash_sets = [
            _distinct(text_hashes)
            for text_hashes in np.split(hashes, np.cumsum(counts)[:-1])
        ]
        sizes = np.array([len(hash_set) for hash_set in hash_sets])
        sketch_sizes = np.minimum(sizes, self.sketch_size)
        max_union = sizes / self.threshold
        min_overlap = np.minimum(
            self._least_shared(sketch_sizes, sizes),
            self._least_shared(self.sketch_size, max_union),
        )
        return to_struct_array(
            n_shingles=sizes,
            digest=pa.array(
                [
                    hashlib.blake2b(hash_set, digest_size=16).digest()
                    for hash_set in hash_sets
                ]
            ),
            sketch=to_list_array(
                np.concatenate(
                    [hash_set[: self.sketch_size] for hash_set in hash_sets]
                ),
                sketch_sizes,
            ),
            least_shared=min_overlap,
        )

    def sketch_rows(self, sketches: pa.Array) -> np.ndarray:
        """Convert sketches to a matrix with one sentinel-padded row per sketch."""
        values, sizes = from_list_array(sketches)
        matrix = np.full((len(sizes), self.sketch_size), _SENTINEL)
        matrix[get_parent_indices(sizes), concat_ranges(0, sizes)] = values
        return matrix

    def may_link(
        self,
        left: np.ndarray,
        left_sizes: np.ndarray,
        right: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the sketch pairs that are candidates for the exact check.

        The smallest values of two merged sketches form the sketch of the union, and so are a random sample of it.
        The fraction of that sample present in both sketches estimates the Jaccard similarity.
        """
        merged = np.sort(np.hstack([left, right]), axis=1, kind="stable")
        in_both = (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != _SENTINEL)
        in_sample = np.cumsum(~in_both, axis=1, dtype=np.int32) < self.sketch_size
        sample_size = np.minimum(
            (merged != _SENTINEL).sum(axis=1) - in_both.sum(axis=1), self.sketch_size
        )
        min_overlap = self._least_shared(
            sample_size, (left_sizes + right_sizes) / (1 + self.threshold)
        )
        passes_size_filter = self.reached(
            np.minimum(left_sizes, right_sizes), np.maximum(left_sizes, right_sizes)
        )
        return passes_size_filter & ((in_both & in_sample).sum(axis=1) >= min_overlap)

    def reached(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    def numbered_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the shingles, returning their collision-free ids and each text's shingle count."""
        words = Words.of(pc.ascii_lower(texts))
        codes = (
            words.passages(np.arange(len(words.starts)), 1)
            .dictionary_encode()
            .indices.to_numpy()
        )
        padded, starts, counts = self._padded(codes + 1, words.counts)
        rows = np.column_stack(
            [padded[starts + position] for position in range(self.words)]
        )
        shingles = pa.Array.from_buffers(
            pa.binary(rows.itemsize * self.words), len(rows), [None, pa.py_buffer(rows)]
        )
        return shingles.dictionary_encode().indices.to_numpy(), counts

    def _least_shared(
        self, sample_size: np.ndarray | int, max_union: np.ndarray
    ) -> np.ndarray:
        """Return the minimum overlap of near duplicates in a sample from a union of at most ``max_union`` values."""
        variance = (
            sample_size
            * self.threshold
            * (1 - self.threshold)
            * np.maximum(1 - sample_size / np.maximum(max_union, 1), 0)
        )
        return np.ceil(
            self.threshold * sample_size - _DEVIATIONS * np.sqrt(variance) - 1e-9
        ).astype(np.int64)

    def _padded(
        self, codes: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word codes with short texts zero-padded, the shingle starts and each text's shingle count."""
        lengths = np.where(word_counts > 0, np.maximum(word_counts, self.words), 0)
        offsets = sizes_to_offsets(lengths)
        shingle_counts = np.maximum(lengths - self.words + 1, 0)
        padded = np.zeros(offsets[-1], codes.dtype)
        padded[concat_ranges(offsets[:-1], word_counts)] = codes
        return padded, concat_ranges(offsets[:-1], shingle_counts), shingle_counts


class ExactShingleSets:
    """Full shingle sets for a batch of texts, compared exactly rather than by hash."""

    def __init__(self, texts: pa.Array, similarity: Similarity):
        shingle_ids, counts = similarity.numbered_shingles(texts)
        self._similarity = similarity
        self._members = _distinct((get_parent_indices(counts) << 32) | shingle_ids)
        self._sizes = np.bincount(self._members >> 32, minlength=len(texts))

    def linked(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        """Return a mask of the text pairs that are near duplicates."""
        overlap = np.zeros(len(left_idx), np.int64)
        starts = sizes_to_offsets(self._sizes)
        for chunk in slice_by_size(self._sizes[left_idx], _VALUES_PER_STEP):
            sizes = self._sizes[left_idx[chunk]]
            lookup_keys = self._members[concat_ranges(starts[left_idx[chunk]], sizes)]
            lookup_keys += np.repeat((right_idx[chunk] - left_idx[chunk]) << 32, sizes)
            found_keys = self._members.take(
                np.searchsorted(self._members, lookup_keys), mode="clip"
            )
            overlap[chunk] = sum_segments(
                found_keys == lookup_keys, sizes_to_offsets(sizes)
            )
        return self._similarity.reached(
            overlap, self._sizes[left_idx] + self._sizes[right_idx] - overlap
        )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_run_offsets(values)[:-1]]
