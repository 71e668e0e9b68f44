"""Remove long duplicate substrings from a corpus using suffix arrays.

The full suffix array is never built on one machine. Suffixes are grouped by the minimiser of their leading
bytes (see ``fragments``), so suffixes with a long common prefix land in the same group. Each group is then
sorted with deep-shallow sort (see ``deep_shallow``), which makes duplicates adjacent in its suffix array.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    mask_outside_spans,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    slice_by_size,
    sum_segments,
    hash_windows,
)
from tallydock.llm.deep_shallow import rank_suffixes, find_tied_indices
from tallydock.llm.fragments import (
    FREQUENT_GRAM_THRESHOLD,
    Grams,
    normalize_spans,
    find_repeated_spans,
)
from tallydock.llm.frames import deduplicate_by_id, apply_text_udf, join_doc_results
from tallydock.llm.texts import (
    to_binary_array,
    byte_sizes,
    sliding_uint64_view,
    concat_text_bytes,
    substrings,
)

# Long enough to be rare in non-duplicated text, and a multiple of the 64-bit load size.
_MINIMISER_BYTES = 32

# Minimiser groups are batched into one sort until the batch reaches this many suffixes.
_SUFFIXES_PER_SORT = 1 << 16

_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start long, end long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, *, frequent_from: int = FREQUENT_GRAM_THRESHOLD
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once in the corpus.

    All occurrences are removed, even if they overlap or are in the same document. Substrings are matched on the
    input's UTF-8 bytes and never span documents. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal
    runs, end-exclusive) and ``kept``, which is binary because a removal can split a multi-byte character.
    ``frequent_from`` is the frequency at which a substring is spread across buckets; it does not affect results.

    Null text is treated as empty. Texts shorter than ``length`` are unchanged; all other identical texts are
    emptied. Long texts are never truncated, and empty input gives empty output. Rows with a null id are dropped
    and the rest are deduplicated by id (see ``deduplicate_by_id``). Other columns are preserved unless their
    names collide with an added column.
    """
    if length < 8:
        raise ValueError("strings must have at least 8 bytes")
    docs = deduplicate_by_id(docs)
    spans = find_repeated_spans(
        docs,
        _ByteWindows(length, min(_MINIMISER_BYTES, max(8, length // 32 * 8))),
        frequent_from,
    )
    return join_doc_results(
        docs,
        spans,
        lambda result: apply_text_udf(
            _remove_spans, _RESULT_SCHEMA, F.col("text"), result["spans"]
        ),
    )


@dataclass(frozen=True)
class _ByteWindows:
    """Byte-window deduplication strategy that removes every occurrence of a repeated window."""

    width: int
    gram: int
    travel_alone = False

    def grams(self, texts: pa.Array) -> Grams:
        data, offsets = concat_text_bytes(texts, after=b"")
        hashes = hash_windows(
            np.array(sliding_uint64_view(data)), self.gram // 8, step=8
        )
        return Grams(hashes, offsets[:-1], np.diff(offsets), partial(substrings, data))

    def among_copies(
        self, doc_ids: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(group_ids))
        representatives = np.empty(len(group_ids), np.int64)
        representatives[group_ids] = rows
        return np.bincount(group_ids)[group_ids] > 1, representatives[group_ids] == rows

    def removed(self, fragments: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Find repeats by sorting each group's suffixes, skipping groups whose minimiser is unique in the corpus."""
        _, group_ids, group_sizes = np.unique(
            fragments["anchor"].to_numpy(), return_inverse=True, return_counts=True
        )
        rows = np.flatnonzero(
            (group_sizes[group_ids] > 1) | fragments["recurs"].to_numpy()
        )
        rows = rows[np.argsort(group_ids[rows])]
        data, offsets = concat_text_bytes(
            fragments["body"].take(rows).combine_chunks(), after=b""
        )
        counts = np.diff(offsets) - self.width + 1
        group_offsets = find_run_offsets(group_ids[rows])
        for chunk in slice_by_size(
            sum_segments(counts, group_offsets), _SUFFIXES_PER_SORT
        ):
            start = group_offsets[chunk.start]
            stop = group_offsets[chunk.stop]
            fragment_idx = start + get_parent_indices(counts[start:stop])
            positions = concat_ranges(0, counts[start:stop])
            repeated = find_tied_indices(
                rank_suffixes(
                    data,
                    offsets[fragment_idx] + positions,
                    group_ids[rows[fragment_idx]],
                    self.width,
                )
            )
            yield rows[fragment_idx[repeated]], positions[repeated]


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    (data, offsets), (text_idx, start, end) = concat_text_bytes(
        texts, after=b""
    ), normalize_spans(spans)
    span_counts = np.bincount(text_idx, minlength=len(texts))
    sizes = np.diff(offsets)
    n_removed = sum_segments(end - start, sizes_to_offsets(span_counts))
    kept_bytes = data[
        mask_outside_spans(
            len(data), offsets[text_idx] + start, offsets[text_idx] + end
        )
    ]
    return to_struct_array(
        n_bytes=sizes,
        n_removed=n_removed,
        removed_spans=to_list_array(
            to_struct_array(start=start.astype(np.int64), end=end.astype(np.int64)),
            span_counts,
        ),
        kept=to_binary_array(kept_bytes, sizes_to_offsets(sizes - n_removed)).cast(
            pa.binary()
        ),
    )
