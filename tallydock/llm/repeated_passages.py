"""Remove passages that already appear in an earlier document, using super-k-mer partitioning.

Follows the k-mer counter KMC 2 (Deorowicz et al., 2015), with words in place of bases: consecutive windows
that share a minimiser go to the same bucket (see ``fragments``), and windows are sorted within each bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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
from tallydock.llm.fragments import (
    FREQUENT_GRAM_THRESHOLD,
    Grams,
    normalize_spans,
    find_repeated_spans,
)
from tallydock.llm.frames import deduplicate_by_id, apply_text_udf, join_doc_results
from tallydock.llm.texts import CHUNK_BYTES, Words, to_binary_array, byte_sizes

_MINIMISER_WORDS = 3

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start long, end long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, *, frequent_from: int = FREQUENT_GRAM_THRESHOLD
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared bytewise. Windows are matched against the original input,
    and repeats within a single document are ignored. ``text`` is replaced by the remaining text, with its spacing
    preserved. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (zero-based word indices,
    end-exclusive). ``frequent_from`` is the frequency at which a phrase is spread across buckets; it does not
    affect results.

    Null text stays null and has no words. Texts shorter than a window are unchanged. Among identical texts, the
    one with the smallest id is left intact. Long texts are never truncated, and empty input gives empty output.
    Rows with a null id are dropped and the rest are deduplicated by id (see ``deduplicate_by_id``). Other columns
    are preserved unless their names collide with an added column.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    docs = deduplicate_by_id(docs)
    spans = find_repeated_spans(
        docs, _WordWindows(window, min(window, _MINIMISER_WORDS)), frequent_from
    )
    return join_doc_results(
        docs,
        spans,
        lambda result: apply_text_udf(
            _remove_spans, _RESULT_SCHEMA, F.col("text"), result["spans"]
        ),
    )


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Apply ``remove_repeated_passages``, keeping the input schema and dropping documents that lose every word."""
    metadata = F.struct("*").withField("text", F.lit(""))
    deduplicated = remove_repeated_passages(
        docs.select("doc_id", "text", metadata.alias("rest")), window
    )
    retained = deduplicated.where("n_removed = 0 OR n_removed < n_words")
    return retained.select(
        F.col("rest").withField("text", F.col("text")).alias("row")
    ).select("row.*")


@dataclass(frozen=True)
class _WordWindows:
    """Word-window deduplication strategy that keeps the occurrences in the earliest document."""

    width: int
    gram: int
    travel_alone = True

    def grams(self, texts: pa.Array) -> Grams:
        words = Words.of(texts).single_spaced()
        return Grams(
            hash_windows(words.hashes(), self.gram),
            words.offsets[:-1],
            words.counts,
            words.passages,
        )

    def among_copies(
        self, doc_ids: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[group_ids]
        return is_duplicate, ~is_duplicate

    def removed(self, fragments: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Find duplicate windows by sorting on hash, then on bytes where hashes are equal."""
        if not len(fragments):
            return
        bodies = fragments["body"].combine_chunks()
        counts = fragments["length"].to_numpy() - self.width + 1
        hashes = np.concatenate(
            [
                self._hashes(bodies[chunk])
                for chunk in slice_by_size(byte_sizes(bodies), CHUNK_BYTES)
            ]
        )
        order = np.argsort(hashes)
        run_lengths = np.diff(find_run_offsets(hashes[order]))
        candidates = order[np.repeat(run_lengths > 1, run_lengths)]
        rows = get_parent_indices(counts)[candidates]
        positions = candidates - sizes_to_offsets(counts)[rows]

        unique_rows, inverse = np.unique(rows, return_inverse=True)
        words = Words.of(bodies.take(unique_rows))
        ranks = pc.rank(
            words.passages(words.offsets[inverse] + positions, self.width),
            tiebreaker="dense",
        )
        is_duplicate, _ = self.among_copies(
            fragments["doc_id"].to_numpy()[rows], ranks.to_numpy().astype(np.int64) - 1
        )
        yield rows[is_duplicate], positions[is_duplicate]

    def _hashes(self, bodies: pa.Array) -> np.ndarray:
        words = Words.of(bodies)
        return hash_windows(words.hashes(), self.width)[
            concat_ranges(words.offsets[:-1], words.counts - self.width + 1)
        ]


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove each word span with its trailing whitespace, or its leading whitespace if it ends the text."""
    words, (text_idx, start, end) = Words.of(texts), normalize_spans(spans)
    word_start = words.offsets[text_idx] + start
    word_end = words.offsets[text_idx] + end
    is_suffix = end == words.counts[text_idx]
    byte_start = np.where(
        is_suffix & (start > 0), words.ends[word_start - 1], words.starts[word_start]
    )
    byte_end = np.where(
        is_suffix, words.ends[word_end - 1], words.starts.take(word_end, mode="clip")
    )
    keep_mask = mask_outside_spans(len(words.data), byte_start, byte_end)
    keep_mask[words.text_offsets[1:] - 1] = False

    span_counts = np.bincount(text_idx, minlength=len(texts))
    sizes = byte_sizes(texts) - sum_segments(
        byte_end - byte_start, sizes_to_offsets(span_counts)
    )
    cleaned_texts = (
        to_binary_array(words.data[keep_mask], sizes_to_offsets(sizes))
        .cast(pa.binary())
        .view(pa.string())
    )
    return to_struct_array(
        text=pc.if_else(texts.is_valid(), cleaned_texts, None),
        n_words=words.counts,
        n_removed=sum_segments(end - start, sizes_to_offsets(span_counts)),
        removed_spans=to_list_array(
            to_struct_array(start=start.astype(np.int64), end=end.astype(np.int64)),
            span_counts,
        ),
    )
