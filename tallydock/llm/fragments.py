"""Co-locate duplicate windows in a corpus without shuffling each window individually.

A window is a fixed number of consecutive units (words or bytes). Its minimiser is the smallest hash of the short
n-grams it contains, so identical windows always share a minimiser, and adjacent windows usually do. A run of
windows with the same minimiser is a fragment, known in genomics as a super-k-mer. It is shuffled as one string
to its minimiser's bucket, where windows are compared byte for byte. Hashes are only used for partitioning.

Three measures prevent bucket skew from frequent text:

* N-grams that are frequent in a sample rank last, so a window prefers any rarer n-gram as its minimiser.
* Fragments are deduplicated on the map side and again on the reduce side.
* Windows that contain only frequent n-grams are partitioned by their full content.

A task serializes its fragments for each bucket into one compressed block. A larger corpus means more buckets and
smaller blocks, so all blocks share a compression dictionary trained on the same sample.

The sample only affects partitioning and compression ratio. Any sample gives the same result.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Protocol
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import (
    coalesce_tables,
    merge_spans,
    mix64,
    sizes_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    slice_by_size,
    sliding_min,
    sum_segments,
    hash_windows,
)
from tallydock.llm.frames import (
    select_id_and_text,
    interim_space,
    compute_partition_count,
    count_text_bytes,
)
from tallydock.llm.memory import release_memory, with_memory_release
from tallydock.llm.texts import CHUNK_BYTES, to_binary_array, byte_sizes
from tallydock.workspace import materialize

# Input text per bucket. Fragments overlap, so they take up three times this size.
_TEXT_BYTES_PER_BUCKET = 4 << 20

# A task deduplicates its buffered fragments whenever they reach this size.
_BUFFER_BYTES = 16 << 20

# Longer runs, which only occur in periodic text, are split so that their parts can be deduplicated.
_MAX_WINDOWS_PER_FRAGMENT = 1024

# Minimum occurrences for an n-gram to count as frequent; the sample is sized to contain ``_PROBES`` of them.
FREQUENT_GRAM_THRESHOLD = 8192
_PROBES = 16

# At most this many of the most frequent n-grams are demoted. Any other makes up less than a millionth of the total.
_MAX_FREQUENT_GRAMS = 1 << 20

_DEMOTED_BIT = np.uint64(1 << 63)

# Size of the compression dictionary, and the number and size of its training samples (4 MB in total).
_DICTIONARY_BYTES = 128 << 10
_SPECIMENS, _SPECIMEN_BYTES = 4096, 1024

# ``start`` and ``length`` are in units. ``anchor`` identifies the minimiser, and ``recurs`` is false only if the
# minimiser occurs exactly once in the fragment. An empty ``body`` denotes a span already marked for removal.
_FRAGMENT_SCHEMA = (
    "doc_id long, start int, length int, anchor long, recurs boolean, body binary"
)
_HEADER_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("anchor", "<i8"),
        ("recurs", "?"),
        ("size", "<i4"),
    ]
)


class Grams(NamedTuple):
    """A chunk of texts flattened into one sequence of units.

    Attributes:
        hashes: the hash of the n-gram starting at each unit.
        starts, counts: each text's start offset and length, in units.
        cut: returns the bytes of the spans with the given start offsets and lengths, in units.
    """

    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    cut: Callable[[np.ndarray, np.ndarray], pa.Array]


class Windows(Protocol):
    """Strategy for splitting text into windows and choosing which duplicates to remove.

    Attributes:
        width, gram: the number of units per window and per n-gram.
        travel_alone: whether windows are short enough to be shuffled individually when that reduces skew. If
            so, they need no anchor in their bucket.
    """

    width: int
    gram: int
    travel_alone: bool

    def grams(self, texts: pa.Array) -> Grams:
        """Split texts into units and hash their n-grams."""

    def among_copies(
        self, doc_ids: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given each fragment's duplicate group, return masks of those to remove entirely and those to compare."""

    def removed(self, fragments: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the windows to remove from a bucket, as fragment row indices and offsets within those fragments."""


def find_repeated_spans(
    docs: DataFrame,
    windows: Windows,
    frequency_threshold: int = FREQUENT_GRAM_THRESHOLD,
) -> DataFrame:
    """Return the unordered ``spans`` (start, length) to remove, for each document that has any.

    The ids of ``docs`` must be unique and non-null.
    """
    docs = select_id_and_text(docs)
    buckets = compute_partition_count(
        docs.sparkSession, count_text_bytes(docs), _TEXT_BYTES_PER_BUCKET
    )
    with interim_space(docs.sparkSession) as persist_result:
        fraction = min(1.0, _PROBES / frequency_threshold)
        sample = materialize(docs.sample(fraction, seed=0), "sample")
        to_fragments = partial(
            _cut,
            windows,
            _find_frequent_grams(sample, windows, fraction * frequency_threshold),
            buckets,
        )
        shuffle = partial(
            _shuffle_and_compare, windows, _train_compression_dictionary(sample)
        )
        first_pass = materialize(shuffle(docs, to_fragments), "fragments")
        second_pass = shuffle(
            first_pass.where("length(body) > 0"), partial(_route_fragments, buckets)
        )
        spans = first_pass.where("length(body) = 0").unionByName(second_pass)
        return persist_result(
            spans.groupBy("doc_id").agg(
                F.collect_list(F.struct("start", "length")).alias("spans")
            ),
            "spans",
        )


def normalize_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge a column of ``spans`` into maximal intervals and return the row, start and end of each."""
    start, length = (field.to_numpy() for field in spans.flatten().flatten())
    return merge_spans(
        get_parent_indices(spans.value_lengths().fill_null(0).to_numpy()),
        start,
        start + length,
    )


def _find_frequent_grams(
    sample: DataFrame, windows: Windows, min_count: float
) -> np.ndarray:
    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            grams = windows.grams(chunk["text"])
            valid_starts = concat_ranges(
                grams.starts, np.maximum(grams.counts - windows.gram + 1, 0)
            )
            gram_hashes, occurrences = np.unique(
                grams.hashes[valid_starts].view(np.int64), return_counts=True
            )
            yield pa.record_batch({"gram": gram_hashes, "n": occurrences})

    counts = (
        sample.mapInArrow(with_memory_release(count_grams), "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
    )
    frequent = (
        counts.where(F.col("n") >= min_count)
        .orderBy(F.desc("n"))
        .limit(_MAX_FREQUENT_GRAMS)
    )
    return frequent.toArrow()["gram"].to_numpy().view(np.uint64)


def _train_compression_dictionary(sample: DataFrame) -> bytes:
    """Train a zstd dictionary on the sample. Return empty bytes if there is too little training data."""
    prefixes = sample.where("text != ''").select(
        F.substring(F.col("text").cast("binary"), 1, _SPECIMEN_BYTES)
    )
    prefixes = [bytes(prefix) for (prefix,) in prefixes.take(_SPECIMENS)]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, prefixes, k=64, d=6, level=1
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_size(byte_sizes(batch["text"]), CHUNK_BYTES)
    )


def _build_membership_filter(members: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a fast membership test for the hashes in ``members``, with few false positives and no false negatives."""
    bitmap = np.zeros(16 << len(members).bit_length(), bool)
    bitmap[members.view(np.int64) & (len(bitmap) - 1)] = True
    return lambda hashes: bitmap.take(hashes.view(np.int64) & (len(bitmap) - 1))


def _cut(
    windows: Windows,
    frequent: np.ndarray,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.Table]:
    """Split documents into bucketed fragments. Negative buckets only deduplicate fragments before a second shuffle."""
    is_frequent = _build_membership_filter(frequent)
    grams_per_window = windows.width - windows.gram + 1
    for chunk in _iter_chunks(batches):
        grams = windows.grams(chunk["text"])
        if not (grams.counts >= windows.width).any():
            continue
        ranks = grams.hashes >> np.uint64(1)
        ranks[np.flatnonzero(is_frequent(grams.hashes))] |= _DEMOTED_BIT
        min_ranks = sliding_min(ranks, grams_per_window)
        if windows.travel_alone:
            window_hashes = hash_windows(grams.hashes, grams_per_window)[
                : len(min_ranks)
            ] >> np.uint64(1)
            min_ranks = np.where(min_ranks >= _DEMOTED_BIT, window_hashes, min_ranks)

        text_idx, starts, n_windows = _find_minimiser_runs(
            min_ranks, grams.starts, grams.counts - windows.width + 1
        )
        minimisers = min_ranks[starts]
        lengths = n_windows + windows.width - 1
        bodies, anchors = grams.cut(starts, lengths), mix64(minimisers).view(np.int64)
        bucket_ids, skewed = anchors % buckets, np.flatnonzero(
            minimisers >= _DEMOTED_BIT
        )
        bucket_ids[skewed] = [
            -1 - crc32(body) % buckets for body in bodies.take(skewed).to_pylist()
        ]
        yield pa.table(
            {
                "doc_id": chunk["doc_id"].take(text_idx),
                "start": (starts - grams.starts[text_idx]).astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": np.zeros_like(anchors) if windows.travel_alone else anchors,
                "recurs": (
                    np.ones(len(starts), bool)
                    if windows.travel_alone
                    else _is_recurring(minimisers, ranks)
                ),
                "body": bodies,
                "bucket": bucket_ids,
            }
        )


def _find_minimiser_runs(
    minimisers: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of equal minimisers in each text's ``counts`` windows, as (text index, first window, window count)."""
    nonempty = np.flatnonzero(counts > 0)
    starts, stops = starts[nonempty], (starts + counts)[nonempty]
    boundaries = np.sort(np.concatenate([find_run_offsets(minimisers), starts, stops]))
    run_starts = boundaries[:-1]
    run_lengths = np.diff(boundaries)
    text_idx = np.searchsorted(starts, run_starts, "right") - 1
    n_fragments = np.where(
        (text_idx >= 0) & (run_starts < stops[text_idx]),
        -(-run_lengths // _MAX_WINDOWS_PER_FRAGMENT),
        0,
    )
    run_idx = get_parent_indices(n_fragments)
    offsets = concat_ranges(0, n_fragments) * _MAX_WINDOWS_PER_FRAGMENT
    return (
        nonempty[text_idx[run_idx]],
        run_starts[run_idx] + offsets,
        np.minimum(run_lengths[run_idx] - offsets, _MAX_WINDOWS_PER_FRAGMENT),
    )


def _is_recurring(minimisers: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the minimisers that occur more than once in ``ranks``."""
    candidates = np.sort(ranks[_build_membership_filter(minimisers)(ranks)])
    return np.isin(minimisers, candidates[1:][candidates[1:] == candidates[:-1]])


def _route_fragments(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Assign deduplicated fragments to buckets by minimiser."""
    for batch in batches:
        fragments = (
            pa.table(batch)
            .drop_columns("body")
            .append_column("body", batch["body"].cast(pa.large_binary()))
        )
        yield fragments.append_column(
            "bucket", pa.array(batch["anchor"].to_numpy() % buckets)
        )


def _shuffle_and_compare(
    windows: Windows, dictionary: bytes, rows: DataFrame, to_fragments: Callable
) -> DataFrame:
    """Shuffle and compare the fragments of ``rows``. Return spans to remove and fragments to reshuffle."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_and_serialize(to_fragments(batches), windows, dictionary)

    def reduce_bucket(
        key: tuple[pa.Scalar, ...], blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for result in _compare_bucket(
            blocks, windows, dictionary, is_relay=key[0].as_py() < 0
        ):
            yield from result.drop_columns("body").append_column(
                "body", result["body"].cast(pa.binary())
            ).to_batches()
        release_memory()

    blocks = rows.mapInArrow(
        with_memory_release(map_partition), "bucket long, heads binary, bodies binary"
    )
    return blocks.groupBy("bucket").applyInArrow(reduce_bucket, _FRAGMENT_SCHEMA)


def _merge_and_serialize(
    tables: Iterator[pa.Table], windows: Windows, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each buffer of fragments and serialize it, a few buckets at a time.

    Each step rebinds the same variable to avoid holding multiple copies of the buffer in memory.
    """
    for fragments in coalesce_tables(tables, _BUFFER_BYTES):
        removed, fragments = _deduplicate_fragments(fragments, windows)
        # Spans already marked for removal can go to any bucket, so reuse the existing bucket ids.
        removal_buckets = pa.array(
            np.resize(fragments["bucket"].to_numpy(), len(removed))
        )
        fragments = pa.concat_tables(
            [fragments, removed.append_column("bucket", removal_buckets)]
        ).combine_chunks()
        bucket_ids = fragments["bucket"].to_numpy()
        order = np.argsort(bucket_ids, kind="stable")
        offsets = find_run_offsets(bucket_ids[order])
        for chunk in slice_by_size(
            sum_segments(byte_sizes(fragments["body"])[order], offsets), CHUNK_BYTES
        ):
            yield _serialize_fragments(
                fragments.take(order[offsets[chunk.start] : offsets[chunk.stop]]),
                dictionary,
            )
        del fragments
        release_memory()


def _compare_bucket(
    blocks: Iterator[pa.RecordBatch],
    windows: Windows,
    dictionary: bytes,
    is_relay: bool,
) -> Iterator[pa.Table]:
    """Process one bucket incrementally, keeping only deduplicated fragments in memory."""
    buffered = []
    for table in coalesce_tables(map(pa.table, blocks), _BUFFER_BYTES):
        for chunk in slice_by_size(byte_sizes(table["bodies"]), _BUFFER_BYTES // 2):
            removed, fragments = _deduplicate_fragments(
                pa.concat_tables(
                    [*buffered, _deserialize_fragments(table[chunk], dictionary)]
                ),
                windows,
            )
            buffered = [fragments]
            release_memory()
            yield removed
    if is_relay:
        yield from buffered
        return
    doc_ids, starts = (buffered[0][name].to_numpy() for name in ("doc_id", "start"))
    for row_idx, offsets in windows.removed(buffered[0]):
        yield _build_removal_fragments(
            doc_ids[row_idx], starts[row_idx] + offsets, windows.width
        )


def _deduplicate_fragments(
    fragments: pa.Table, windows: Windows
) -> tuple[pa.Table, pa.Table]:
    """Deduplicate fragments by body. Return the spans to remove and the fragments that still need comparing."""
    doc_ids, starts, lengths = (
        fragments[name].to_numpy() for name in ("doc_id", "start", "length")
    )
    # Dense ranking compares the bodies without copying. A hash table would copy each of them twice.
    group_ids = (
        pc.rank(fragments["body"], tiebreaker="dense").to_numpy().astype(np.int64) - 1
    )
    already_removed = byte_sizes(fragments["body"]) == 0
    to_remove, to_compare = windows.among_copies(doc_ids, group_ids)
    to_remove |= already_removed
    return _build_removal_fragments(
        doc_ids[to_remove], starts[to_remove], lengths[to_remove]
    ), fragments.filter(to_compare & ~already_removed)


def _build_removal_fragments(
    doc_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Table:
    doc_ids, starts, ends = merge_spans(doc_ids, starts, starts + lengths)
    headers = np.zeros(len(doc_ids), _HEADER_DTYPE)
    headers["doc_id"], headers["start"], headers["length"] = (
        doc_ids,
        starts,
        ends - starts,
    )
    return _build_fragment_table(headers, b"")


def _serialize_fragments(fragments: pa.Table, dictionary: bytes) -> pa.RecordBatch:
    """Serialize fragments into one compressed block per bucket. Headers are byte-transposed to compress better."""
    fragments = fragments.sort_by("bucket")
    bucket_ids = fragments["bucket"].to_numpy()
    sizes = byte_sizes(fragments["body"])
    headers = np.rec.fromarrays(
        [*(fragments[name].to_numpy() for name in _HEADER_DTYPE.names[:-1]), sizes],
        _HEADER_DTYPE,
    )
    headers = np.frombuffer(headers.tobytes(), np.uint8).reshape(
        -1, _HEADER_DTYPE.itemsize
    )
    bodies = memoryview(fragments["body"].combine_chunks().buffers()[2])
    offsets = find_run_offsets(bucket_ids)
    compress = zstandard.ZstdCompressor(level=1).compress
    compress_text = zstandard.ZstdCompressor(
        1, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    ).compress
    return pa.record_batch(
        {
            "bucket": bucket_ids[offsets[:-1]],
            "heads": [
                compress(headers[start:stop].T.tobytes())
                for start, stop in pairwise(offsets)
            ],
            "bodies": [
                compress_text(bodies[start:stop])
                for start, stop in pairwise(sizes_to_offsets(sizes)[offsets])
            ],
        }
    )


def _deserialize_fragments(blocks: pa.Table, dictionary: bytes) -> pa.Table:
    decompress_text = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    headers = map(zstandard.ZstdDecompressor().decompress, blocks["heads"].to_pylist())
    bodies = map(decompress_text, blocks["bodies"].to_pylist())
    byte_planes = np.hstack(
        [
            np.frombuffer(buffer, np.uint8).reshape(_HEADER_DTYPE.itemsize, -1)
            for buffer in headers
        ]
    )
    return _build_fragment_table(
        np.frombuffer(byte_planes.T.tobytes(), _HEADER_DTYPE), b"".join(bodies)
    )


def _build_fragment_table(headers: np.ndarray, bodies: bytes) -> pa.Table:
    columns = {name: headers[name].copy() for name in _HEADER_DTYPE.names[:-1]}
    return pa.table(
        columns
        | {
            "body": to_binary_array(
                np.frombuffer(bodies, np.uint8), sizes_to_offsets(headers["size"])
            )
        }
    )
