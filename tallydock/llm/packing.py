"""Pack tokenized documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with a gap of g tokens left. Each piece is placed to minimize the sum
of N(g) squared. This keeps gaps of all sizes available, so later pieces tend to find an exact fit.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import sizes_to_offsets, get_parent_indices, concat_ranges
from tallydock.llm.frames import interim_space
from tallydock.llm.memory import with_memory_release
from tallydock.llm.texts import to_binary_array
from tallydock.llm.tokens import DocumentEncoder, prepare_for_encoding


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split documents longer than ``capacity`` into pieces of that length.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length`` and ``ids``
    (binary, one little-endian uint32 per token).

    A null or empty text gives one piece containing only the end id. Long texts give multiple pieces, and
    identical texts are not deduplicated. Empty input gives empty output. Null ids are dropped and duplicate
    ids count once (see ``deduplicate_by_id``). Columns other than ``doc_id`` and ``text`` are ignored.
    """
    encoder = DocumentEncoder(tokenizer_file, end_id)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, token_counts in encoder(batches):
            piece_counts = -(-token_counts // capacity)
            doc_indices = get_parent_indices(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_indices],
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(
                        token_ids.astype("<u4", copy=False), sizes_to_offsets(lengths)
                    ).cast(pa.binary()),
                }
            )

    return prepare_for_encoding(docs).mapInArrow(
        with_memory_release(encode_and_split),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, pieces_per_group: int = 100_000
) -> DataFrame:
    """Pack pieces contiguously into few sequences, adding each piece's ``sequence_id`` and ``offset``.

    Pieces are keyed by ``doc_id`` and ``piece``; one longer than ``capacity`` is an error. They are
    hash-partitioned into groups of about ``pieces_per_group``, each a representative sample of lengths. A task
    packs one group, longest first and then by id. Each group adds about half a sequence of padding.
    Empty input gives empty output. Other columns are preserved unless an output column has the same name.
    """
    with interim_space(pieces.sparkSession) as materialize_result:
        pieces = materialize_result(pieces.drop("sequence_id", "offset"), "pieces")
    n_groups = max(1, -(-pieces.count() // pieces_per_group))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequence_ids, offsets = pack_sum_of_squares(
            group["length"].to_pylist(), capacity
        )
        assignments = {
            "sequence_id": sequence_ids * n_groups + key[0].as_py(),
            "offset": offsets,
        }
        return pa.table(
            {"doc_id": group["doc_id"], "piece": group["piece"]} | assignments
        )

    lengths = pieces.select(
        "doc_id",
        "piece",
        "length",
        F.pmod(F.xxhash64("doc_id", "piece"), n_groups).alias("group"),
    )
    assignments = lengths.groupBy("group").applyInArrow(
        pack_group, "doc_id long, piece int, sequence_id long, offset long"
    )
    return pieces.join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in the given order and return the sequence id and offset of each.

    Ties go to the tightest fit. A new sequence is opened only if no open one has room; with pieces sorted
    longest first, this saves up to 1% of sequences.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"a piece must have 1 to {capacity} tokens")
    sequences_by_gap = [[] for _ in range(capacity)]
    # Change in the sum of squares from removing or adding a sequence with each gap. Full sequences do not count.
    remove_delta = np.full(capacity + 1, np.inf)
    add_delta = np.append(0.0, np.ones(capacity))
    sequence_ids, offsets, n_sequences = [], [], 0

    def update_deltas(gap: int) -> None:
        count = len(sequences_by_gap[gap])
        remove_delta[gap], add_delta[gap] = (
            1 - 2 * count if count else np.inf
        ), 1 + 2 * count

    for length in lengths:
        gap = length + int(
            (remove_delta[length:] + add_delta[: capacity + 1 - length]).argmin()
        )
        if remove_delta[gap] < np.inf:
            sequence_id = sequences_by_gap[gap].pop()
            update_deltas(gap)
        else:
            sequence_id, gap, n_sequences = n_sequences, capacity, n_sequences + 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            update_deltas(gap - length)
        sequence_ids.append(sequence_id)
        offsets.append(capacity - gap)
    return np.array(sequence_ids, np.int64), np.array(offsets, np.int64)
