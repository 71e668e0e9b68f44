"""Exact top-k search by inner product with vector-approximation files (Weber, Schek and Blott, 1998).

Vectors are hash-partitioned into blocks. Within a block, each dimension is quantized into equal-frequency cells,
and a vector is approximated by its cell numbers. A search scans the approximations to get lower and upper bounds
on each score. It then reads exact vectors in descending order of upper bound until no remaining bound can reach
the k-th score. With the negated score as the distance, this is ascending order of lower bound.

Each pair of a query batch and a vector block is processed as one tile, which emits at most k rows per query.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.llm.arrays import (
    from_list_array,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from tallydock.llm.frames import deduplicate_by_id, compute_partition_count
from tallydock.workspace import materialize

# Approximate number of components per vector block or query batch.
BLOCK_COMPONENTS = 1 << 20

# Maximum number of entries in a matrix of bounds or exact components.
_ENTRIES_PER_STEP = 1 << 20

# Tiles are hash-partitioned, so extra tasks make it less likely that two share a task. The tile count grows
# quadratically with the data, so the task count is capped; above the cap, a task processes its tiles sequentially.
_TASKS_PER_TILE = 4
_MOST_TASKS = 1 << 16

_INT64_INFO = np.iinfo(np.int64)


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Convert each component to ``floor(scale * x)``; return null for a null vector or a null or non-finite component."""
    all_finite = F.forall(
        vector,
        lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)),
    )
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def build_approximation_index(
    vectors: DataFrame, bits: int = 6, block_components: int = BLOCK_COMPONENTS
) -> DataFrame:
    """Index integer vectors (``vec_id``, ``vector``) using up to ``2 ** bits`` cells per dimension.

    The index is a table (``block``, ``content``) that can be stored and searched many times. Vectors that are
    null or have a null component are skipped. Rows with a null id are dropped and the rest are deduplicated by id
    (see ``deduplicate_by_id``). Empty input produces an empty index, and other columns are ignored.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a cell number has 1 to 8 bits")
    vectors = _filter_valid_vectors(vectors)
    num_blocks = compute_partition_count(
        vectors.sparkSession, _count_padded_components(vectors), block_components
    )

    def build_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": [key[0]],
                "content": [ApproximationFile.of(block, bits).to_bytes()],
            }
        )

    bucketed = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), num_blocks))
    return materialize(
        bucketed.groupBy("block").applyInArrow(
            build_block, "block long, content binary"
        ),
        "vector-index",
    )


def find_top_inner_products(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries follow the input schema and rules of ``build_approximation_index``. A query never matches the vector
    with its own id. Ties, e.g. between duplicate vectors, go to the smaller id. Shorter or empty vectors are
    zero-padded, and scores are clamped to the int64 range. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    num_batches = max(1, -(-_count_padded_components(queries) // block_components))
    last_block = index.agg(F.max("block")).first()[0]
    tiled_index = index.withColumn(
        "batch", F.explode(F.expr(f"sequence(0L, {num_batches - 1})"))
    )
    tiled_queries = queries.withColumn(
        "block", F.explode(F.expr(f"sequence(0L, {last_block or 0})"))
    )
    tiled_queries = tiled_queries.withColumn(
        "batch", F.pmod(F.xxhash64("vec_id"), num_batches)
    )

    def search_tile(index_block: pa.Table, query_batch: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        for content in index_block["content"].to_pylist():
            results += ApproximationFile.from_bytes(content).search(
                query_batch["vec_id"].to_numpy(), _to_matrix(query_batch), k
            )
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    # Tiles are small but compute-heavy, so set the partition count explicitly rather than by data size.
    tile_keys = ["block", "batch"]
    num_tasks = min(
        _TASKS_PER_TILE * num_batches * ((last_block or 0) + 1), _MOST_TASKS
    )
    tiled_index, tiled_queries = (
        df.repartition(num_tasks, *tile_keys).groupBy(*tile_keys)
        for df in (tiled_index, tiled_queries)
    )
    candidates = tiled_index.cogroup(tiled_queries).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class ApproximationFile(NamedTuple):
    """One block of the index.

    Attributes:
        ids, vectors: the ids and exact vectors, sorted by ascending id.
        cells: each vector's cell number in each dimension.
        lows, highs: the minimum and maximum value in each cell of each dimension.
        earlier_copies: for each vector, the number of duplicates in the block with a smaller id.
    """

    ids: np.ndarray
    vectors: np.ndarray
    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    earlier_copies: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, bits: int) -> ApproximationFile:
        """Build an approximation file by quantizing a block of vectors."""
        block = block.sort_by("vec_id")
        vectors = _to_matrix(block)
        cells = np.empty(vectors.shape, np.uint8)
        lows, highs = np.zeros((2, vectors.shape[1], 1 << bits), np.int64)
        for dimension, values in enumerate(vectors.T):
            sorted_values = np.sort(values)
            boundaries = np.unique(
                sorted_values[np.arange(1 << bits) * len(values) >> bits]
            )
            cells[:, dimension] = np.searchsorted(boundaries, values, "right") - 1
            lows[dimension, : len(boundaries)] = boundaries
            highs[dimension, : len(boundaries)] = sorted_values[
                np.append(np.searchsorted(sorted_values, boundaries[1:]), len(values))
                - 1
            ]

        _, inverse, counts = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        earlier_copies = np.empty(len(vectors), np.int64)
        earlier_copies[np.argsort(inverse.ravel(), kind="stable")] = concat_ranges(
            0, counts
        )
        return cls(
            block["vec_id"].to_numpy(), vectors, cells, lows, highs, earlier_copies
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> ApproximationFile:
        """Deserialize a block written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(content)))

    def to_bytes(self) -> bytes:
        """Serialize the block as a NumPy ``.npz`` archive."""
        archive = io.BytesIO()
        np.savez(archive, **self._asdict())
        return archive.getvalue()

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return the block's top ``k`` matches per query as matrices whose rows are query id, vector id and score."""
        num_dims = min(queries.shape[1], self.vectors.shape[1])
        # Only the first k copies of a vector can be in a result, or k + 1 if one of them is the query itself.
        rows = np.flatnonzero(self.earlier_copies <= k)
        cell_idx = np.arange(num_dims), self.cells[rows, :num_dims]
        lows = self.lows[cell_idx].astype(float)
        highs = self.highs[cell_idx].astype(float)
        # Widen the cells by more than the floating-point error, so the bounds hold for integers of any size.
        centers = (highs + lows) / 2
        radii = (highs - lows) / 2 + (np.abs(highs) + np.abs(lows)) * 1e-9

        results = []
        chunk_size = max(1, _ENTRIES_PER_STEP // len(rows))
        for start in range(0, len(queries), chunk_size):
            chunk_ids = query_ids[start:][:chunk_size]
            chunk = queries[start:][:chunk_size, :num_dims]
            estimates = chunk.astype(float) @ centers.T
            margins = np.abs(chunk.astype(float)) @ radii.T
            estimates[chunk_ids[:, None] == self.ids[rows]] = -np.inf
            thresholds = (
                np.partition(estimates - margins, -k, axis=1)[:, -k]
                if len(rows) > k
                else np.full(len(chunk), -np.inf)
            )
            thresholds = np.where(
                thresholds > _INT64_INFO.min,
                np.minimum(thresholds, _INT64_INFO.max),
                np.finfo(float).min,
            )
            query_idx, col_idx = np.nonzero(estimates + margins >= thresholds[:, None])
            upper_bounds = np.maximum(
                estimates[query_idx, col_idx] + margins[query_idx, col_idx],
                _INT64_INFO.min,
            )
            query_idx, vector_idx, scores = self._refined(
                chunk, query_idx, rows[col_idx], upper_bounds, k
            )
            results.append(
                np.stack([chunk_ids[query_idx], self.ids[vector_idx], scores])
            )
        return results

    def _refined(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        vector_idx: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return the exact top ``k`` per query, scoring candidates by descending upper bound in growing batches."""
        order = np.lexsort((-upper_bounds, query_idx))
        query_idx = query_idx[order]
        vector_idx = vector_idx[order]
        upper_bounds = upper_bounds[order]
        bound_rank = _rank_within_runs(query_idx)
        kth_scores = np.full(len(queries), -np.inf)
        top_k = np.zeros((3, 0), np.int64)
        start = 0
        stop = k
        while len(
            pending := np.flatnonzero(
                (bound_rank >= start)
                & (bound_rank < stop)
                & (upper_bounds >= kth_scores[query_idx])
            )
        ):
            top_k = np.hstack(
                [
                    top_k,
                    [
                        query_idx[pending],
                        vector_idx[pending],
                        self._scores(queries, query_idx[pending], vector_idx[pending]),
                    ],
                ]
            )
            top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
            score_rank = _rank_within_runs(top_k[0])
            kth_scores[top_k[0, score_rank == k - 1]] = top_k[2, score_rank == k - 1]
            top_k = top_k[:, score_rank < k]
            start = stop
            stop = stop + 1 + stop // 2
        return top_k

    def _scores(
        self, queries: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        num_dims, scores = queries.shape[1], []
        for chunk in np.array_split(
            np.arange(len(vector_idx)),
            1 + len(vector_idx) * num_dims // _ENTRIES_PER_STEP,
        ):
            left = queries[query_idx[chunk]]
            right = self.vectors[vector_idx[chunk], :num_dims]
            if np.abs(left.astype(float) * right).sum(axis=1).max(initial=0) >= 2.0**62:
                left = left.astype(object)
                right = right.astype(object)
            scores.append(
                np.clip(
                    (left * right).sum(axis=1), _INT64_INFO.min, _INT64_INFO.max
                ).astype(np.int64)
            )
        return np.concatenate(scores)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    return deduplicate_by_id(vectors, "vec_id").where(
        "forall(vector, x -> x IS NOT NULL)"
    )


def _count_padded_components(vectors: DataFrame) -> int:
    """Count the total components as if every vector were padded to the maximum length."""
    return vectors.selectExpr("count(*) * greatest(max(size(vector)), 1)").first()[0]


def _to_matrix(table: pa.Table) -> np.ndarray:
    values, sizes = from_list_array(table["vector"])
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
    matrix[get_parent_indices(sizes), concat_ranges(0, sizes)] = values
    return matrix


def _rank_within_runs(sorted_keys: np.ndarray) -> np.ndarray:
    return concat_ranges(0, np.diff(find_run_offsets(sorted_keys)))
