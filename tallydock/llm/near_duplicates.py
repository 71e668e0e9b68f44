"""Group near duplicates with bottom-k sketches (Broder, 1997) from a single hash function.

1. Sketch each document. Documents with identical shingle sets are represented by the one with the lowest id.
2. Build an inverted index of sketch values. Near duplicates share most of their sketches, so a document is
   indexed only under its rarest values (prefix filtering). Common boilerplate thus creates no posting list.
3. Pick the most central document of each posting list as its centre; lists with the same centre form a
   neighbourhood. Compare each member with the centre, first by the union-sketch estimate and, if that passes,
   by exact Jaccard similarity. This resolves most neighbourhoods in linear time.
4. In unresolved neighbourhoods, compare the remaining pairs that share a posting list in the same way. This
   runs inside tasks, on tiles of bounded size, and emits only edges that merge two components.

Posting lists are not capped. Only step 4 can be quadratic, in documents that are similar but not linked.
"""

from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import from_list_array, sizes_to_offsets, get_parent_indices
from tallydock.llm.contraction import find_connected_components
from tallydock.llm.frames import (
    select_id_and_text,
    deduplicate_by_id,
    interim_space,
    apply_text_udf,
    with_struct_fields,
    join_doc_results,
    exclude_ids,
)
from tallydock.llm.memory import release_memory
from tallydock.llm.shingles import SKETCH_SCHEMA, ExactShingleSets, Similarity
from tallydock.llm.texts import CHUNK_BYTES
from tallydock.operators.joins import join_lookup
from tallydock.operators.picking import first_per_key
from tallydock.workspace import materialize

# Target weight of a block within a neighbourhood. A document's weight is its shingle count plus a constant,
# which bounds both the amount of text and the number of pairs in a tile.
BLOCK_WEIGHT = 1 << 19
_DOCUMENT_WEIGHT = 512

_PAIRS_PER_STEP = 4096


def group_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's lowest ``doc_id``) and ``kept`` (true for that document).

    The threshold is inclusive, and identical texts are linked. Null texts and texts without words are never
    linked. Texts are not truncated, and empty input gives empty output. Null ids are dropped and duplicate
    ids count once (see ``deduplicate_by_id``). Other columns are preserved unless an output column has the
    same name. ``block_weight`` bounds the work per task and does not affect the result.
    """
    docs = deduplicate_by_id(docs)
    return join_doc_results(
        docs,
        _find_duplicate_components(select_id_and_text(docs), similarity, block_weight),
        lambda result: result,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the documents that ``group_near_duplicates`` marks as ``kept``, without adding columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _find_duplicate_components(select_id_and_text(docs), similarity, BLOCK_WEIGHT)
        .where("NOT kept")
        .select("doc_id")
    )
    return exclude_ids(docs, duplicate_ids)


def _find_duplicate_components(
    docs: DataFrame, similarity: Similarity, block_weight: int
) -> DataFrame:
    def process_tile(tile: pa.Table) -> pa.Table:
        result = _find_tile_edges(tile, similarity)
        if tile.nbytes > CHUNK_BYTES:
            release_memory()
        return result

    sketch_col = apply_text_udf(similarity.sketches, SKETCH_SCHEMA, F.col("text"))
    with interim_space(docs.sparkSession) as materialize_result:
        sketches = materialize(
            with_struct_fields(docs, sketch_col).drop("text"), "sketches"
        )
        representatives = materialize(
            first_per_key(sketches.where("n_shingles > 0"), ["digest"], ["doc_id"]),
            "originals",
        )
        indexed_docs = _select_rarest_values(representatives).join(docs, "doc_id")
        # Recomputing sketches for the few candidates is cheaper than shuffling every sketch.
        candidates = materialize(
            with_struct_fields(indexed_docs, sketch_col).drop("digest", "least_shared"),
            "suspects",
        )

        neighbours = materialize(_build_neighbourhoods(candidates), "neighbours")
        centre_edges = materialize(
            _find_centre_edges(neighbours, candidates, similarity), "links"
        )
        tiles = join_lookup(
            _build_tiles(neighbours, centre_edges, block_weight),
            candidates,
            ["doc_id"],
            "inner",
        )
        tile_edges = tiles.groupBy("centre", "low", "high").applyInArrow(
            process_tile, "node long, parent long"
        )
        edges = centre_edges.selectExpr(
            "greatest(doc_id, centre) AS node", "least(doc_id, centre) AS parent"
        )
        components = find_connected_components(
            materialize(edges.unionByName(tile_edges), "edges")
        )

        digest_components = representatives.selectExpr("digest", "doc_id AS node").join(
            components, "node", "left"
        )
        groups = sketches.join(digest_components, "digest", "left").withColumn(
            "component_id", F.coalesce("parent", "node", "doc_id")
        )
        groups = groups.selectExpr(
            "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
        )
        return materialize_result(groups, "groups")


def _select_rarest_values(sketches: DataFrame) -> DataFrame:
    """Return the sketch values to index each document under (``lists``, rarest first) and its ``centrality``.

    If two sketches share ``least_shared`` values, the rarest is followed by at least ``least_shared`` - 1 more
    frequent values in both. A document's most frequent values can thus be skipped, as can values unique to it.
    """
    sketch_values = sketches.selectExpr(
        "doc_id", "least_shared", "explode(sketch) AS value"
    )
    shared_values = materialize(
        sketch_values.groupBy("value")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1"),
        "shared",
    )
    return (
        sketch_values.join(shared_values, "value")
        .groupBy("doc_id")
        .agg(
            F.expr("sort_array(collect_list(struct(holders, value))) AS lists"),
            F.sum("holders").alias("centrality"),
            F.max("least_shared").alias("least_shared"),
        )
        .where("size(lists) >= least_shared")
        .selectExpr(
            "doc_id",
            "centrality",
            "slice(lists.value, 1, size(lists) - int(least_shared) + 1) AS lists",
        )
    )


def _build_neighbourhoods(candidates: DataFrame) -> DataFrame:
    """Return a row per ``centre`` and member, with the centre's ``centrality`` and the member's ``listed_under`` values."""
    postings = candidates.selectExpr(
        "doc_id", "n_shingles", "centrality", "explode(lists) AS value"
    )
    centres = postings.groupBy("value").agg(
        F.max(F.struct("centrality", F.col("doc_id").alias("centre"))).alias("best")
    )
    return (
        join_lookup(
            postings.drop("centrality"),
            centres.select("value", "best.*"),
            ["value"],
            "inner",
        )
        .groupBy("centre", "centrality", "doc_id", "n_shingles")
        .agg(F.collect_list("value").alias("listed_under"))
    )


def _find_centre_edges(
    neighbours: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``neighbours`` that are near duplicates of their centre."""
    compare_cols = ["text", "sketch", "n_shingles"]
    centres = candidates.select(
        F.col("doc_id").alias("centre"), F.struct(*compare_cols).alias("other")
    )
    pairs = neighbours.where("doc_id != centre").select(
        "doc_id", "centre", "centrality"
    )

    def is_near_duplicate(
        texts: pa.Array,
        sketches: pa.Array,
        sizes: pa.Array,
        centre_docs: pa.StructArray,
    ) -> pa.Array:
        centre_texts, centre_sketches, centre_sizes = centre_docs.flatten()
        rows = similarity.sketch_rows(sketches)
        centre_rows = similarity.sketch_rows(centre_sketches)
        is_match = similarity.may_link(
            rows, sizes.to_numpy(), centre_rows, centre_sizes.to_numpy()
        )
        exact_sets = ExactShingleSets(
            pa.concat_arrays([texts.filter(is_match), centre_texts.filter(is_match)]),
            similarity,
        )
        left_indices = np.arange(is_match.sum())
        is_match[np.flatnonzero(is_match)] = exact_sets.linked(
            left_indices, left_indices + len(left_indices)
        )
        return pa.array(is_match)

    enriched_pairs = pairs.join(
        candidates.select("doc_id", *compare_cols), "doc_id"
    ).join(centres, "centre")
    return enriched_pairs.where(
        apply_text_udf(
            is_near_duplicate, "boolean", *map(F.col, [*compare_cols, "other"])
        )
    ).select(*pairs.columns)


def _build_tiles(
    neighbours: DataFrame, centre_edges: DataFrame, block_weight: int
) -> DataFrame:
    """Assign the documents of unresolved neighbourhoods to tiles, each a pair of blocks (``low``, ``high``).

    A document's ``leader`` is the most central document it is linked to so far, or itself. Documents under a
    neighbourhood's main leader get separate blocks, which are numbered last and not paired with each other.
    """
    leaders = centre_edges.groupBy("doc_id").agg(
        F.max(F.struct("centrality", "centre"))["centre"].alias("leader")
    )
    members = neighbours.join(leaders, "doc_id", "left").withColumns(
        {
            "leader": F.coalesce("leader", "doc_id"),
            "weight": F.col("n_shingles") + _DOCUMENT_WEIGHT,
        }
    )
    unresolved = (
        members.groupBy("centre", "leader")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("size"))
        .groupBy("centre")
        .agg(
            F.max(F.struct("weight", "leader")).alias("main"),
            *(F.sum(name).alias(name) for name in ("weight", "size")),
        )
        .where("size > 2 AND weight > main.weight")
        .selectExpr(
            "centre",
            "main.leader AS main",
            f"ceil((weight - main.weight) / {block_weight}) AS mixed",
            f"ceil(main.weight / {block_weight}) AS pure",
        )
    )
    return (
        join_lookup(members, unresolved, ["centre"], "inner")
        .withColumn("lot", F.xxhash64("doc_id"))
        .withColumn(
            "block",
            F.expr("if(leader = main, mixed + pmod(lot, pure), pmod(lot, mixed))"),
        )
        .withColumn(
            "partner",
            F.expr("explode(sequence(0, mixed + if(leader = main, 0, pure) - 1))"),
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("centre", "low", "high", "block", "doc_id", "leader", "listed_under")
    )


def _find_tile_edges(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return edges (node, smaller parent) between leaders whose groups are joined by a near-duplicate pair."""
    block_ids, sizes, component_ids = (
        tile[name].to_numpy().copy() for name in ("block", "n_shingles", "leader")
    )
    low, high = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    pair_mask = _is_pair_assigned_here(
        tile["lists"].take(low),
        tile["lists"].take(high),
        from_list_array(tile["listed_under"])[0],
    )
    rows, columns = np.nonzero(
        np.triu(pair_mask, 1) if tile["low"][0] == tile["high"][0] else pair_mask
    )
    sketches = similarity.sketch_rows(tile["sketch"])
    get_exact_sets = cache(
        partial(ExactShingleSets, tile["text"].combine_chunks(), similarity)
    )

    edges = []
    for start in range(0, len(rows), _PAIRS_PER_STEP):
        pairs = np.stack(
            [
                low[rows[start:][:_PAIRS_PER_STEP]],
                high[columns[start:][:_PAIRS_PER_STEP]],
            ]
        )
        left, right = pairs = pairs[
            :, component_ids[pairs[0]] != component_ids[pairs[1]]
        ]
        pairs = pairs[
            :,
            similarity.may_link(
                sketches[left], sizes[left], sketches[right], sizes[right]
            ),
        ]
        for pair in pairs.T[get_exact_sets().linked(*pairs)] if pairs.size else ():
            parent, node = sorted(component_ids[pair])
            if node != parent:
                component_ids[component_ids == node] = parent
                edges.append((node, parent))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "parent"]
    )


def _is_pair_assigned_here(
    left_lists: pa.ChunkedArray, right_lists: pa.ChunkedArray, tile_values: np.ndarray
) -> np.ndarray:
    """Flag pairs whose rarest shared value is in ``tile_values``. Other pairs are compared elsewhere, if at all."""
    (left_values, left_counts), (right_values, right_counts) = from_list_array(
        left_lists
    ), from_list_array(right_lists)
    shared_values = np.intersect1d(left_values, right_values)
    is_shared = np.isin(right_values, shared_values)
    is_tile_value = np.isin(left_values, tile_values)
    membership = np.zeros((len(shared_values) + 1, len(right_counts)), bool)
    membership[
        np.searchsorted(shared_values, right_values[is_shared]),
        get_parent_indices(right_counts)[is_shared],
    ] = True
    rows = np.where(
        np.isin(left_values, shared_values),
        np.searchsorted(shared_values, left_values),
        len(shared_values),
    )

    is_assigned = np.zeros((len(left_counts), len(right_counts)), bool)
    for doc_index, (start, stop) in enumerate(pairwise(sizes_to_offsets(left_counts))):
        overlap = membership[rows[start:stop]]
        is_assigned[doc_index] = (
            overlap.any(axis=0) & is_tile_value[start + overlap.argmax(axis=0)]
        )
    return is_assigned
