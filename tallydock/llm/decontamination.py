"""Detect documents that contain benchmark test items, even with their sentences reordered.

1. A seed is a token n-gram of the minimum tile length. A single scan uses a bounded-size Bloom filter to extract
   from each document the excerpt covered by benchmark seeds. No other token can be part of a tile, so no
   text is shuffled.
2. Excerpts and items are joined on seed. A pair is a candidate if its shared seeds could cover enough of the item.
   Frequent seeds, such as question templates, are assumed to match and skip the join, so they generate no pairs.
3. Greedy string tiling (see ``tiling``) computes the exact coverage of each candidate pair.

The benchmark is a regular table and may be of any size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.llm.arrays import (
    to_list_array,
    to_struct_array,
    get_parent_indices,
    concat_ranges,
    hash_windows,
)
from tallydock.llm.frames import (
    select_id_and_text,
    deduplicate_by_id,
    interim_space,
    apply_text_udf,
    join_doc_results,
    exclude_ids,
)
from tallydock.llm.texts import Words, concat_text_bytes, substrings
from tallydock.llm.tiling import find_greedy_tiles
from tallydock.operators.joins import join_lookup
from tallydock.workspace import materialize

# The Bloom filter uses one 64-bit word per seed, up to this cap (32 MB). More seeds only add false positives.
_MAX_BLOOM_WORDS = 1 << 22

# A seed's low bits select its word, and the six bits at each of these offsets select a bit in that word.
_BLOOM_SHIFTS = (40, 46, 52, 58)

# Seeds that occur more often than this in the benchmark count as frequent. The value does not affect results.
_MAX_RARE_SEED_OCCURRENCES = 8

_TILES_SCHEMA = "array<struct<item_start long, doc_start long, length long>>"
_TILES_ARROW_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("item_start", "doc_start", "length")])
)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Flag documents whose tiles cover at least ``threshold`` of the tokens of an item (``item_id``, ``text``).

    Tokens are case-insensitive runs of letters and digits; a tile spans at least ``min_match`` tokens. Adds
    ``contaminated``, the ``item_id`` and ``coverage`` of the best match (null and 0 if none), and ``matches``:
    all matching items, ordered by descending coverage and then id, with their tiles as token offsets.

    In either table, texts that are null, empty or shorter than a tile never match. Items are deduplicated by
    text, keeping the smallest id, which may be null. Texts are never truncated. An empty benchmark flags
    nothing, and empty ``docs`` returns no rows. Documents with a null id are dropped and the rest are deduplicated
    by id (see ``deduplicate_by_id``). Other columns are preserved unless an added column has the same name.
    """

    def build_flag_columns(result: Column) -> Column:
        best_match = F.get(result["matches"], 0)
        return F.struct(
            result.isNotNull().alias("contaminated"),
            best_match["item_id"].alias("item_id"),
            F.coalesce(best_match["coverage"], F.lit(0.0)).alias("coverage"),
            F.coalesce(result["matches"], F.array()).alias("matches"),
        )

    docs = deduplicate_by_id(docs)
    ranked = F.expr(
        "sort_array(collect_list(struct(-coverage, struct(item_id, coverage, tiles) AS match))).match"
    )
    matches = (
        _find_matches(docs, benchmark, min_match, threshold)
        .groupBy("doc_id")
        .agg(ranked.alias("matches"))
    )
    return join_doc_results(docs, matches, build_flag_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that ``flag_contamination`` does not flag, without adding columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, _find_matches(docs, benchmark, min_match, threshold))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, min_match: int, threshold: float
) -> DataFrame:
    """Return the (doc_id, item_id) pairs that meet the threshold, with their ``coverage`` and ``tiles``."""
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a tile has at least one token, and the threshold lies above 0 and up to 1"
        )
    text = F.make_valid_utf8(F.col("text").cast("string"))
    with interim_space(docs.sparkSession) as persist_result:
        tokenized = apply_text_udf(
            partial(_tokenize_items, min_match),
            "item_tokens array<long>, seeds array<long>",
            text,
        )
        items = (
            benchmark.groupBy("text")
            .agg(F.min("item_id").alias("item_id"))
            .withColumn("split", tokenized)
        )
        items = materialize(
            items.select(
                F.monotonically_increasing_id().alias("item"), "item_id", "split.*"
            ),
            "items",
        )
        seeds = items.selectExpr(
            "item",
            "size(item_tokens) AS n_tokens",
            "posexplode(seeds) AS (place, seed)",
        )

        extract = partial(_extract_excerpts, min_match, _build_bloom_filter(seeds))
        excerpt = apply_text_udf(
            extract,
            "places array<long>, doc_tokens array<long>, seeds array<long>",
            text,
        )
        excerpts = materialize(
            select_id_and_text(docs)
            .withColumn("cut", excerpt)
            .select("doc_id", "cut.*"),
            "excerpts",
        )

        pairs = (
            excerpts.selectExpr("doc_id", "explode(array_distinct(seeds)) AS seed")
            .join(_select_join_seeds(seeds, min_match, threshold), "seed")
            .groupBy("doc_id", "item", "n_tokens", "granted")
            .count()
            .where(
                (F.col("granted") + F.col("count") * min_match) / F.col("n_tokens")
                >= threshold
            )
        )
        pairs = join_lookup(
            pairs.join(excerpts.drop("seeds"), "doc_id"),
            items.drop("seeds"),
            ["item"],
            "inner",
        )
        tiles = F.arrow_udf(_tile_pairs, _TILES_SCHEMA)(
            "item_tokens", "doc_tokens", "places", F.lit(min_match)
        )
        tiled = materialize(
            pairs.select("doc_id", "item_id", "n_tokens", tiles.alias("tiles")), "tiles"
        )
        coverage = F.expr(
            "aggregate(tiles.length, 0L, (total, length) -> total + length) / n_tokens"
        )
        return persist_result(
            tiled.withColumn("coverage", coverage).where(
                F.col("coverage") >= threshold
            ),
            "matches",
        )


def _select_join_seeds(seeds: DataFrame, min_match: int, threshold: float) -> DataFrame:
    """Select the seeds to use as join keys, with ``granted``, the number of item tokens assumed to match any document.

    Joining on a frequent seed would produce the cross product of the items and documents that contain it. An item's
    frequent seeds are therefore excluded while their cumulative coverage stays below the threshold. A document that
    meets the threshold must then share one of the remaining seeds, so no match is lost.
    """
    frequent_seeds = (
        seeds.groupBy("seed").count().where(F.col("count") > _MAX_RARE_SEED_OCCURRENCES)
    )
    item_window = Window.partitionBy("item")
    is_frequent = F.col("count").isNotNull()
    ordered_window = item_window.orderBy("place")
    prev_position = F.max(F.when(is_frequent, F.col("place"))).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        join_lookup(seeds, frequent_seeds, ["seed"])
        .withColumn(
            "gain",
            F.when(
                is_frequent, F.least(F.col("place") - prev_position, F.lit(min_match))
            ).otherwise(0),
        )
        .withColumn("covered", F.sum("gain").over(ordered_window))
        .withColumn(
            "left_out", is_frequent & (F.col("covered") / F.col("n_tokens") < threshold)
        )
        .withColumn(
            "granted", F.max(F.expr("if(left_out, covered, 0)")).over(item_window)
        )
        .where("NOT left_out")
        .select("seed", "item", "n_tokens", "granted")
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    words = np.zeros(min(1 << seeds.count().bit_length(), _MAX_BLOOM_WORDS), np.int64)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _BLOOM_SHIFTS
        )
    )
    word_masks = (
        seeds.groupBy(F.col("seed").bitwiseAND(len(words) - 1))
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return words


def _extract_tokens_and_seeds(
    texts: pa.Array, min_match: int
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Tokenize texts and return the tokens, their hashes, and the hash of the seed starting at each token."""
    # Normalize the sharp s: uppercasing expands it to "SS", which lowercasing does not reverse.
    data, offsets = concat_text_bytes(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    )
    in_token = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    char_starts = np.flatnonzero(data >= 0xC0)
    char_sizes = (
        2 + (data[char_starts] >= 0xE0).astype(np.int64) + (data[char_starts] >= 0xF0)
    )
    characters = (
        substrings(data, char_starts, char_sizes)
        .view(pa.large_string())
        .dictionary_encode()
    )
    is_separator = pc.match_substring_regex(
        characters.dictionary, r"[^\pL\pN\pM]"
    ).take(characters.indices)
    is_separator = is_separator.to_numpy(zero_copy_only=False)
    in_token[concat_ranges(char_starts[is_separator], char_sizes[is_separator])] = False

    tokens = Words.marked(data, offsets, in_token)
    hashes = tokens.hashes()
    return tokens, hashes.view(np.int64), hash_windows(hashes, min_match).view(np.int64)


def _tokenize_items(min_match: int, texts: pa.Array) -> pa.StructArray:
    tokens, hashes, seeds = _extract_tokens_and_seeds(texts, min_match)
    seed_counts = np.maximum(tokens.counts - min_match + 1, 0)
    seeds = to_list_array(
        seeds[concat_ranges(tokens.offsets[:-1], seed_counts)], seed_counts
    )
    return to_struct_array(
        item_tokens=to_list_array(hashes, tokens.counts), seeds=seeds
    )


def _extract_excerpts(
    min_match: int, bloom: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    """Return each text's seeds that pass the Bloom filter, with the positions and hashes of the tokens they cover."""
    tokens, hashes, seeds = _extract_tokens_and_seeds(texts, min_match)
    words = bloom[seeds & (len(bloom) - 1)]
    hits = np.arange(len(seeds))
    for shift in _BLOOM_SHIFTS:
        hits = hits[(words[hits] >> (seeds[hits] >> shift & 63) & 1).astype(bool)]
    text_idx = get_parent_indices(tokens.counts)
    hits = hits[hits + min_match <= tokens.offsets[text_idx[hits] + 1]]
    covered = np.unique(hits[:, None] + np.arange(min_match))
    counts = np.bincount(text_idx[covered], minlength=len(texts))
    return to_struct_array(
        places=to_list_array(covered - tokens.offsets[text_idx[covered]], counts),
        doc_tokens=to_list_array(hashes[covered], counts),
        seeds=to_list_array(
            seeds[hits], np.bincount(text_idx[hits], minlength=len(texts))
        ),
    )


def _tile_pairs(
    items: pa.Array, excerpts: pa.Array, places: pa.Array, min_match: pa.Array
) -> pa.Array:
    pairs = zip(items, excerpts, places, min_match)
    return pa.array(
        [list(_tile_pair(*(value.as_py() for value in pair))) for pair in pairs],
        _TILES_ARROW_TYPE,
    )


def _tile_pair(
    item: list[int], excerpt: list[int], places: list[int], min_match: int
) -> Iterator[tuple]:
    """Tile an item against an excerpt, inserting a non-matching sentinel wherever document tokens were skipped."""
    gaps = np.flatnonzero(np.diff(places) > 1) + 1
    doc_tokens = np.insert(np.array(excerpt, object), gaps, None)
    places = np.insert(places, gaps, -1)
    for tile in find_greedy_tiles(item, doc_tokens, min_match):
        yield tile.item_start, places[tile.doc_start], tile.length
