"""Compression-based language identification: pick the language whose model compresses a text best (see ``ppm``)."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import (
    to_struct_array,
    find_run_offsets,
    slice_by_size,
    sum_segments,
)
from tallydock.llm.frames import apply_text_udf, with_struct_fields
from tallydock.llm.memory import with_memory_release
from tallydock.llm.ppm import MAX_ORDER, ContextTree, extract_grams
from tallydock.llm.texts import byte_sizes
from tallydock.operators.joins import join_lookup
from tallydock.workspace import materialize, scratch_space

UNDETERMINED = "und"

# N-grams are counted and scored once per chunk, so chunks are larger here than elsewhere.
_CHUNK_BYTES = 2 << 20


class LanguageModel(NamedTuple):
    """A context tree for each language, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]


def fit_language_model(
    docs: DataFrame, order: int = 3, max_grams: int = 1_000_000
) -> LanguageModel:
    """Fit a model from the byte n-gram counts of every ``text`` with a non-null ``lang``.

    Counting runs as a Spark aggregation. The model keeps the top ``max_grams`` n-grams by relative frequency
    within their language, which bounds the data collected to the driver and sent to tasks. Pruned n-grams
    back off to a shorter context. Null and empty texts are ignored, and rows are not deduplicated.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"contexts have 0 to {MAX_ORDER} bytes")
    labelled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        with_memory_release(partial(_count_grams, order)),
        "lang string, gram long, n long",
    )
    with scratch_space(docs.sparkSession):
        max_order_counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams"
        )
        grams_by_lang = (
            _select_top_grams(max_order_counts, order, max_grams)
            .toArrow()
            .to_pandas()
            .sort_values("gram")
            .groupby("lang")
        )
    trees = {
        lang: ContextTree(group["gram"].to_numpy(), group["n"].to_numpy(), order)
        for lang, group in grams_by_lang
    }
    return LanguageModel(order, trees)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (language with the shortest code), ``bits`` (its code length) and ``score`` (its probability).

    Uses a uniform prior and breaks ties by language name. A text that is null or has no letters gets ``und``
    with score 0 and null bits, as does every text if the model has no languages. Only ``text`` is read, in
    full and row by row, so ids may be null or duplicated. Empty input gives empty output. Other columns are
    preserved unless an output column has the same name.
    """
    schema = "lang_pred string, score double, bits double"
    return with_struct_fields(
        docs,
        apply_text_udf(
            partial(_predict_batch, model),
            schema,
            F.col("text"),
            chunk_bytes=_CHUNK_BYTES,
        ),
    )


def _count_grams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield highest-order n-gram counts, pre-aggregated by language within each batch."""
    for batch in batches:
        lang_ids = batch["lang"].dictionary_encode().indices.to_numpy()
        sorted_indices = np.argsort(lang_ids)
        for group_indices in np.split(
            sorted_indices, find_run_offsets(lang_ids[sorted_indices])[1:-1]
        ):
            texts = batch["text"].take(group_indices)
            chunks = slice_by_size(byte_sizes(texts), _CHUNK_BYTES)
            chunk_counts = [
                pc.value_counts(extract_grams(texts[chunk], order)[0])
                for chunk in chunks
            ]
            chunk_counts = pa.Table.from_struct_array(pa.chunked_array(chunk_counts))
            counts = chunk_counts.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            language = pa.repeat(batch["lang"][group_indices[0]], len(counts))
            yield from pa.table(
                {"lang": language, "gram": counts["values"], "n": counts["counts_sum"]}
            ).to_batches()


def _select_top_grams(
    max_order_counts: DataFrame, order: int, max_grams: int
) -> DataFrame:
    """Count the n-grams and all their suffixes, and keep the top ``max_grams`` by per-language relative frequency."""
    suffix_exprs = ", ".join(
        f"gram % {256**length} + {256**length}" for length in range(1, order + 2)
    )
    counts = max_order_counts.selectExpr(
        "lang", f"explode(array({suffix_exprs})) AS gram", "n"
    )
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    with_totals = join_lookup(
        counts,
        max_order_counts.groupBy("lang").agg(F.sum("n").alias("total")),
        ["lang"],
        "inner",
    )
    # A suffix is at least as frequent as its n-gram and sorts before it, so it is never pruned first.
    return (
        with_totals.orderBy((F.col("n") / F.col("total")).desc(), "gram", "lang")
        .limit(max_grams)
        .drop("total")
    )


def _predict_batch(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    grams, offsets = extract_grams(texts, model.order)
    gram_indices, unique_grams = pd.factorize(grams, sort=True, size_hint=1 << 16)
    code_lengths = [
        sum_segments(tree.code_lengths(unique_grams).take(gram_indices), offsets)
        for tree in model.trees.values()
    ]
    code_lengths = np.array(code_lengths or [np.zeros(len(texts))])
    min_lengths = code_lengths.min(axis=0)
    best_langs = pa.array([*model.trees, UNDETERMINED]).take(
        code_lengths.argmin(axis=0)
    )
    has_prediction = pc.and_(
        pc.match_substring_regex(texts, r"\pL").fill_null(False), bool(model.trees)
    )
    return to_struct_array(
        lang_pred=pc.if_else(has_prediction, best_langs, UNDETERMINED),
        score=pc.if_else(
            has_prediction, 1 / np.exp2(min_lengths - code_lengths).sum(axis=0), 0.0
        ),
        bits=pc.if_else(has_prediction, min_lengths, None),
    )
