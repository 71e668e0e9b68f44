"""Score document quality from the line-level predictions of a conditional random field (see ``chain_crf``)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.llm.arrays import to_list_array, to_struct_array, from_list_array
from tallydock.llm.chain_crf import ChainModel, Chains
from tallydock.llm.frames import (
    select_id_and_text,
    deduplicate_by_id,
    apply_text_udf,
    with_struct_fields,
)
from tallydock.llm.line_features import FEATURES, extract_line_features

# Minimum score for a document to be classified as good.
THRESHOLD = 0.7


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 200_000,
) -> ChainModel:
    """Fit a line quality model from document-level ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Training samples whole documents by id hash: at most ``max_documents``, and of those as many as fit
    within ``max_lines``. Only their line features, not the texts, are collected to the driver.

    Null labels, unmatched labels and documents without words are ignored. Multiple labels for a document
    are averaged. With no training data, the model classifies every line as good.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .dropna()
        .join(docs, "doc_id", "left_semi")
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    # The broadcasts and the single-partition window each handle at most ``max_documents`` narrow rows.
    line_counts = docs.join(
        F.broadcast(doc_labels.orderBy(sort_keys).limit(max_documents)), "doc_id"
    )
    line_counts = line_counts.select(
        "doc_id", "label", (F.regexp_count("text", F.lit("\n")) + 1).alias("lines")
    )
    running_total = F.sum("lines").over(Window.orderBy(sort_keys))
    sampled_labels = (
        line_counts.where(F.col("lines") <= max_lines)
        .withColumn("lines", running_total)
        .where(F.col("lines") <= max_lines)
    )

    features_col = apply_text_udf(
        _extract_batch_features,
        "features array<double>, lengths array<long>",
        F.col("text"),
    )
    sample = docs.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "described", features_col
    )
    sample = sample.select("doc_id", "label", "described.*").toArrow().sort_by("doc_id")
    (features, _), (lengths, counts) = from_list_array(
        sample["features"]
    ), from_list_array(sample["lengths"])
    chains = Chains(features.reshape(-1, len(FEATURES)), lengths, counts[counts > 0])
    return ChainModel.fitted(chains, sample["label"].to_numpy()[counts > 0])


def score_quality(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Add ``line_scores`` (probability that each non-blank line is good) and ``score`` (their length-weighted mean).

    Only ``text`` is read, in full and row by row, so identical texts get identical scores and ids may be null
    or duplicated. A null text or one without words has no lines and scores 0. Empty input gives empty output.
    Other columns are preserved unless an output column has the same name.
    """
    return with_struct_fields(docs, _scores(model))


def drop_low_quality(
    docs: DataFrame, model: ChainModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` scores at or above ``threshold``, without adding columns."""
    return docs.where(_scores(model)["score"] >= threshold)


def _scores(model: ChainModel) -> Column:
    return apply_text_udf(
        partial(_score_batch, model),
        "score double, line_scores array<double>",
        F.col("text"),
    )


def _extract_batch_features(texts: pa.Array) -> pa.StructArray:
    features, lengths, counts = extract_line_features(texts)
    return to_struct_array(
        features=to_list_array(features.ravel(), counts * len(FEATURES)),
        lengths=to_list_array(lengths, counts),
    )


def _score_batch(model: ChainModel, texts: pa.Array) -> pa.StructArray:
    chains = Chains(*extract_line_features(texts))
    line_scores = model.marginals(chains)
    score = np.minimum(chains.totals(chains.shares() * line_scores), 1)
    return to_struct_array(
        score=score, line_scores=to_list_array(line_scores, chains.counts)
    )
