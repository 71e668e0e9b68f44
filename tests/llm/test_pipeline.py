"""Test the pipeline end to end on a corpus with injected cases for each stage."""

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tallydock.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_COLUMN_NAMES,
    collect_by_doc_id,
    replace_random_words,
    generate_low_quality_text,
    generate_words,
    generate_sentences,
    table,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_rng = random.Random(16)
CLEAN_DOCS = {doc_id: generate_sentences(_rng, 8) for doc_id in range(100)}
LOW_QUALITY_DOCS = {
    doc_id: generate_low_quality_text(_rng, 5) for doc_id in range(100, 160)
}
ITEM = generate_words(_rng, 30)
OWN_PART = generate_sentences(_rng, 8)
INJECTED_DOCS = {
    200: CLEAN_DOCS[0],
    201: replace_random_words(_rng, CLEAN_DOCS[1], 1),
    202: f"{OWN_PART}\n{CLEAN_DOCS[2]}",
    203: f"{CLEAN_DOCS[3]}\n{CLEAN_DOCS[4]}",
    204: f"{generate_sentences(_rng, 8)} {ITEM}.",
    205: None,
    206: "",
}


def create_documents_df(spark, id_text_pairs):
    return table(
        spark,
        [(doc_id, text, "en", None, len(text or "")) for doc_id, text in id_text_pairs],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    create_documents_df(
        spark, (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, [(0, ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    remaining_ids = set(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS)
    for (name, stage), dropped_ids in zip(
        STAGES, [{*LOW_QUALITY_DOCS, 205, 206}, {200, 201}, {203}, {204}]
    ):
        result_df = materialize(stage(spark, docs_df, folder), name)
        remaining_ids = remaining_ids - dropped_ids
        assert (
            result_df.dtypes == docs_df.dtypes
            and set(collect_by_doc_id(result_df, "text")) == remaining_ids
        )
        docs_df = result_df
    assert collect_by_doc_id(docs_df, "text", "n_chars") == {
        doc_id: (text, len(text))
        for doc_id, text in (CLEAN_DOCS | {202: OWN_PART}).items()
    }


def test_full_pipeline_packs_remaining_documents(spark, folder):
    assert set(collect_by_doc_id(run(spark, folder), "sequence_id")) == {
        *CLEAN_DOCS,
        202,
    }


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[name for name, _ in STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    long_text = generate_sentences(random.Random(17), 5000)
    docs_df = create_documents_df(
        spark,
        [
            (1, CLEAN_DOCS[0]),
            (1, CLEAN_DOCS[0]),
            (None, CLEAN_DOCS[1]),
            (2, None),
            (3, ""),
            (4, long_text),
        ],
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(
            [*EDGE_CASE_COLUMN_NAMES, "score", "kept", "n_removed", "ids"],
            F.lit("mine"),
        )
    )
    result_df = stage(spark, docs_df, folder)
    rows = result_df.collect()
    assert {row.doc_id for row in rows} == (
        {1, None, 4} if name == "quality_classifier" else {1, 2, 3, 4}
    )
    if name != "best_fit_packing":
        assert result_df.dtypes == docs_df.dtypes and {
            value for row in rows for value in row[5:]
        } == {"mine"}
    assert stage(spark, docs_df.limit(0), folder).collect() == []
