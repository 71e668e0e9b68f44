"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the corpus directory. All but the last
preserve the input columns. Empty input produces empty output. From the second stage on, rows with a null ID
are dropped and IDs are deduplicated; see each operator's docstring for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.decontamination import drop_contaminated
from tallydock.llm.frames import interim_space
from tallydock.llm.near_duplicates import drop_near_duplicates
from tallydock.llm.packing import pack_pieces
from tallydock.llm.quality import drop_low_quality
from tallydock.llm.queries import (
    train_corpus_quality_model,
    read_table,
    build_training_pieces,
)
from tallydock.llm.repeated_passages import drop_repeated_passages


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Null and empty texts are dropped."""
    return drop_low_quality(docs, train_corpus_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents and recompute ``n_chars``. Fully removed texts are dropped."""
    deduped_df = drop_repeated_passages(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token IDs and position in a packed sequence. Null or empty text yields only the EOS token."""
    packed_df = pack_pieces(build_training_pieces(docs))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with interim_space(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
