"""Queries that run each operator with its production parameters over a full table of a corpus directory.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``. Queries return reports in which
texts and token ids are replaced by checksums, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.chain_crf import ChainModel
from tallydock.llm.decontamination import flag_contamination
from tallydock.llm.language import fit_language_model, identify_language
from tallydock.llm.near_duplicates import group_near_duplicates
from tallydock.llm.packing import split_into_pieces, pack_pieces
from tallydock.llm.quality import THRESHOLD, fit_quality_model, score_quality
from tallydock.llm.repeated_bytes import remove_repeated_bytes
from tallydock.llm.repeated_passages import remove_repeated_passages
from tallydock.llm.sharding import assign_shards, compute_shard
from tallydock.llm.token_files import read_token_files, write_token_files
from tallydock.llm.tokens import resolve_tokenizer_path
from tallydock.llm.vector_search import (
    build_approximation_index,
    to_fixed_point,
    find_top_inner_products,
)
from tallydock.workspace import resolve_output_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> ChainModel:
    """Fit the quality model for a corpus, holding out a quarter of the labels."""
    labels = read_table(spark, data_dir, "labels").where(~_is_quality_holdout())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode documents with the word tokenizer (end id 0) into pieces of at most 2048 tokens, each with a checksum."""
    pieces = split_into_pieces(
        docs, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=0
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with the best-matching item and its coverage."""
    flagged = flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        "coverage",
        "item_id",
        F.size("matches").alias("n_items"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and report each piece's sequence and offset."""
    return pack_pieces(
        build_training_pieces(
            read_table(spark, data_dir, "documents"), tokenizer_dir
        ).drop("ids")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. ``held_out`` rows are excluded from training and can be used for evaluation."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"),
        train_corpus_quality_model(spark, data_dir),
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once and report removal statistics per document."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. One fifth of the documents is ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 8
) -> DataFrame:
    """Assign each document a shard and slot by id, and report the shard it would get with one additional shard."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(docs, shards).withColumn(
        "grown_shard", compute_shard(F.col("doc_id"), shards + 1)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, *, k: int = 20) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for every embedding whose id is divisible by 20.

    Components are first rounded down to fixed point in steps of 1/64, so that scores are exact integers.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point(F.col("embedding"), 64).alias("vector")
    )
    return find_top_inner_products(
        build_approximation_index(vectors), vectors.where("vec_id % 20 = 0"), k
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that appear in an earlier document and report removal statistics per document.

    The checksum covers the remaining words joined by single spaces.
    """
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "
        )
    )
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary files of byte-level token ids (end id 2) and summarize the file contents."""
    output_path = f"{resolve_output_folder(spark, out_dir)}/token_files"
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        output_path,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=2,
    )
    return read_token_files(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def _is_quality_holdout() -> Column:
    return _assign_fold(4) == 2


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
