"""Predefined queries that run each corpus operator on a full table and summarize its output with digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.llm.decontamination import contamination_report, find_benchmark_items
from latecast.llm.embedding_dedup import cluster_similar_embeddings
from latecast.llm.language_id import identify_languages, learn_languages
from latecast.llm.line_dedup import drop_common_lines
from latecast.llm.minhash_dedup import cluster_near_duplicates
from latecast.llm.packing import pack_documents
from latecast.llm.substring_dedup import remove_repeated_passages
from latecast.llm.suffix_dedup import remove_repeated_bytes
from latecast.llm.token_files import read_token_files, write_token_files
from latecast.sources.folders import new_scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's placement and token id checksum."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained without the 25% of documents flagged ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predictions = identify_languages(docs, learn_languages(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, read them back, and return each document's offset and checksum."""
    output_dir = new_scratch_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), output_dir)
    return read_token_files(output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents; return line counts and a digest of each cleaned text."""
    cleaned = drop_common_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count and connected component at a cosine similarity of at least 0.95."""
    return cluster_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a word-bigram Jaccard similarity of at least 80%."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages found in earlier documents; return word counts and a digest of each cleaned text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents; return removal counts and a digest of each cleaned text."""
    cleaned = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark item, if any, each document contains, allowing edits to at most 20% of its words."""
    docs = read_table(spark, data_dir, "documents")
    return contamination_report(
        docs, find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    )
