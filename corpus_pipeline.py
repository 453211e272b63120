"""Corpus preparation pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. All stages except
the last preserve the input columns. Rows with a null ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.functions.text import quoted
from latecast.llm.decontamination import find_benchmark_items
from latecast.llm.language_id import (
    identify_languages,
    learn_languages,
    find_unrecognised,
)
from latecast.llm.line_dedup import drop_common_lines
from latecast.llm.minhash_dedup import cluster_near_duplicates
from latecast.llm.packing import pack_documents
from latecast.llm.queries import read_table
from latecast.llm.runtime import deduplicate_by_id, materialize_result
from latecast.operators.joins import LookupTable


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters and, if language labels exist, those that match no labelled language."""
    profiles = learn_languages(docs)
    predictions = materialize_result(identify_languages(docs, profiles), "languages")
    return _exclude_rejected(
        docs,
        (
            find_unrecognised(predictions)
            if profiles.languages
            else predictions.where("n_letters = 0")
        ),
    )


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents, and drop documents that become blank as a result."""
    passthrough_struct = F.struct(
        *(docs[index] for index, name in enumerate(docs.columns) if name != "text")
    ).alias("others")
    cleaned_df = drop_common_lines(
        docs.select("doc_id", "text", passthrough_struct), carry=["others"]
    )
    filtered_df = cleaned_df.where(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    )
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return filtered_df.select(
        *(
            updated_columns.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles, keeping the lowest ID per cluster."""
    return _exclude_rejected(docs, cluster_near_duplicates(docs).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return _exclude_rejected(
        docs, find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning chunks of token IDs with their sequence positions."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_common_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialize_result(stage(spark, df, sf_dir), name)
    return df


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Deduplicate by ID and drop rejected documents. Text is not shuffled if the rejected IDs fit in a broadcast."""
    remaining_df = LookupTable(rejected_df.select("doc_id"), "doc_id").remove_from(
        deduplicate_by_id(docs)
    )
    return remaining_df.select(*map(quoted, docs.columns))
