"""Deduplication of lines shared by many documents, such as menus and licence notices, using only Spark built-ins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.llm.line_runs import MERGE_SETTINGS, LineRuns
from latecast.llm.runtime import (
    prepare_documents,
    session_settings,
    materialize,
    materialize_result,
    workspace,
)

MIN_KEY_LENGTH = 20
MIN_DOCUMENTS = 3

_WHITESPACE = " \t\n\x0b\x0c\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def drop_common_lines(
    docs: DataFrame,
    min_length: int = MIN_KEY_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 4,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_documents`` documents, except from the one with the largest id.

    Lines are split on ``\\n``, and a null or empty text counts as one empty line. A line's key is the line with
    surrounding whitespace trimmed and A-Z lowercased; lines with keys shorter than ``min_length`` code points are
    always kept. A line repeated within one document counts once.

    The corpus is added to a new `LineRuns` index in ``batches`` descending id ranges; the batch count doesn't affect
    the result. For incremental loads, keep the index and use `hash_lines` and `remove_lines` directly.

    Returns one row per document: ``doc_id``, ``text`` (the remaining lines), ``n_lines`` (the original line count),
    ``n_dropped``, and the passthrough columns named in ``carry``.
    """
    spark = docs.sparkSession
    docs = prepare_documents(docs, *carry)
    with workspace(spark, "line-dedup") as folder, session_settings(
        spark, MERGE_SETTINGS
    ):
        lines = materialize(hash_lines(docs, min_length), folder / "lines")
        index = LineRuns(
            folder / "runs",
            min_documents,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        for batch_id, in_batch in enumerate(_descending_id_ranges(lines, batches)):
            index.add_batch(
                batch_id, lines.where(in_batch).select("line_hash", "doc_id").distinct()
            )
        common_lines = materialize(index.common_lines(), folder / "common")
        duplicate_lines = materialize_result(
            find_duplicate_lines(lines, common_lines), "dropped-lines"
        )
    return remove_lines(docs, duplicate_lines, carry)


def hash_lines(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return ``doc_id``, ``line_no`` and a 128-bit ``line_hash`` for each line whose key meets ``min_length``."""
    lines = docs.select("doc_id", F.posexplode(_split_lines()).alias("line_no", "line"))
    key = F.btrim("line", F.lit(_WHITESPACE))
    is_ascii = F.length(key) == F.octet_length(key)
    lowercased = F.when(is_ascii, F.lower(key)).otherwise(
        F.translate(key, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    line_hash = F.unhex(F.substring(F.sha2(lowercased, 256), 1, 32))
    return lines.where(F.length(key) >= min_length).select(
        "doc_id", "line_no", line_hash.alias("line_hash")
    )


def find_duplicate_lines(lines: DataFrame, common_lines: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``dropped`` line numbers for each document with common lines kept in another document.

    Pass a materialized copy of `LineRuns.common_lines`: Spark splits a skewed join key across tasks only if neither
    side of the join is bucketed.
    """
    duplicates = lines.join(common_lines.hint("merge"), "line_hash").where(
        "doc_id != keeper"
    )
    return duplicates.groupBy("doc_id").agg(F.collect_list("line_no").alias("dropped"))


def remove_lines(
    docs: DataFrame, duplicate_lines: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove the lines identified by `find_duplicate_lines` from the documents."""
    joined = docs.join(
        duplicate_lines.hint("shuffle_hash"), "doc_id", "left"
    ).withColumn("lines", _split_lines())
    remaining_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduplicated_text = F.array_join(
        F.transform(remaining_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return joined.select(
        "doc_id",
        F.coalesce(deduplicated_text, "text", F.lit("")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        *carry,
    )


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _descending_id_ranges(df: DataFrame, n_ranges: int) -> list[Column]:
    """Return predicates that split the rows into ``doc_id`` ranges of roughly equal size, largest ids first."""
    cutoffs = (
        df.approxQuantile("doc_id", [i / n_ranges for i in range(1, n_ranges)], 0.01)
        if n_ranges > 1
        else []
    )
    range_idx = sum(
        ((F.col("doc_id") < cutoff).cast("int") for cutoff in cutoffs), F.lit(0)
    )
    return [range_idx == i for i in range(len(cutoffs) + 1)]
