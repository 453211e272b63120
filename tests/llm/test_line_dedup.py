import hashlib
import random
from collections import defaultdict

from latecast.llm.line_dedup import drop_common_lines
from latecast.llm.line_runs import MERGE_SETTINGS, LineRuns, Run
from latecast.llm.queries import line_dedup
from latecast.llm.runtime import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_doc_ids,
    generate_text,
)


def brute_force_dedup(texts: dict[int, str | None]) -> list[tuple]:
    def normalize_line(line):
        return line.encode().strip(b" \t\n\x0b\x0c\r").lower().decode()

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    max_doc_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    retained_lines = {
        doc_id: [
            line
            for line in lines
            if max_doc_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        for doc_id, lines in lines_by_doc.items()
    }
    return sorted(
        (
            doc_id,
            "\n".join(retained_lines[doc_id]),
            len(lines),
            len(lines) - len(retained_lines[doc_id]),
        )
        for doc_id, lines in lines_by_doc.items()
    )


def test_keeps_common_lines_only_in_document_with_highest_id(spark):
    rng = random.Random(6)
    line_pool = [generate_text(rng, 6) for _ in range(70)]
    line_pool += [
        "",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "🙂" * 19,
        "x" * 19,
        "\x01" + "x" * 19,
    ]
    formatters = [str, str, str.title, " \t{}\r\x0b\x0c".format, " {}".format]
    texts = [
        "\n".join(
            rng.choice(formatters)(rng.choice(line_pool))
            for _ in range(rng.randint(1, 9))
        )
        for _ in range(90)
    ]
    texts += ["\n".join(line_pool[-7:])] * 3 + [
        "\n".join([line_pool[0], "short"] * 30_000),
        "\n".join([generate_text(rng, 9)] * 3),
    ]
    texts = assign_doc_ids(texts + EDGE_CASE_TEXTS)
    for num_batches in (1, 5):
        assert sorted(
            drop_common_lines(
                make_documents_df(spark, texts), batches=num_batches
            ).collect()
        ) == brute_force_dedup(texts)


def test_sample_data_matches_brute_force(spark, corpus_dir, corpus):
    expected = [
        (doc_id, *counts, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, *counts in brute_force_dedup(corpus)
    ]
    assert sorted(line_dedup(spark, corpus_dir).collect()) == expected


def test_add_batch_compacts_runs_and_is_idempotent(spark, folder):
    def add_batch(batch_id, *occurrences):
        LineRuns(folder, 3, buckets=2, fanout=2).add_batch(
            batch_id,
            spark.createDataFrame(
                occurrences, "line_hash binary, doc_id long"
            ).coalesce(1),
        )

    index = LineRuns(folder, 3, buckets=2, fanout=2)
    add_batch(0, (b"a", 7), (b"a", 8), (b"a", 9), (b"b", 9), (b"c", 9))
    add_batch(1, (b"a", 5), (b"b", 5))
    add_batch(1, (b"b", 5))
    assert index.runs() == [Run(0, 1, 1)]
    assert spark.read.parquet((folder / Run(1, 1, 0).name).path).collect() == [
        (b"b", 1, 5)
    ]
    assert index.common_lines().collect() == [(b"a", 9)]

    add_batch(2, (b"a", 20), (b"c", 20))
    add_batch(3, (b"b", 1))
    assert index.runs() == [Run(0, 3, 2)]
    assert sorted(index.common_lines().collect()) == [(b"a", 20), (b"b", 9)]
    with session_settings(spark, MERGE_SETTINGS):
        joined_df = index.common_lines().join(
            index.common_lines().hint("merge"), "line_hash", "left_anti"
        )
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(make_documents_df(spark, {})).collect() == []
