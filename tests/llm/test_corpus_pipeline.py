import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_text

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys([*CONFLICTING_COLUMNS, "n_dropped", "kept"], pa.string())
)


def write_tables(path, rows: list[dict], items: list[str]) -> str:
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), path / "documents.parquet"
    )
    benchmark = {
        "item_id": pa.array(range(len(items)), pa.int64()),
        "text": pa.array(items, pa.string()),
    }
    pq.write_table(pa.table(benchmark), path / "benchmark.parquet")
    return str(path)


def test_each_stage_removes_expected_documents(spark, tmp_path, ids_of):
    rng = random.Random(13)
    footer = generate_text(rng, 10)
    benchmark_item = generate_text(rng, 25)
    original = generate_text(rng, 300)
    texts = {doc_id: generate_text(rng, 200) for doc_id in range(10)}
    texts |= {10: None, 11: "12345 !!", 12: generate_text(rng, 200, "γα λο πη σου θε")}
    texts |= {
        20: footer,
        21: f"{generate_text(rng, 50)}\n{footer}",
        22: f"{generate_text(rng, 50)}\n{footer}",
    }
    texts |= {
        30: original,
        31: f"{original} ko",
        40: f"{generate_text(rng, 50)} {benchmark_item}",
    }
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "aa" if doc_id < 8 else None,
            "kept": "x",
        }
        for doc_id, text in texts.items()
    ]
    data_dir = write_tables(
        tmp_path, [*rows, rows[0], {"text": original}], [benchmark_item]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{10, 11, 12}, {20}, {31}, {40}]
    ):
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in removed_ids
        }
        assert output_df.dtypes == docs_df.dtypes
        assert sorted(output_df.select("doc_id", "kept").collect()) == [
            (doc_id, "x") for doc_id in texts
        ]
        docs_df = output_df

    texts[21] = texts[21].removesuffix(f"\n{footer}")
    assert docs_df.where("doc_id = 21").select("text", "n_chars").collect() == [
        (texts[21], len(texts[21]))
    ]
    chunks_df = corpus_pipeline.run(spark, data_dir).select("doc_id", "length")
    assert sorted(chunks_df.collect()) == [
        (doc_id, len(ids_of(text)) + 1) for doc_id, text in texts.items()
    ]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).collect() == []
