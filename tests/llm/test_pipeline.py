from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallymark.operators.staging import stage
from tests.llm.support import to_arrow_table, generate_text
from tests.support.comparison import rows

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def write_tables(data_dir, texts: dict[int, str | None], toxic_ids: set[int]) -> str:
    documents = to_arrow_table(texts.items())
    documents = documents.append_column(
        "n_chars", pa.array([len(text or "") for text in texts.values()], pa.int64())
    )
    for name in ("score", "row", "kept", "n_removed"):
        documents = documents.append_column(
            name, pa.array(["own"] * len(texts), pa.string())
        )
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic_ids)}
        for doc_id in texts
        if doc_id < 1000
    ]
    pq.write_table(documents, data_dir / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = Random(0)
    toxic_ids = {*range(0, 200, 5), 1000}
    # Nonsense words stand in for toxic language.
    texts = {
        doc_id: generate_text(rng, 200) + " blorg snarf" * (doc_id in toxic_ids)
        for doc_id in (*range(200), 1000)
    }
    unique_text = generate_text(rng, 200)
    passage = texts[3][:500]
    texts |= {
        1001: texts[1].replace(" ", "\n"),
        1002: f"{texts[2]} added",
        1003: f"{unique_text}#{passage}",
    }
    texts |= {1004: passage, 1005: None}
    data_dir = write_tables(tmp_path, texts, toxic_ids)

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, remaining_ids = docs_df.dtypes, set(texts)
    for (name, transform), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, {1001}, {1002}, {1004}]
    ):
        docs_df, remaining_ids = (
            stage(transform(spark, docs_df, data_dir), name),
            remaining_ids - removed_ids,
        )
        assert docs_df.dtypes == input_dtypes and rows(docs_df, "doc_id") == {
            (doc_id,): 1 for doc_id in remaining_ids
        }, name

    texts[1003] = f"{unique_text}#"
    assert rows(docs_df) == {
        (doc_id, texts[doc_id], len(texts[doc_id] or ""), *["own"] * 4): 1
        for doc_id in remaining_ids
    }
    assert rows(
        corpus_pipeline.run(spark, data_dir).where("piece = 0"), "doc_id"
    ) == rows(docs_df, "doc_id")


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, {}, set())).isEmpty()
