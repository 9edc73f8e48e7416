from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline


def write_corpus(corpus_dir: Path, sample_dir: str, rows: list[dict]) -> str:
    corpus_dir.mkdir()
    conflicting_field = pa.field("score", pa.string())
    schema = pq.read_schema(f"{sample_dir}/documents.parquet").append(conflicting_field)
    pq.write_table(pa.Table.from_pylist(rows, schema), corpus_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/benchmark.parquet"),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, sample_documents, tmp_path
):
    # Reversing the word order gives text in the same language that duplicates no other document.
    english_texts = [row["text"] for row in sample_documents if row["lang"] == "en"]
    reversed_words = [
        word for text in english_texts for word in text.split() if word.isalpha()
    ][::-1]
    first, second, third = (
        " ".join(reversed_words[start : start + 3000 : 10]) for start in (0, 1, 2)
    )
    benchmark_text = (
        pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py().upper()
    )
    injected_texts = {
        -9: first,
        -8: first,
        -7: f"{first} and more",
        -6: f"{second}\n{first[:400]}",
        -5: f"{third} {benchmark_text}",
        -4: None,
        -3: "",
        -2: "12345 67890",
    }
    rows = [
        {"doc_id": doc_id, "text": text, "score": "mine"}
        for doc_id, text in injected_texts.items()
    ]
    data_dir = write_corpus(
        tmp_path / "in", sample_dir, [*sample_documents[:300], *rows, rows[1]]
    )
    pieces = corpus_pipeline.run(spark, data_dir, str(tmp_path / "work"))

    stage_outputs = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        table = pq.read_table(tmp_path / "work" / name)
        assert table.column_names == [*sample_documents[0], "score"]
        stage_outputs.append({row["doc_id"]: row["text"] for row in table.to_pylist()})
    assert [sorted(injected_texts.keys() & output) for output in stage_outputs] == [
        [-9, -8, -7, -6, -5],
        [-9, -6, -5],
        [-9, -6, -5],
        [-9, -6],
    ]
    assert (stage_outputs[-1][-9], stage_outputs[-1][-6]) == (first, f"{second}\n")
    assert len(stage_outputs[0]) > 300 and len(stage_outputs[-1]) > 240
    assert {row.doc_id for row in pieces.collect()} == stage_outputs[-1].keys()

    files = sorted((tmp_path / "work").rglob("*"))
    assert (
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "work")).count()
        == pieces.count()
    )
    assert sorted((tmp_path / "work").rglob("*")) == files


def test_empty_corpus(spark, sample_dir, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path / "in", sample_dir, [])
    ).isEmpty()
