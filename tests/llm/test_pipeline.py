"""End-to-end pipeline tests on the sample data, with synthetic cases injected for each stage."""

import random
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    apply_random_edits,
    generate_text,
)

PASSAGE = generate_text("passage", 60)
CLEAN, TOXIC, COPY, NEAR_COPY, SOURCE, QUOTER, LEAK, BLANK, LONG, TWICE = range(
    10**6, 10**6 + 10
)


def write_data_folder(folder, sample_dir, documents):
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", folder / f"{name}.parquet")
    pq.write_table(documents, folder / "documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, sample_dir, tmp_path_factory):
    """Run the pipeline and return its input and each stage's output, keyed by name."""
    benchmark_text = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py()
    synthetic_docs = [
        (CLEAN, generate_text("clean", 300)),
        (
            TOXIC,
            f"{generate_text('rude', 40)} idiot, stupid clown. {generate_text('ruder', 40)} worthless trash",
        ),
        (COPY, generate_text("clean", 300)),
        (
            NEAR_COPY,
            apply_random_edits(generate_text("clean", 300), 4, random.Random(0)),
        ),
        (SOURCE, f"{generate_text('source', 100)} {PASSAGE}"),
        (QUOTER, f"{PASSAGE}\n{generate_text('quoter', 100)}"),
        (LEAK, f"{generate_text('leak', 100)} {benchmark_text.replace(' ', ', ')}"),
        *[(BLANK, None)] * 2,
        (None, ""),
        (LONG, f"{generate_text('long', 170_000)} {PASSAGE}"),
        *[(TWICE, generate_text("twice", 50))] * 2,
    ]
    sample = pq.read_table(f"{sample_dir}/documents.parquet")
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in synthetic_docs]
    documents = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
    for name in CONFLICTING_COLUMN_NAMES:
        documents = documents.append_column(name, pa.repeat(name, len(documents)))

    folder = tmp_path_factory.mktemp("pipeline")
    corpus_pipeline.run(
        spark, write_data_folder(folder, sample_dir, documents), str(folder / "out")
    )
    stage_outputs = {
        name: pq.read_table(folder / "out" / name) for name, _ in corpus_pipeline.STAGES
    }
    return {"input": documents, **stage_outputs}


def test_each_stage_removes_only_its_target_documents(stages):
    ids_by_stage = [table["doc_id"].to_pylist() for table in stages.values()]
    synthetic_ids = [
        {n for n in ids if n is None or n >= CLEAN} for ids in ids_by_stage
    ]
    removed = [
        before - after for before, after in zip(synthetic_ids, synthetic_ids[1:])
    ]
    assert removed == [{TOXIC}, {COPY, NEAR_COPY}, set(), {LEAK}, set()]


def test_preserves_schema_and_strips_only_duplicate_passages(stages):
    *doc_tables, _ = stages.values()
    assert all(table.schema.types == doc_tables[0].schema.types for table in doc_tables)
    assert all(table.column_names == doc_tables[0].column_names for table in doc_tables)
    final_docs = {row["doc_id"]: row for row in doc_tables[-1].to_pylist()}
    assert (
        final_docs[SOURCE]["text"].endswith(PASSAGE)
        and final_docs[BLANK]["text"] is None
    )
    assert final_docs[QUOTER]["text"] == generate_text("quoter", 100)
    assert final_docs[QUOTER]["n_chars"] == len(generate_text("quoter", 100))
    assert final_docs[LONG]["text"].split() == generate_text("long", 170_000).split()
    assert doc_tables[-1]["text"].to_pylist().count(generate_text("twice", 50)) == 2
    assert all(
        row[name] == name
        for row in final_docs.values()
        for name in CONFLICTING_COLUMN_NAMES
    )


def test_every_remaining_row_is_packed(stages):
    packed_ids = [
        row["doc_id"] for row in stages["packing"].to_pylist() if row["start"] == 0
    ]
    assert Counter(packed_ids) == Counter(
        stages["decontamination"]["doc_id"].to_pylist()
    )


def test_empty_corpus_returns_no_rows(spark, sample_dir, tmp_path):
    empty_table = pq.read_schema(f"{sample_dir}/documents.parquet").empty_table()
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(tmp_path, sample_dir, empty_table)
        ).count()
        == 0
    )
