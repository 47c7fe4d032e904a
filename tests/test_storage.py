"""Folder sources, sinks, the table store and scratch space. All file content is synthetic."""

import itertools
import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ridgeline.runtime import scratch
from ridgeline.sources import store as store_module
from ridgeline.sources.folder import read_folder
from ridgeline.sources.parsing import validate
from ridgeline.sources.sinks import write_csv
from ridgeline.sources.store import TableStore
from tests.awkward import EDGE_CASE_TEXTS
from tests.compare import read_csv_rows, to_sorted_tuples
from tests.documents import document

CSV_EDGE_CASE_CHARS = ',"\\\r\n\t #a\0\ufeff🌱'


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_read_folder_returns_whole_files_regardless_of_name(spark, tmp_path):
    indented_json = json.dumps(document(id="瓦"), indent=2, ensure_ascii=False).replace(
        "\n", "\r\n"
    )
    contents = {
        "a.json": indented_json,
        "b (1).TXT": "{}",
        "c+%20é": "x",
        "d.gz": "{}",
        "e +%.json": "",
    }
    contents |= dict.fromkeys(
        ["_b.json", ".c.json", ".a.json.crc", "f._COPYING_"], "{}"
    )
    contents |= dict.fromkeys(["site 10:00.json", "[g]*{,}#=?.json"], "1")
    tmp_path /= "in 100% #1"
    tmp_path.mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    (tmp_path / "deeper").mkdir()
    (tmp_path / "deeper" / "f.json").write_text("{}")
    assert to_sorted_tuples(
        read_folder(spark, str(tmp_path)).drop("landed_at")
    ) == sorted(contents.items())


def test_non_utf8_file_is_malformed(spark, tmp_path):
    (tmp_path / "a.json").write_bytes(
        json.dumps(document(id="é"), ensure_ascii=False).encode("latin-1")
    )
    assert to_sorted_tuples(
        validate(read_folder(spark, str(tmp_path))).select("reason")
    ) == [("malformed_json",)]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(CSV_EDGE_CASE_CHARS, min_size=1), min_size=40))
@example(
    EDGE_CASE_TEXTS
    + ["".join(chars) for chars in itertools.product(CSV_EDGE_CASE_CHARS, repeat=3)]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    df = make_df(spark, first=texts, n=range(len(texts)), last=texts)
    assert to_sorted_tuples(
        write_csv(df, str(tmp_path_factory.mktemp("csv")), "table")
    ) == to_sorted_tuples(df)


def test_write_csv_produces_standard_csv_and_overwrites_only_target_table(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    write_csv(make_df(spark, old=[1]), str(tmp_path), "table")
    df = make_df(spark, text=[' a,"b"\n'], empty=[""], items=[[1, 2]])
    write_csv(df, str(tmp_path), "table")
    assert read_csv_rows(tmp_path / "table") == [
        {"text": ' a,"b"\n', "empty": "", "items": "[1,2]"}
    ]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_write_csv_does_not_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "obstructions").mkdir()
    (tmp_path / "obstructions" / "site.json").write_text("{}")
    with pytest.raises(FileExistsError, match="site.json"):
        write_csv(make_df(spark, n=[1]), str(tmp_path), "obstructions")
    assert (tmp_path / "obstructions" / "site.json").exists()


def test_write_csv_overwrites_only_own_tables_without_unrelated_files(spark, tmp_path):
    make_df(spark, n=[1]).write.csv(str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError, match="theirs"):
        write_csv(make_df(spark, n=[2]), str(tmp_path), "theirs")

    write_csv(make_df(spark, n=[1]), str(tmp_path), "ours")
    for name in [*(f"part-{n}.csv" for n in range(500)), "site.json"]:
        (tmp_path / "ours" / name).touch()
    with pytest.raises(FileExistsError, match="site.json"):
        write_csv(make_df(spark, n=[2]), str(tmp_path), "ours")


def test_batch_commit_is_atomic_across_tables(spark, tmp_path):
    def write_batch(value, fail=False):
        with TableStore(spark, str(tmp_path)).batch() as batch:
            batch.append("log", make_df(spark, n=[value]))
            batch.replace("last", make_df(spark, n=[value]))
            if fail:
                raise InterruptedError

    reader = TableStore(spark, str(tmp_path))
    write_batch(1)
    with pytest.raises(InterruptedError):
        write_batch(2, fail=True)
    assert (
        to_sorted_tuples(reader.read("log")),
        to_sorted_tuples(reader.read("last")),
    ) == ([(1,)], [(1,)])
    write_batch(3)
    assert (
        to_sorted_tuples(reader.read("log")),
        to_sorted_tuples(reader.read("last")),
    ) == ([(1,), (3,)], [(3,)])
    assert spark.read.parquet(str(tmp_path / "log")).count() == 2


def test_upsert_replaces_all_rows_with_matching_keys(either, tmp_path):
    store = TableStore(either, str(tmp_path))
    with store.batch() as batch:
        batch.upsert(
            "t", make_df(either, key=["a", "a", "b", None], n=[1, 2, 3, 4]), "key"
        )
    with store.batch(epoch=7) as batch:
        batch.upsert(
            "t", make_df(either, key=["a", None], n=[5, 6], added=["x", "y"]), "key"
        )
    expected = [("a", 5, "x"), ("b", 3, None), (None, 6, "y")]
    assert to_sorted_tuples(store.read("t")) == expected
    assert (
        to_sorted_tuples(store.lookup("t", make_df(either, key=["a", "a", "c"])))
        == expected[:1]
    )

    store.compact()
    reopened = TableStore(either, str(tmp_path))
    assert to_sorted_tuples(reopened.read("t")) == expected
    assert all("batch=2" in path for path in reopened.read("t").inputFiles())
    assert reopened.has_epoch(7) and not reopened.has_epoch(8)


def test_compaction_merges_appended_batches_without_rewriting_old_ones(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))

    def append_and_compact(values):
        for value in values:
            with store.batch() as batch:
                batch.append("log", make_df(spark, n=[value]))
        store.compact()
        return {Path(file).parent.name for file in store.read("log").inputFiles()}

    assert append_and_compact(range(4)) == {"batch=4"}
    assert append_and_compact(range(4, 6)) == {"batch=4", "batch=7"}
    assert to_sorted_tuples(store.read("log")) == [(n,) for n in range(6)]


def test_lookup_skips_files_without_matching_keys(strained, tmp_path, monkeypatch):
    store = TableStore(strained, str(tmp_path))
    with store.batch() as batch:
        batch.replace("t", strained.range(800_000), "id")
    scanned_dfs = []
    monkeypatch.setattr(
        store_module, "lookup_join", lambda df, *_: scanned_dfs.append(df) or df
    )
    store.lookup("t", make_df(strained, id=[12345]))

    assert 12345 in [row.id for row in scanned_dfs[0].collect()]
    scan_node = (
        scanned_dfs[0]._jdf.queryExecution().executedPlan().collectLeaves().head()
    )
    assert scan_node.metrics().apply("numOutputRows").value() < 800_000 / 4


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        TableStore(spark, str(tmp_path)).read("absent")


def test_scratch_space_uses_configured_checkpoint_dir(spark, tmp_path):
    scratch.get_scratch_dir(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_DIR, str(tmp_path))
    with scratch.staging_folder(session) as staging_dir:
        assert Path(staging_dir).parent == tmp_path
        Path(staging_dir).mkdir()
    assert list(tmp_path.iterdir()) == []


def test_cluster_never_falls_back_to_local_scratch_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_scratch_dir(spark)
