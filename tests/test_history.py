"""Tests for the cost of long-running exports: file listing, new-file detection and disk usage."""

import json
import os
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from ridgeline.jobs import sync
from ridgeline.jobs.incremental import IncrementalExport
from ridgeline.runtime import scratch
from ridgeline.runtime.session import RETAINED_COMMITS
from ridgeline.sources import folder
from ridgeline.sources import store as store_module
from ridgeline.sources.ledger import PROCESSED, Ledger
from ridgeline.sources.store import TableStore
from tests.compare import to_sorted_tuples
from tests.documents import NOON, document, make_files_table
from tests.plans import get_output_row_counts
from tests.test_storage import make_df


def set_arrival_time(input_dir: Path, name: str, minute_offset: int = 0) -> None:
    input_dir.mkdir(exist_ok=True)
    (input_dir / name).write_text(json.dumps(document()))
    os.utime(
        input_dir / name, (0, (NOON + timedelta(minutes=minute_offset)).timestamp())
    )


def test_mounted_listing_yields_pages_lazily(tmp_path, monkeypatch):
    for n in range(250):
        set_arrival_time(tmp_path, str(n))
    scanned, scandir = [], os.scandir
    monkeypatch.setattr(
        os, "scandir", lambda root: (scanned.append(e) or e for e in scandir(root))
    )
    pages = folder._list_mounted(str(tmp_path), 100, iter([]))
    assert [(len(page), len(scanned)) for page in pages] == [
        (100, 100),
        (100, 200),
        (50, 250),
    ]


@pytest.mark.parametrize("files", [0, 6, 7])
def test_remote_listing_is_paginated(spark, tmp_path, files):
    (tmp_path / "deeper").mkdir()
    for n in range(files):
        set_arrival_time(tmp_path, f"_{n} é.json", n)
    link_key = f"fs.viewfs.mounttable.pages{files}.link./in"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    remote_df = folder.list_folder(spark, f"viewfs://pages{files}/in", page=3)
    assert to_sorted_tuples(remote_df) == to_sorted_tuples(
        folder.list_folder(spark, str(tmp_path), page=3)
    )
    assert (remote_df.count(), len(remote_df.inputFiles())) == (files, files // 3 + 1)


def test_read_listed_optionally_skips_missing_files_but_fails_on_missing_directory(
    spark, tmp_path
):
    for name in ("gone", "kept"):
        set_arrival_time(tmp_path, name)
    (tmp_path / "empty").touch()
    listing_df = folder.list_folder(spark, str(tmp_path))
    (tmp_path / "gone").unlink()
    files_df = folder.read_listed(listing_df, str(tmp_path), may_vanish=True)
    assert to_sorted_tuples(files_df.select("file_name")) == [("empty",), ("kept",)]
    for input_dir, ignore_missing in (
        (tmp_path, False),
        (tmp_path / "not mounted", True),
    ):
        with pytest.raises(PythonException, match="FileNotFoundError"):
            folder.read_listed(listing_df, str(input_dir), ignore_missing).collect()


def test_sync_removes_rows_for_files_deleted_mid_run(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "in"
    for name in ("early", "late", "kept"):
        set_arrival_time(input_dir, name)
    export = sync.SyncedExport(spark, str(tmp_path / "out"))
    export.run_folder(str(input_dir))
    (input_dir / "late").write_text(json.dumps(document(), indent=1))
    pending_deletes = ["early", "late"]

    def delete_file_then_read(*args, **kwargs):
        (input_dir / pending_deletes.pop(0)).unlink()
        return folder.read_listed(*args, **kwargs)

    monkeypatch.setattr(sync, "read_listed", delete_file_then_read)
    export.run_folder(str(input_dir))
    assert not pending_deletes
    assert to_sorted_tuples(export.report().select("file_name", "plane_rows")) == [
        ("kept", 4)
    ]


def test_idle_poll_reads_no_history_and_leaves_no_new_files(
    spark, tmp_path, monkeypatch
):
    for n in range(3):
        set_arrival_time(tmp_path / "in", f"{n}.json", n)
    folders = str(tmp_path / "in"), str(tmp_path / "out")
    assert IncrementalExport(spark, folders[1]).run_folder(folders[0]) == 1

    tables_read, read = [], TableStore.read
    monkeypatch.setattr(
        TableStore, "read", lambda *args: tables_read.append(args[1]) or read(*args)
    )
    scratch_dir = Path(scratch.get_scratch_dir(spark).removeprefix("file:"))
    paths_before = {*tmp_path.rglob("*"), *scratch_dir.iterdir()}
    restarted = IncrementalExport(spark, folders[1])
    assert [restarted.run_folder(folders[0]) for _ in range(2)] == [0, 0]
    assert (
        tables_read == ["settled"]
        and {*tmp_path.rglob("*"), *scratch_dir.iterdir()} <= paths_before
    )

    # A renamed file counts as new even with an old mtime; changing only the mtime does not.
    (tmp_path / "in" / "0.json").rename(tmp_path / "in" / "late.json")
    set_arrival_time(tmp_path / "in", "1.json", 500)
    assert [restarted.run_folder(folders[0]) for _ in range(2)] == [1, 0]
    actual = to_sorted_tuples(restarted.report().select("file_name", "plane_rows"))
    assert actual == [(f"{name}.json", 4) for name in (0, 1, 2, "late")]


def test_new_file_detection_does_not_shuffle_full_history(spark, tmp_path):
    def make_listing(names):
        arrival_times = {str(n): NOON + timedelta(minutes=n // 5) for n in names}
        return spark.createDataFrame(
            make_files_table(dict.fromkeys(arrival_times, ""), arrival_times)
        ).drop("content")

    store = TableStore(spark, str(tmp_path))
    with store.batch() as batch:
        digests, initial_files_df = Ledger(store).compare(make_listing(range(5003)))
        batch.append(PROCESSED, initial_files_df)
        Ledger(store).write(digests, batch)

    assert Ledger(store).compare(make_listing(range(100, 5003)))[1] is None
    _, new_files_df = Ledger(store).compare(make_listing(range(5004)))
    assert [row.file_name for row in new_files_df.collect()] == ["5003"]
    assert (
        sum(get_output_row_counts(new_files_df, "Exchange", "shuffleRecordsWritten"))
        == 4 + 3
    )


@pytest.fixture
def forgetful(spark):
    session = spark.newSession()
    session.conf.set(RETAINED_COMMITS, "3")
    return session


def list_batch_ids(table_dir: Path) -> list[int]:
    return sorted(
        int(path.name.removeprefix("batch=")) for path in table_dir.glob("batch=*")
    )


def test_disk_usage_stays_bounded_over_repeated_compactions(forgetful, tmp_path):
    store = TableStore(forgetful, str(tmp_path))
    snapshot_df = None
    for n in range(6):
        with store.batch() as batch:
            batch.upsert(
                "t", make_df(forgetful, key=["same", f"own {n}"], n=[n, n]), "key"
            )
        store.compact()
        assert snapshot_df is None or snapshot_df.count() == n + 1
        assert len(list((tmp_path / "t").glob("*batch=*"))) <= 3 * 3
        snapshot_df = store.read("t")
    assert list_batch_ids(tmp_path / "t") == [8, 9, 10] and store.obsolete() == []
    reopened = TableStore(forgetful, str(tmp_path))
    assert to_sorted_tuples(reopened.read("t"))[-2:] == [("own 5", 5), ("same", 5)]


def test_cleanup_preserves_active_and_previous_run_batches(
    forgetful, tmp_path, monkeypatch
):
    for run in range(2):
        monkeypatch.setattr(store_module, "_CREATED", defaultdict(set))
        store = TableStore(forgetful, str(tmp_path))
        for n in range(4):
            with store.batch() as batch:
                batch.append("log", make_df(forgetful, n=[4 * run + n]))
                batch.replace("last", make_df(forgetful, n=[4 * run + n]))
    with pytest.raises(InterruptedError), store.batch() as uncommitted_batch:
        uncommitted_batch.replace("last", make_df(forgetful, n=[8]))
        raise InterruptedError

    assert list_batch_ids(tmp_path / "log") == list(range(8))
    assert list_batch_ids(tmp_path / "last") == [1, 2, 3, 5, 6, 7, 8]
    assert store.obsolete() == [f"{tmp_path}/last/batch={n}" for n in (1, 2, 3)]
