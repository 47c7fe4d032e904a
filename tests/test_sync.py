"""Tests for syncing an export with a folder of synthetic files that get overwritten or deleted."""

import json
import os

import pytest

from ridgeline.jobs.export import QUARANTINE_TABLE, ExportOptions
from ridgeline.jobs.incremental import IncrementalExport
from ridgeline.jobs.sync import SyncedExport, sync_folder
from ridgeline.plans import wide
from ridgeline.sources.store import Batch
from tests.compare import to_sorted_tuples
from tests.documents import (
    building,
    document,
    make_files_df,
    plane,
    make_example_document,
)
from tests.test_export import snapshot_folder, write_folder

FILES_BEFORE = {
    "same": make_example_document(),
    "gone": make_example_document(),
    "gone bad": "{",
    "loses obstructions": make_example_document(),
    "breaks": document(),
    "mended": document(version="v4"),
}
FILES_AFTER = {
    "same": make_example_document(),
    "new": document(building(plane(shade=0.5))),
    "loses obstructions": document(),
    "breaks": json.dumps(document())[:-1],
    "mended": document(version="v3"),
}


def test_sync_matches_fresh_export_and_writes_only_changes(either, tmp_path):
    output_dir = str(tmp_path / "out")
    for name, contents in (("before", FILES_BEFORE), ("after", FILES_AFTER)):
        input_dir = write_folder(tmp_path / name, contents)
        for file in (tmp_path / name).iterdir():
            os.utime(file, (0, 0))
        changes = sync_folder(either, input_dir, output_dir)
    assert to_sorted_tuples(changes) == [
        ("breaks", "changed", True, None, 0, 0, 0),
        ("gone", "removed", False, None, 0, 0, 0),
        ("gone bad", "removed", False, None, 0, 0, 0),
        ("loses obstructions", "changed", False, "v2", 4, 0, 4),
        ("mended", "changed", False, "v3", 4, 0, 4),
        ("new", "added", False, "v2", 4, 0, 4),
        ("same", "unchanged", False, "v2", 17, 5, 4),
    ]
    second_batch = either.read.parquet(f"{output_dir}/mountingPlanes/batch=1")
    assert second_batch.filter("file_name = 'same'").isEmpty()

    synced = SyncedExport(either, output_dir)
    snapshot = snapshot_folder(tmp_path / "out")
    assert to_sorted_tuples(synced.run_folder(input_dir)) == [
        (name, "unchanged") for name in sorted(FILES_AFTER)
    ]
    assert snapshot_folder(tmp_path / "out") == snapshot

    fresh = IncrementalExport(either, str(tmp_path / "fresh"))
    fresh.run_folder(input_dir)
    synced.store.compact()
    for name in wide.TABLES:
        assert to_sorted_tuples(synced.table(name)) == to_sorted_tuples(
            fresh.table(name)
        )
    assert to_sorted_tuples(synced.quarantine()) == to_sorted_tuples(fresh.quarantine())


def test_interrupted_sync_deletes_nothing_and_removed_file_can_be_added_again(
    spark, tmp_path, monkeypatch
):
    def count_plane_rows():
        return SyncedExport(spark, str(tmp_path)).store.read("mountingPlanes").count()

    def fail_on_quarantine(batch, name, *args):
        if name == QUARANTINE_TABLE:
            raise InterruptedError
        return original_upsert(batch, name, *args)

    export = SyncedExport(spark, str(tmp_path))
    original_upsert = Batch.upsert
    export.run(make_files_df(spark, document()))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Batch, "upsert", fail_on_quarantine)
        export.run(make_files_df(spark))
    assert count_plane_rows() == 4
    assert (to_sorted_tuples(export.run(make_files_df(spark))), count_plane_rows()) == (
        [("0", "removed")],
        0,
    )
    assert (
        to_sorted_tuples(export.run(make_files_df(spark, document()))),
        count_plane_rows(),
    ) == ([("0", "added")], 4)

    with pytest.raises(ValueError, match="another kind of job"):
        IncrementalExport(spark, str(tmp_path)).add(make_files_df(spark, document()))


def test_replay_releases_unchanged_file_from_quarantine(spark, tmp_path):
    files = make_files_df(spark, document(version="v4"), "{")
    SyncedExport(spark, str(tmp_path)).run(files)
    export = SyncedExport(spark, str(tmp_path), ExportOptions(versions=["v4"]))
    export.replay()
    actual = to_sorted_tuples(
        export.report().select("file_name", "reason", "plane_rows")
    )
    assert actual == [("0", None, 4), ("1", "malformed_json", 0)]
    assert to_sorted_tuples(export.run(files)) == [
        ("0", "unchanged"),
        ("1", "unchanged"),
    ]
