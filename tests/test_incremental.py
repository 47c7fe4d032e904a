"""Tests for incremental export interruption, resume and replay. Malformed input is synthetic."""

from datetime import date, timedelta

import pytest

from ridgeline.jobs.export import ExportOptions
from ridgeline.jobs.incremental import IncrementalExport
from tests.compare import to_sorted_tuples
from tests.documents import (
    NOON,
    building,
    document,
    make_files_df,
    make_files_table,
    plane,
    make_example_document,
)


def report(export):
    return to_sorted_tuples(export.report().drop("landed_at"))


def test_restart_completes_interrupted_batch_and_skips_committed_batches(
    spark, tmp_path
):
    contents = {
        "nov": make_example_document(),
        "dec": document(building(plane(shade=0.5))),
        "bad": "{",
    }
    arrival_times = {"dec": NOON + timedelta(days=30), "bad": NOON + timedelta(days=31)}
    files_df = spark.createDataFrame(make_files_table(contents, arrival_times))

    def interrupt_december_batch(month):
        if month == date(2024, 12, 1):
            raise InterruptedError

    with pytest.raises(InterruptedError):
        IncrementalExport(spark, str(tmp_path)).run(files_df, interrupt_december_batch)
    restarted = IncrementalExport(spark, str(tmp_path))
    assert report(restarted) == [("nov", None, 17, 5, 4)]

    processed_months = []
    assert restarted.run(files_df, processed_months.append) == 1
    assert processed_months == [date(2024, 12, 1)]
    expected = [
        ("bad", "malformed_json", 0, 0, 0),
        ("dec", None, 4, 0, 4),
        ("nov", None, 17, 5, 4),
    ]
    assert report(restarted) == expected
    shades_df = restarted.table("mountingPlanes").select(
        "siteModel_buildings_mountingPlanes_shade"
    )
    assert to_sorted_tuples(shades_df.distinct()) == [("0.5",), (None,)]

    paths_before = set(tmp_path.rglob("*"))
    assert restarted.run(files_df) == 0
    assert set(tmp_path.rglob("*")) == paths_before

    files_with_late_arrival = make_files_table(
        {**contents, "straggler": document()}, arrival_times
    )
    assert restarted.run(spark.createDataFrame(files_with_late_arrival)) == 1
    assert report(restarted) == [*expected, ("straggler", None, 4, 0, 4)]


def test_replay_loads_newly_valid_files_and_is_idempotent(spark, tmp_path):
    files_df = make_files_df(
        spark,
        document(),
        document(version="v4"),
        document(building(), version="v4"),
        "",
    )
    IncrementalExport(spark, str(tmp_path)).add(files_df)
    export = IncrementalExport(
        spark, str(tmp_path), ExportOptions(versions=["v2", "v4"])
    )
    for _ in range(2):
        export.replay()
        assert report(export) == [
            ("0", None, 4, 0, 4),
            ("1", None, 4, 0, 4),
            ("2", "no_mounting_planes", 0, 0, 0),
            ("3", "malformed_json", 0, 0, 0),
        ]
        assert to_sorted_tuples(export.quarantine().select("file_name")) == [
            ("2",),
            ("3",),
        ]
