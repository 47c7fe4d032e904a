"""Tests that streaming jobs match batch results regardless of batching, order and failures."""

import json
import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ridgeline.crosscheck import get_query_sql
from ridgeline.jobs.incremental import IncrementalExport
from ridgeline.plans.entities import field, planes
from ridgeline.sources.tables import archive, feed, stream_input_files
from ridgeline.streaming import deliveries, files, monitors
from tests.compare import assert_tables_equal, run_sql, to_sorted_tuples
from tests.documents import document, make_feed_table

JOBS = {
    deliveries.CorrectedPlanes: deliveries.stream_corrected_planes,
    deliveries.CurrentModels: deliveries.stream_current_models,
    deliveries.AreaChanges: deliveries.stream_area_changes,
    monitors.MaterialStats: monitors.stream_material_stats,
    monitors.DailyIntake: monitors.stream_daily_intake,
    monitors.EditSessions: monitors.stream_edit_sessions,
    files.FileExport: files.stream_file_export,
}


def inject_failure_after(job, method_name):
    """Patch the job to raise InterruptedError right after the given method runs."""
    original = getattr(job, method_name)

    def call_then_fail(*args):
        original(*args)
        raise InterruptedError

    setattr(job, method_name, call_then_fail)
    return job


def interrupted_run(spark, data_dir, tmp_path, kind):
    """Run a job over three chunks in reverse order, failing just after and just before a commit."""
    name = "roof_files.parquet" if kind is files.FileExport else "roof_updates.parquet"
    source_table = pq.read_table(f"{data_dir}/{name}")
    input_dir = tmp_path / name
    input_dir.mkdir()
    shutil.copy(f"{data_dir}/roof_models.parquet", tmp_path)

    def make_job():
        baseline = (
            [archive(spark, str(tmp_path))] if kind is deliveries.AreaChanges else []
        )
        job = kind(spark, str(tmp_path / "out"), *baseline)
        job.batches_until_compaction = 3
        return job

    def process_available(job):
        if kind is files.FileExport:
            return job.catch_up(stream_input_files(spark, str(tmp_path)))
        return job.follow(feed(spark, str(tmp_path)))

    pq.write_table(source_table[80:], input_dir / "first.parquet")
    with pytest.raises(StreamingQueryException):
        process_available(inject_failure_after(make_job(), "commit_epoch"))
    pq.write_table(source_table[40:80], input_dir / "second.parquet")
    with pytest.raises(StreamingQueryException):
        process_available(inject_failure_after(make_job(), "write"))
    pq.write_table(source_table[:40], input_dir / "years late.parquet")
    os.utime(input_dir / "years late.parquet", (1e9, 1e9))
    return process_available(make_job())


@pytest.fixture(scope="module")
def interrupted(spark, awkward_dir, tmp_path_factory):
    """Run all jobs with injected failures concurrently, as a single job leaves most cores idle."""
    job_dirs = {kind: tmp_path_factory.mktemp(kind.__name__) for kind in JOBS}
    with ThreadPoolExecutor() as pool:
        return {
            kind: pool.submit(
                interrupted_run, spark.newSession(), awkward_dir, job_dir, kind
            )
            for kind, job_dir in job_dirs.items()
        }


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_processes_exactly_once_with_failures_before_and_after_commit(
    interrupted, awkward_dir, kind
):
    result = interrupted[kind].result()
    expected = run_sql(awkward_dir, get_query_sql(JOBS[kind]))
    if kind is deliveries.CurrentModels:
        result = result.select("*", field("document_id"))
    assert_tables_equal(result.select(*expected.column_names), expected)


def test_late_event_merges_two_stored_sessions(spark, tmp_path):
    input_dir = tmp_path / "roof_updates.parquet"
    input_dir.mkdir()

    def process_events(*times):
        events = [
            document(
                delivery_id=int(t.replace(":", "")), dateCreated=f"2024-01-01T{t}Z"
            )
            for t in times
        ]
        pq.write_table(
            make_feed_table(events), input_dir / f"{events[0]['delivery_id']}.parquet"
        )
        sessions = monitors.EditSessions(spark, str(tmp_path / "out")).follow(
            feed(spark, str(tmp_path))
        )
        return [
            (f"{start:%X}", f"{end:%X}", count)
            for _, start, end, count in to_sorted_tuples(sessions)
        ]

    assert len(process_events("10:00:00", "11:00:00", "11:30:01")) == 3
    assert process_events("10:30:00", "10:00:00") == [
        ("10:00:00", "11:00:00", 3),
        ("11:30:01", "11:30:01", 1),
    ]


def test_event_rewrites_only_its_day_and_sessions_span_midnight(spark, tmp_path):
    input_dir = tmp_path / "roof_updates.parquet"
    input_dir.mkdir()
    earlier = [
        document(dateCreated=f"2024-01-{day:02}T23:50:00Z") for day in range(1, 21)
    ]
    latest = [document(dateCreated="2024-01-21T00:10:00Z", delivery_id=99)]
    for name, events in {"earlier": earlier, "latest": latest}.items():
        pq.write_table(make_feed_table(events), input_dir / f"{name}.parquet")
        job = monitors.EditSessions(spark, str(tmp_path / "out"))
        sessions = job.follow(feed(spark, str(tmp_path)))
    assert [row[-1] for row in to_sorted_tuples(sessions)] == [1] * 19 + [2]
    assert pq.read_table(tmp_path / "out" / job.TABLE / "batch=1").num_rows == 1


def test_watch_folder_exports_files_regardless_of_name(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "_site 10:00").write_text(json.dumps(document()))
    (tmp_path / "in" / "empty").touch()
    export = IncrementalExport(spark, str(tmp_path / "out"))
    query = files.watch_folder(export, str(tmp_path / "in"), "1 minute")
    while not query.lastProgress:
        query.awaitTermination(1)
    query.stop()
    report = to_sorted_tuples(
        export.report().select("file_name", "reason", "plane_rows")
    )
    assert report == [("_site 10:00", None, 4), ("empty", "malformed_json", 0)]


def test_unsupported_deliveries_are_quarantined_once(spark, tmp_path):
    unsupported = document(version="v4", delivery_id=7)
    pq.write_table(
        make_feed_table([document(), unsupported, unsupported]),
        tmp_path / "roof_updates.parquet",
    )
    job = deliveries.CorrectedPlanes(spark, str(tmp_path / "out"))
    assert to_sorted_tuples(
        job.follow(feed(spark, str(tmp_path))).select("delivery_id")
    ) == [(1,)]
    assert to_sorted_tuples(
        planes(job.set_aside(), "delivery_id", "version", "area")
    ) == [(7, "v4", 100)]


def test_deliveries_are_deduplicated_before_shuffle(spark, tmp_path):
    pq.write_table(
        make_feed_table([document(delivery_id=1)] * 500),
        tmp_path / "roof_updates.parquet",
    )
    job = deliveries.CorrectedPlanes(spark, str(tmp_path / "out"))
    query = job.start(feed(spark, str(tmp_path)).stream(*job.PARTS))
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        1,
        0,
    )
    assert job.read().count() == 1


def test_lost_checkpoint_raises_instead_of_skipping_input(spark, tmp_path):
    job = monitors.DailyIntake(spark, str(tmp_path))
    with job.store.batch(epoch=5):
        pass
    with pytest.raises(RuntimeError, match="older than its tables"):
        job.commit_epoch(spark.range(1), 0)
