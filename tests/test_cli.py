"""CLI tests using a synthetic input directory with one valid and one unsupported file."""

import json

import pytest

from ridgeline.catalog import QUERIES
from ridgeline.cli import main
from tests.compare import read_csv_rows, to_sorted_tuples
from tests.documents import document, make_example_document, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands uppercase arguments (IN, DATA, OUT) to temp paths."""
    (tmp_path / "IN").mkdir()
    (tmp_path / "IN" / "a.json").write_text(json.dumps(make_example_document()))
    (tmp_path / "IN" / "b.json").write_text(json.dumps(document(version="v4")))
    write_tables(tmp_path / "DATA", [make_example_document()], [document(id="d2")])
    return lambda line: main(
        [str(tmp_path / arg) if arg.isupper() else arg for arg in line.split()]
    )


def test_export_accepts_version_and_angle_range_options(spark, run, tmp_path):
    assert run("export IN OUT --versions v4 --pitch 10 20") == 0
    corrected_df = spark.read.parquet(str(tmp_path / "OUT" / "correctedAngles"))
    angles_df = corrected_df.select(
        "version", "siteModel_buildings_mountingPlanes_pitchAngle"
    )
    assert to_sorted_tuples(angles_df) == [("v4", 20)] * 4


def test_strict_export_fails_without_writing_output(run, tmp_path, capsys):
    assert run("export IN OUT --strict") == 1
    assert "b.json: unsupported_version" in capsys.readouterr().err
    assert not (tmp_path / "OUT").exists()


@pytest.mark.parametrize("command", ["resume", "watch"])
def test_incremental_export_can_be_replayed_and_resumed(spark, run, tmp_path, command):
    for line in (
        f"{command} IN OUT",
        "replay OUT --versions v2 v4",
        f"{command} IN OUT",
    ):
        assert run(line) == 0
    planes_df = spark.read.parquet(str(tmp_path / "OUT" / "mountingPlanes"))
    assert to_sorted_tuples(planes_df.groupBy("file_name").count()) == [
        ("a.json", 17),
        ("b.json", 4),
    ]


def test_evolve_writes_csv_and_rebuild_writes_json(run, tmp_path):
    for line in ("evolve IN OUT", "build model DATA MODEL", "rebuild MODEL OUT"):
        assert run(line) == 0
    assert len(read_csv_rows(tmp_path / "OUT" / "csv" / "mountingPlanes")) == 17
    text = "".join(
        part.read_text() for part in (tmp_path / "OUT").glob("rebuiltDocuments/*.json")
    )
    assert json.loads(text)["installationId"] == "i1"


def test_sync_reprocesses_overwritten_file_with_no_obsolete_batches(
    run, tmp_path, capsys
):
    assert run("sync IN OUT") == 0
    (tmp_path / "IN" / "b.json").write_text(json.dumps(document()))
    assert run("sync IN OUT --csv") == 0
    assert len(read_csv_rows(tmp_path / "OUT" / "csv" / "mountingPlanes")) == 17 + 4
    assert "changed" in capsys.readouterr().out
    assert (run("obsolete OUT"), capsys.readouterr().out) == (0, "")


def test_flatten_writes_any_record_path(run, tmp_path):
    assert run("flatten siteModel.obstructions IN OUT --ancestors installationId") == 0
    rows = read_csv_rows(tmp_path / "OUT" / "records")
    actual = [(row["siteModel_obstructions_id"], row["installationId"]) for row in rows]
    assert actual == [("o1", "i1"), ("o2", "i1")]


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("compact IN OUT", "files"),
        ("build features DATA OUT", "site_features"),
        ("refresh totals DATA OUT", "material_totals"),
        ("follow area-changes DATA OUT", "area_changes"),
        (
            "query site_buildings DATA --output-dir OUT --format parquet",
            "site_buildings",
        ),
    ],
)
def test_command_writes_output_table(spark, run, tmp_path, line, table):
    assert run(line) == 0
    assert spark.read.parquet(str(tmp_path / "OUT" / table)).count() > 0


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_watch_succeeds_on_empty_directory(run, tmp_path, capsys):
    (tmp_path / "EMPTY").mkdir()
    assert run("watch EMPTY OUT") == 0
    assert "Nothing has arrived" in capsys.readouterr().out
