"""Physical plan properties that the jobs depend on to scale."""

import re

import pytest

from ridgeline.catalog import QUERIES
from ridgeline.jobs.export import ExportOptions, run_export
from ridgeline.operators.joins import semi_join_on_key
from ridgeline.plans import open_schema, wide
from ridgeline.plans.entities import archived
from ridgeline.sources.parsing import accepted, parse_documents
from tests.documents import document, make_files_df, write_tables

ROW_LOCAL_QUERIES = [
    "building_interior_edges",
    "complete_lists_per_document",
    "corrected_angles",
    "hole_winding_check",
    "join_obstruction_edges",
    "join_plane_penetrations",
    "join_plane_rings",
    "mounting_planes",
    "obstruction_edges",
    "obstruction_flag",
    "obstruction_rule_check",
    "obstructions_on_planes",
    "obstructions_wide",
    "penetration_edges",
    "penetration_obstruction_links",
    "primary_building_check",
    "repeated_ids",
    "roof_area_reconciliation",
    "site_buildings",
    "site_obstructions",
    "usable_plane_area",
]

# Matches the fallback parser UDF, which only receives a file's text conditionally.
FALLBACK_UDF_PATTERN = r"ArrowEvalPython \[read_files\(.*CASE WHEN .*isnull\(json#.*"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def many_files_dir(spark, tmp_path_factory) -> str:
    """Write an archive with one file per core to simulate a large table."""
    data_dir = tmp_path_factory.mktemp("many")
    num_cores = spark.sparkContext.defaultParallelism
    single_file_dir = write_tables(data_dir / "single", [document()] * num_cores * 20)
    df = spark.read.parquet(f"{single_file_dir}/roof_models.parquet").repartition(
        num_cores
    )
    df.write.parquet(str(data_dir / "roof_models.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("name", ROW_LOCAL_QUERIES)
def test_row_local_queries_avoid_shuffles_and_python_udfs(spark, many_files_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, many_files_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Join|Python|Arrow", plan)


def test_scan_prunes_nested_columns_and_pushes_down_version_filter(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(QUERIES["clamp_pitch"](session, sample_dir))
    assert "In(version, [v1,v2,v3])" in plan
    assert (
        "buildings:array<struct<mountingPlanes:array<struct<pitchAngle:string>>>>>"
        in plan
    )


def test_file_is_parsed_once_for_validation_and_flattening(spark):
    plan = get_executed_plan(
        wide.wide_planes(accepted(parse_documents(make_files_df(spark, document()))))
    )
    assert plan.count("parseJson") == 1
    assert not re.search(
        "Exchange|Join|Python|Arrow", re.sub(FALLBACK_UDF_PATTERN, "", plan, count=1)
    )


def test_plane_fields_are_traversed_in_jvm(spark):
    plan = get_executed_plan(
        open_schema.list_plane_fields(make_files_df(spark, document()))
    )
    assert plan.count("parseJson") == 1
    assert not re.search(
        "Exchange|Python|Arrow", re.sub(FALLBACK_UDF_PATTERN, "", plan, count=1)
    )


def test_schema_profile_parses_once_and_shuffles_only_partial_sums(spark):
    plan = get_executed_plan(
        open_schema.profile_paths(make_files_df(spark, document()))
    )
    assert (
        plan.count("ArrowEvalPython") == plan.count("Exchange") == 1
        and "parseJson" not in plan
    )
    assert "partial_sum" in plan.partition("Exchange")[2]


def test_export_reads_each_file_once_in_strict_mode(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    files_df = make_files_df(spark, document(), document())
    run_export(
        files_df.mapInArrow(count_reads, files_df.schema),
        str(tmp_path),
        ExportOptions(strict=True),
    )
    assert read_count.value == 2


def test_semi_join_with_many_pending_files_shuffles_content_once(strained):
    files_df = make_files_df(strained, document(), document())
    plan = get_executed_plan(semi_join_on_key(files_df, files_df.limit(1), "file_name"))
    assert plan.count("Exchange") <= 2 and "Aggregate" not in plan


def test_planes_are_cleaned_before_exploding_child_arrays(spark, sample_dir):
    downstream, _, upstream = get_executed_plan(
        wide.wide_planes(archived(spark, sample_dir))
    ).partition("RLIKE")
    assert (downstream.count("Generate"), upstream.count("Generate")) == (2, 2)


@pytest.mark.parametrize("name", ["corrected_angles", "join_plane_penetrations"])
def test_ring_penetration_pairs_are_not_buffered_in_one_codegen_stage(
    spark, many_files_dir, name
):
    lines = get_executed_plan(QUERIES[name](spark, many_files_dir)).splitlines()
    penetrations_node, rings_node, *_ = (line for line in lines if "Generate" in line)
    assert re.search(r"\*\(\d+\) Generate", penetrations_node)
    assert "+- Generate" in rings_node


def test_review_sample_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit.*20, Partial",
        get_executed_plan(QUERIES["review_sample"](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name", ["area_cube", "best_planes", "recommended_area_per_installation"]
)
def test_partial_aggregation_precedes_every_shuffle(spark, many_files_dir, name):
    lines = get_executed_plan(QUERIES[name](spark, many_files_dir)).splitlines()
    shuffle_inputs = [
        child for line, child in zip(lines, lines[1:]) if "Exchange" in line
    ]
    assert shuffle_inputs and all("partial_" in line for line in shuffle_inputs)


def test_summary_stats_for_small_groups_use_one_shuffle(spark, sample_dir):
    assert (
        get_executed_plan(
            QUERIES["installation_material_stats"](spark, sample_dir)
        ).count("Exchange")
        == 1
    )
