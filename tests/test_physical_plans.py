"""Tests for physical plans: scan pruning, lookup reuse, one parse per row, and Python UDFs only for photos."""

import pytest
from pyspark.sql import DataFrameWriter

from citeplate import schemas
from citeplate.citations import locality, measures, samples
from citeplate.functions.reports import parse_report_results
from citeplate.lookups import profile, totals
from citeplate.operators.sampling import in_hash_sample
from citeplate.photos import recognition
from citeplate.photos.recognizers import embedded_report
from citeplate.plans.inputs import load_graph_tables
from citeplate.plates import activity, indexes, places, sightings
from citeplate.sources.tables import load
from citeplate.sources.text import parse_delimited
from tests.support import get_physical_plan


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def count_file_scans(columns, plans):
    return sum(plan.count(f"ReadSchema: struct<{columns}>") for plan in plans)


def test_same_state_percent_prunes_columns_and_pushes_down_filter(spark, sample_data):
    plan = get_physical_plan(
        locality.same_state_percent(*load_graph_tables(spark, sample_data))
    )

    assert "ReadSchema: struct<ipatent:bigint,country:string,postate:string>" in plan
    assert "StringContains(country,US)" in plan
    assert "partial_sum" in plan
    assert "Python" not in plan


def test_citing_and_cited_joins_reuse_lookup_exchange(spark, sample_data):
    result = locality.same_state_percent(*load_graph_tables(spark, sample_data))
    result.collect()
    assert "ReusedExchange" in get_physical_plan(result)


def test_large_patent_tables_are_not_broadcast(spark, sample_data, as_if_large):
    assert "Broadcast" not in get_physical_plan(
        locality.same_state_percent(*load_graph_tables(spark, sample_data))
    )


def test_records_are_aggregated_before_lookup_join(spark, sample_data):
    amounts = totals.get_latest_amounts(
        totals.parse_lookup_lines(load(spark, sample_data, "lookup_lines"))
    )
    records = totals.parse_records(load(spark, sample_data, "record_lines"))
    tree = get_physical_plan(
        totals.adjusted_totals(totals.sum_by_key(records), amounts)
    ).split("\n\n")[0]
    assert tree.index("Join") < tree.index("Aggregate")


def test_top_cited_applies_partial_limit_per_task(spark, sample_data):
    assert "row_number(), 10, Partial" in get_physical_plan(
        measures.get_top_cited(*load_graph_tables(spark, sample_data))
    )


def test_filtering_parsed_fields_splits_each_line_once(spark, sample_data):
    citations = parse_delimited(
        load(spark, sample_data, "citation_lines"), schemas.CITATION_FIELDS
    )
    assert get_physical_plan(citations.filter("citing > cited")).count("split(") == 1


@pytest.mark.parametrize(
    "transform",
    [
        lambda scans: indexes.build_lists(sightings.sightings(scans)),
        sightings.ignored_plates,
        places.tracks,
        places.last_positions,
        places.density_grid,
        activity.hourly_counts,
        activity.visits,
    ],
)
def test_report_json_is_parsed_once(spark, sample_data, transform):
    scans = load(spark, sample_data, "scans")
    baseline = get_physical_plan(
        scans.select(parse_report_results("report").alias("results"))
    ).count("from_json(")
    assert get_physical_plan(transform(scans)).count("from_json(") == baseline


def test_index_build_uses_hash_aggregation(spark, sample_data):
    plan = get_physical_plan(
        indexes.build_lists(sightings.sightings(load(spark, sample_data, "scans")))
    )
    assert "HashAggregate" in plan
    assert "SortAggregate" not in plan


def test_photo_recognition_uses_one_python_pass_and_no_shuffle(spark, sample_data):
    entries = recognition.build_log_entries(
        load(spark, sample_data, "uploads"), embedded_report, 85, more_formats=False
    )
    tree = get_physical_plan(entries).split("\n\n")[0]

    assert tree.count("ArrowEvalPython") == 1
    assert "Exchange" not in tree


def test_sampling_scans_citations_once(spark, sample_data, either_size, stored_plans):
    patents, citations = load_graph_tables(spark, sample_data)
    sampled = samples.get_citations_for_sample(
        citations, samples.sample_patents(patents), may_be_sampled=in_hash_sample
    )
    assert (
        count_file_scans(
            "citing:bigint,cited:bigint", [*stored_plans, get_physical_plan(sampled)]
        )
        == 1
    )


def test_citing_and_cited_hot_keys_are_detected_in_one_scan(
    spark, sample_data, as_if_large, stored_plans
):
    result = locality.same_state_percent(
        *load_graph_tables(spark, sample_data), has_variants=True
    )
    plans = [*stored_plans, get_physical_plan(result)]
    assert count_file_scans("citing:bigint,cited:bigint", plans) == 2
    assert count_file_scans("ipatent:bigint,country:string,postate:string", plans) == 1


def test_sketches_are_combined_in_groups_before_final_merge(spark, sample_data):
    plan = get_physical_plan(
        profile.frequent_keys(load(spark, sample_data, "record_lines"))
    )
    split_stage, group_stage, final_stage = plan.split("hashpartitioning(")
    assert (
        "approx_top_k_accumulate" in split_stage
        and "approx_top_k_combine" not in split_stage
    )
    assert group_stage.startswith("group#") and "approx_top_k_combine" in group_stage
    assert (
        "approx_top_k_estimate" in final_stage
        and "approx_top_k_accumulate" not in final_stage
    )
