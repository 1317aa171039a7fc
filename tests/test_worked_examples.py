"""Test the analyses on small inputs against hand-calculated results."""

import math

import pytest

from citeplate import schemas
from citeplate.citations import breakdowns, cohesion, influence, measures
from citeplate.plates import places
from tests.builders import at, make_df, gps, make_patent, make_scan
from tests.support import assert_same_rows, rows


@pytest.fixture
def patents(spark):
    specs = [
        (1, "CA", 1975, "A", "1"),
        (2, "CA", 1981, "A", "2"),
        (3, "NY", 1981, "A", "2"),
        (4, "CA", 1985, "B", None),
        (5, "CA", 1981, "A", "2"),
        (6, "TX", 1981, "A", "2"),
        (7, "TX", 1981, "A", "2"),
    ]
    records = [
        make_patent(n, "US", state, gyear=year, nclass=nclass, cat=cat)
        for n, state, year, nclass, cat in specs
    ]
    return make_df(spark, records, schemas.PATENTS_SCHEMA)


@pytest.fixture
def citations(spark):
    return make_df(
        spark,
        [(2, 1), (3, 1), (4, 1), (4, 1), (4, 2), (None, 1)],
        schemas.CITATIONS_SCHEMA,
    )


def test_pagerank_after_two_iterations(spark):
    # Patent 1 is a dangling node, so its score is redistributed: (0.5, 0.5) becomes (0.7125, 0.2875) in iteration 1.
    scores_df = influence.pagerank(
        make_df(spark, [(2, 1), (2, 1), (1, 1)], schemas.CITATIONS_SCHEMA),
        n_iterations=2,
    )
    assert_same_rows(rows(scores_df), [(1, 0.6221875), (2, 0.3778125)])


def test_triangle_counts(citations):
    expected = [(1, 3, 1, 1 / 3), (2, 2, 1, 1.0), (3, 1, 0, None), (4, 2, 1, 1.0)]
    assert_same_rows(rows(cohesion.count_triangles(citations)), expected)


def test_citation_measures(patents, citations):
    expected = [
        (1, 0, 3, 1 - 4 / 9 - 1 / 9, None, 22 / 3, None),
        (2, 1, 1, 0.0, 0.0, 4.0, 6.0),
        (3, 1, 0, None, 0.0, None, 6.0),
        (4, 2, 0, None, 0.0, None, 7.0),
        *((n, 0, 0, None, None, None, None) for n in (5, 6, 7)),
    ]
    assert_same_rows(
        rows(measures.compute_patent_measures(patents, citations)), expected
    )


def test_matched_controls(patents, citations):
    # No other patent shares patent 4's class and year. The controls for 2 and 3 are 5, 6 and 7; one is from CA.
    assert_same_rows(
        rows(breakdowns.compare_with_matched_controls(patents, citations)),
        [("CA", 2, 50.0, 100 / 3)],
    )


def test_cube(patents, citations):
    cat1_metrics = (4, 3, 1, 75.0)
    cat2_metrics = (1, 1, 1, 100.0)
    total_metrics = (5, 4, 2, 80.0)
    state_rows = [
        (0, "1", 1970, cat1_metrics),
        (0, "2", 1980, cat2_metrics),
        (1, "1", None, cat1_metrics),
        (1, "2", None, cat2_metrics),
        (2, None, 1970, cat1_metrics),
        (2, None, 1980, cat2_metrics),
        (3, None, None, total_metrics),
    ]
    expected = [
        (grouping_id + state_bit, state, cat, decade, *metrics)
        for state_bit, state in ((0, "CA"), (4, None))
        for grouping_id, cat, decade, metrics in state_rows
    ]
    assert_same_rows(rows(breakdowns.cube(patents, citations)), expected)


def test_chain_depths_for_linear_and_branching_chains(spark, either_size):
    edges = [
        (2, 1),
        (3, 2),
        (4, 3),
        (6, 5),
        (7, 4),
        (7, 6),
        (8, 7),
        (9, 8),
        (9, 7),
        (9, 5),
        (1, 9),
    ]
    depths = rows(
        influence.compute_chain_depths(make_df(spark, edges, schemas.CITATIONS_SCHEMA))
    )
    assert [row[1:] for row in depths] == [
        (0, None),
        (1, 1),
        (2, 1),
        (3, 1),
        (0, None),
        (1, 5),
        (4, 1),
        (5, 1),
        (6, 1),
    ]


def test_tracks(spark):
    km_per_degree = 6371 * math.pi / 180
    stops = [(1, 0, 0), (2, 3600, 1), (3, 4200, 2)]
    scans = [
        make_scan(seq, ("P", 90), taken_at=at(seconds=seconds), tags=gps(0, lon))
        for seq, seconds, lon in stops
    ]
    track_df = places.tracks(make_df(spark, scans, schemas.SCANS_SCHEMA)).select(
        "step_no", "km", "gap_seconds", "impossible"
    )
    assert_same_rows(
        rows(track_df),
        [
            (1, None, None, False),
            (2, km_per_degree, 3600.0, False),
            (3, km_per_degree, 600.0, True),
        ],
    )
