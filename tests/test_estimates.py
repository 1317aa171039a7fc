"""Validate approximate, sampled and ML results against exact values and held-out data."""

import bisect
import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from citeplate import schemas
from citeplate.citations import predictions
from citeplate.citations.samples import estimate_percent
from citeplate.plans import common_sql as sql
from citeplate.plans import indexes, locality, lookups, plates, samples
from citeplate.plans.inputs import load_graph_tables
from citeplate.plates.regions import cluster_photos_by_region
from tests.builders import make_df, gps, make_patent, make_scan
from tests.support import assert_same_rows, connect, rows


@pytest.fixture(params=["sample_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def run_reference_query(folder, query):
    return connect(folder).sql(query).fetchall()


def test_approx_frequent_keys_finds_all_heavy_hitters_within_tolerance(spark, data):
    counts = dict(
        run_reference_query(
            data, f"SELECT {sql.BEFORE_COMMA}, count(*) FROM record_lines GROUP BY 1"
        )
    )
    n_lines = sum(counts.values())
    estimates = dict(rows(lookups.approx_frequent_keys(spark, data)))

    assert {
        key for key, count in counts.items() if count >= 0.001 * n_lines
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert counts[key] >= 0.0005 * n_lines
        assert abs(estimate - counts[key]) <= 0.0005 * n_lines


def test_approx_lag_quantiles_are_within_rank_error(spark, data):
    query = f"""
        SELECT b.state, a.state = b.state, list(a.gdate - b.gdate) FROM {sql.LOCATED_CITATIONS}
        WHERE a.gdate - b.gdate IS NOT NULL GROUP BY 1, 2"""
    lags_by_group = {
        (state, is_local): sorted(lags)
        for state, is_local, lags in run_reference_query(data, query)
    }
    actual = rows(locality.approx_citation_lag_quantiles(spark, data))

    assert [row[:3] for row in actual] == sorted(
        (*group, len(lags)) for group, lags in lags_by_group.items()
    )
    for state, is_local, n_lags, *values in actual:
        lags = lags_by_group[state, is_local]
        assert values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = range(
                bisect.bisect_left(lags, value) + 1,
                bisect.bisect_right(lags, value) + 1,
            )
            assert (
                min(abs(rank - quantile * n_lags) for rank in ranks)
                <= 0.01 * n_lags + 1
            )


def test_distinct_plate_estimates_are_within_five_percent(spark, data):
    query = f"""
        SELECT make_timestamp(epoch_us(uploaded_at))::DATE, list(plate) FROM ({sql.SIGHTINGS})
        WHERE uploaded_at IS NOT NULL GROUP BY 1"""
    plates_by_day = dict(run_reference_query(data, query))
    actual = rows(plates.approx_distinct_plates(spark, data))

    assert [row[:2] for row in actual] == sorted(
        (day, len(day_plates)) for day, day_plates in plates_by_day.items()
    )
    for day, _, *estimates in actual:
        for n_days, estimate in zip((1, 7, 10_000), estimates):
            seen = {
                plate
                for other in plates_by_day
                if timedelta(0) <= day - other < timedelta(n_days)
                for plate in plates_by_day[other]
            }
            assert abs(estimate - len(seen)) <= max(3, 0.05 * len(seen))


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, data):
    indexed_keys = set(
        run_reference_query(
            data, f"SELECT DISTINCT index_name, index_key FROM ({sql.POSTINGS})"
        )
    )
    requested_keys = set(
        run_reference_query(data, "SELECT index_name, index_key FROM index_requests")
    )
    actual = rows(indexes.approx_index_key_filter(spark, data))
    positive_keys = {
        (name, key) for name, key, might_contain in actual if might_contain
    }

    assert [row[:2] for row in actual] == sorted(requested_keys)
    assert all(might_contain is not None for *_, might_contain in actual)
    assert requested_keys & indexed_keys <= positive_keys
    assert {name for name, _ in positive_keys} <= {name for name, _ in indexed_keys}
    assert (
        len(positive_keys - indexed_keys)
        <= 0.01 * len(requested_keys - indexed_keys) + 1
    )


def test_random_sample_is_subset_of_expected_size(spark, data):
    population = Counter(
        run_reference_query(data, "FROM patents WHERE ipatent IS NOT NULL")
    )
    sample = Counter(rows(samples.sample_patents_random(spark, data)))

    assert sample <= population
    assert abs(sample.total() - 0.05 * population.total()) <= 5 * math.sqrt(
        0.0475 * population.total()
    )


def test_estimated_percentages_are_within_sampling_error(spark, sample_data):
    expected = run_reference_query(
        sample_data,
        f"SELECT state, total, pct FROM ({samples.SAMPLE_ERROR_BY_STATE_SQL}) WHERE total > 999",
    )
    estimates = {
        state: stats
        for state, *stats in rows(
            samples.estimate_same_state_percent(spark, sample_data)
        )
    }

    assert expected
    for state, total, pct in expected:
        n_sampled, est_pct, std_error = estimates[state]
        assert abs(n_sampled - 0.05 * total) <= 5 * math.sqrt(0.0475 * total)
        assert abs(est_pct - pct) <= 250 / math.sqrt(n_sampled)
        assert std_error == pytest.approx(
            math.sqrt(est_pct * (100 - est_pct) / n_sampled)
        )


def test_estimate_from_full_sample_is_exact(spark, odd_data):
    actual_df = estimate_percent(*load_graph_tables(spark, odd_data), fraction=1).drop(
        "std_error"
    )
    expected = run_reference_query(
        odd_data, f"SELECT state, total, pct FROM ({samples.SAMPLE_ERROR_BY_STATE_SQL})"
    )
    assert_same_rows(rows(actual_df), expected)


def modularity(edges, community_by_node):
    n_internal_edges = sum(
        community_by_node[u] == community_by_node[v] for u, v in edges
    )
    volumes = Counter(community_by_node[node] for edge in edges for node in edge)
    return n_internal_edges / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def area_under_roc_curve(scored):
    n_positive = scored.is_local.sum()
    rank_sum = scored.probability.rank()[scored.is_local].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(scored) - n_positive)
    )


def category_accuracy(prediction_rows):
    return np.mean(
        [
            label == predicted
            for _, label, predicted in prediction_rows
            if label is not None
        ]
    )


def test_category_prediction_has_no_target_leakage(spark):
    patents = [
        make_patent(1, cat="A"),
        make_patent(2, cat="A"),
        make_patent(3, cat="B"),
        make_patent(5, cat="B"),
        make_patent(10, cat="B"),
    ]
    citations_df = make_df(spark, [(5, 10), (10, 10)], schemas.CITATIONS_SCHEMA)

    actual_df = predictions.predict_categories(
        make_df(spark, patents, schemas.PATENTS_SCHEMA), citations_df
    )
    assert rows(actual_df) == [(5, "B", "A"), (10, "B", "A")]


EXAMPLES_SQL = f"""
    SELECT digest, candidate_pos, plate, confidence,
        EXISTS (FROM plate_labels l WHERE l.digest = p.digest AND l.plate = c.plate) AS is_right
    FROM ({sql.PHOTOS}) p JOIN ({sql.CANDIDATES}) c USING (seq)
    WHERE digest IN (SELECT digest FROM plate_labels) AND result_pos = 0 AND plate NOTNULL AND confidence NOTNULL"""


def test_calibration_scores_every_held_out_candidate(spark, data):
    actual = rows(plates.calibrate_plate_confidence(spark, data))

    assert_same_rows(
        [row[:5] for row in actual],
        run_reference_query(data, f"FROM ({EXAMPLES_SQL}) WHERE digest < '4'"),
    )
    assert all(0 <= probability <= 1 for *_, probability in actual)


def relative_brier_score(scored, folder):
    [(base_rate,)] = run_reference_query(
        folder, f"SELECT avg(is_right::INT) FROM ({EXAMPLES_SQL}) WHERE digest >= '4'"
    )
    return ((scored.probability - scored.is_right) ** 2).mean() / (
        (base_rate - scored.is_right) ** 2
    ).mean()


def test_calibration_beats_constant_baseline_on_held_out_photos(spark, sample_data):
    assert (
        relative_brier_score(
            plates.calibrate_plate_confidence(spark, sample_data).toPandas(),
            sample_data,
        )
        <= 0.75
    )


def to_unit_vectors(positions):
    lat, lon = np.radians(np.array(positions, dtype=float)).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def unexplained_variance_ratio(points, assigned_centroids):
    return ((points - assigned_centroids) ** 2).sum() / (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_clusters_are_compact_and_assign_photos_to_nearest_centroid(spark, data):
    photos = run_reference_query(
        data,
        f"SELECT digest, lat, lon FROM ({sql.PHOTOS}) JOIN ({sql.VALID_POSITIONS}) USING (seq) ORDER BY digest",
    )
    actual = rows(plates.cluster_photo_positions(spark, data))
    regions = {row[1:] for row in actual}
    points = to_unit_vectors([row[1:] for row in photos])
    assigned_centroids = to_unit_vectors([row[2:] for row in actual])
    min_distances = np.linalg.norm(
        points[:, None] - to_unit_vectors([region[1:] for region in regions]), axis=2
    ).min(axis=1)

    assert [row[0] for row in actual] == [row[0] for row in photos]
    assert len({region[0] for region in regions} & set(range(20))) == len(regions)
    assert (
        np.linalg.norm(points - assigned_centroids, axis=1) <= min_distances + 1e-6
    ).all()
    assert unexplained_variance_ratio(points, assigned_centroids) <= 0.08


def test_region_can_span_antimeridian(spark):
    positions = [(10, 179), (10, -179), (-40, 20), (-41, 21)]
    scans_df = make_df(
        spark,
        [make_scan(seq, tags=gps(*position)) for seq, position in enumerate(positions)],
        schemas.SCANS_SCHEMA,
    )
    first, second, third, fourth = rows(
        cluster_photos_by_region(scans_df, max_regions=2)
    )

    assert first[1:] == second[1:] != third[1:] == fourth[1:]
    assert abs(first[3]) == pytest.approx(180)


def test_clustering_separates_nearby_regions(spark):
    positions = [(48 + 0.01 * (n % 3) + 0.0001 * n, 11) for n in range(15)]
    scans_df = make_df(
        spark,
        [make_scan(seq, tags=gps(*position)) for seq, position in enumerate(positions)],
        schemas.SCANS_SCHEMA,
    )
    region_by_seq = {
        int(digest[1:]): region_id
        for digest, region_id, *_ in rows(
            cluster_photos_by_region(scans_df, max_regions=3)
        )
    }

    assert len(set(region_by_seq.values())) == 3
    assert all(region_by_seq[n] == region_by_seq[n % 3] for n in region_by_seq)
