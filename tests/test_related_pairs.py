"""Tests for pair searches against a brute-force all-pairs comparison, using settings their plans don't cover."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from citeplate import schemas
from citeplate.functions.geo import EARTH_RADIUS_KM
from citeplate.plates.places import find_co_occurrences
from tests.builders import at, make_df, gps, make_scan
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def citations():
    rng = random.Random(2)
    return [
        (citing, int(30 * rng.random() ** 3))
        for citing in range(100, 160)
        for _ in range(rng.randrange(25))
    ]


def compute_pairwise_overlaps(pairs):
    """Group (key, member) pairs into sets and return ``(a, b, n_shared, jaccard, min_size)`` for each pair of sets."""
    members_by_key = defaultdict(set)
    for key, member in pairs:
        members_by_key[key].add(member)
    return [
        (
            a,
            b,
            len(set_a & set_b),
            len(set_a & set_b) / len(set_a | set_b),
            min(len(set_a), len(set_b)),
        )
        for (a, set_a), (b, set_b) in itertools.combinations(
            sorted(members_by_key.items()), 2
        )
    ]


def great_circle_km(coords_a, coords_b):
    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.dist(to_unit_vector(*coords_a), to_unit_vector(*coords_b)) / 2)
    )


def test_co_occurrences_are_found_across_grid_cell_boundaries(spark):
    rng = random.Random(3)
    photos = [
        (
            f"P{rng.randrange(9)}",
            rng.randrange(7200),
            (rng.uniform(50, 50.3), rng.uniform(8, 8.4)),
        )
        for _ in range(400)
    ]
    expected_counts = Counter(
        (plate_a, plate_b)
        for (plate_a, time_a, coords_a), (
            plate_b,
            time_b,
            coords_b,
        ) in itertools.permutations(photos, 2)
        if plate_a < plate_b
        and abs(time_a - time_b) <= 600
        and great_circle_km(coords_a, coords_b) <= 3
    )
    scans = [
        make_scan(seq, (plate, 90), taken_at=at(seconds=seconds), tags=gps(*coords))
        for seq, (plate, seconds, coords) in enumerate(photos)
    ]
    result = find_co_occurrences(
        make_df(spark, scans, schemas.SCANS_SCHEMA),
        max_km=3,
        max_gap=timedelta(minutes=10),
    )

    assert expected_counts.total() > 100
    assert_same_rows(
        rows(result), [(*pair, count, 1) for pair, count in expected_counts.items()]
    )
