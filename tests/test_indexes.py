"""Test the four indexes and their lookups against hand-computed posting lists."""

import json

import pytest

from citeplate import schemas
from citeplate.jobs import indexes as jobs
from citeplate.jobs import stores
from citeplate.plans import indexes as plans
from citeplate.plates import indexes, requests
from citeplate.plates.photo_index import PhotoIndex
from citeplate.plates.sightings import sightings
from citeplate.streaming import results
from tests.builders import START_TIME, at, make_df, make_scan, write_parquet
from tests.costs import stages_of
from tests.support import (
    Stopped,
    assert_same_rows,
    connect,
    rows,
    crash_before_commit,
    read_output_lines,
)

SCANS = [
    make_scan(1, ("P1", 90), ("P2", 86), filename="a.jpg", digest="d1"),
    make_scan(2, ("P1", 95), filename="b.jpg", digest="d2"),
    make_scan(3, ("P1", 90), ("P2", 86), filename="c.jpg", digest="d1"),
    make_scan(4, ("P3", 88), filename="a.jpg", digest="d3"),
    make_scan(5, filename="e.jpg", digest="d4", text="unreadable"),
]


def make_request_rows(*lookups):
    return [
        (request_id, START_TIME, *lookup, None, None)[:6]
        for request_id, lookup in enumerate(lookups)
    ]


@pytest.fixture
def scans(spark, tmp_path):
    return write_parquet(tmp_path / "scans.parquet", SCANS, schemas.SCANS_SCHEMA)


@pytest.fixture
def lists(spark):
    return indexes.build_lists(sightings(make_df(spark, SCANS, schemas.SCANS_SCHEMA)))


def test_lists_are_newest_first_and_duplicates_keep_original_position(
    either_size, lists
):
    actual = {}
    for name, key, _, entry, _, _ in rows(lists):
        actual.setdefault(name, {}).setdefault(key, []).append(entry)

    assert actual == {
        "plates_by_digest": {"d1": ["P2", "P1"], "d2": ["P1"], "d3": ["P3"]},
        "plates_by_name": {
            "a.jpg": ["P3", "P2", "P1"],
            "b.jpg": ["P1"],
            "c.jpg": ["P2", "P1"],
        },
        "digests_by_plate": {"P1": ["d2", "d1"], "P2": ["d1"], "P3": ["d3"]},
        "names_by_plate": {
            "P1": ["c.jpg", "b.jpg", "a.jpg"],
            "P2": ["c.jpg", "a.jpg"],
            "P3": ["a.jpg"],
        },
    }


def test_extract_sightings_applies_threshold_and_quarantines_malformed_reports(
    spark, scans, tmp_path
):
    sightings_df = jobs.extract_sightings(
        spark, scans, str(tmp_path / "out"), threshold=95
    )
    assert rows(sightings_df) == [(2, 0, "b.jpg", "d2", "P1", 95.0)]
    assert rows(spark.read.parquet(str(tmp_path / "out/rejected"))) == [
        (5, "e.jpg", "d4", "unreadable")
    ]


def test_build_indexes_rejects_unknown_index(spark, scans, tmp_path):
    with pytest.raises(ValueError, match="plates_by_owner"):
        jobs.build_indexes(spark, scans, str(tmp_path / "out"), only="plates_by_owner")


def test_each_distinct_lookup_of_known_index_gets_one_json_response(
    spark, scans, tmp_path
):
    request_rows = make_request_rows(
        ("plates_by_digest", "d1"),
        ("plates_by_digest", "d1"),
        ("plates_by_digest", "d4"),
        ("plates_by_name", "b.jpg"),
        ("digests_by_plate", "P1"),
        ("names_by_plate", "P2"),
        ("names_by_plate", 'p"2'),
        ("plates_by_owner", "P1"),
    )
    jobs.build_indexes(spark, scans, str(tmp_path / "built"))
    requests_path = write_parquet(
        tmp_path / "requests.parquet", request_rows, schemas.INDEX_REQUESTS_SCHEMA
    )
    jobs.answer_lookups(
        spark, str(tmp_path / "built/indexes"), requests_path, str(tmp_path / "out")
    )

    assert [
        json.loads(line)
        for line in sorted(read_output_lines(tmp_path / "out/responses"))
    ] == [
        {"filename": "b.jpg", "licenses": [{"plate": "P1", "confidence": 95}]},
        {"license": "P1", "digests": ["d2", "d1"]},
        {"license": "P2", "filenames": ["c.jpg", "a.jpg"]},
        {"license": 'p"2', "filenames": None},
        {
            "md5": "d1",
            "licenses": [
                {"plate": "P2", "confidence": 86},
                {"plate": "P1", "confidence": 90},
            ],
        },
        {"md5": "d4", "licenses": None},
    ]


def test_responses_to_edge_case_requests_round_trip_through_json(spark, odd_data):
    query = f"""
        SELECT index_name, index_key, list(entry ORDER BY list_pos) FILTER (entry IS NOT NULL)
        FROM ({plans.INDEX_LOOKUP_SQL}) WHERE index_name <> 'plates_by_owner' GROUP BY ALL"""

    actual = []
    for index_name, _, _, _, response in rows(plans.results_to_json(spark, odd_data)):
        key, items = json.loads(response).values()
        actual.append(
            (
                index_name,
                key,
                items
                and [
                    item["plate"] if isinstance(item, dict) else item for item in items
                ],
            )
        )
    assert_same_rows(actual, connect(odd_data).sql(query).fetchall())


@pytest.mark.parametrize(("size", "n_fragments"), [(1, 3), (2, 2), (3, 1)])
def test_response_fragments_concatenate_into_one_json_document(
    spark, lists, monkeypatch, size, n_fragments
):
    monkeypatch.setattr(requests, "FRAGMENT_SIZE", size)
    results_df = requests.look_up(
        lists,
        make_df(
            spark,
            make_request_rows(("names_by_plate", "P1")),
            schemas.INDEX_REQUESTS_SCHEMA,
        ),
    )
    *_, is_last, fragments = zip(*rows(requests.build_response_fragments(results_df)))

    assert is_last == (False,) * (n_fragments - 1) + (True,)
    assert (
        "".join(fragments) == '{"license":"P1","filenames":["c.jpg","b.jpg","a.jpg"]}'
    )


def test_large_list_is_written_as_one_response_with_bounded_fragment_size(
    spark, tmp_path
):
    n_items = 250_000
    key_expr = f"if(id < {n_items}, 'busy', 'quiet') AS index_key"
    position_expr = f"int(id % {n_items}) AS list_pos"
    results_df = spark.range(n_items + 1).selectExpr(
        "'digests_by_plate' AS index_name",
        key_expr,
        position_expr,
        "string(id) AS entry",
        "double(NULL) AS confidence",
    )
    jobs.write_responses(results_df, str(tmp_path))

    assert [
        json.loads(line) for line in sorted(read_output_lines(tmp_path / "responses"))
    ] == [
        {"license": "busy", "digests": [str(n) for n in range(n_items)]},
        {"license": "quiet", "digests": [str(n_items)]},
    ]
    assert (
        requests.build_response_fragments(results_df)
        .filter("length(fragment) > 100000")
        .isEmpty()
    )


def test_key_existence_and_slices_are_served_from_batch_and_incremental_indexes(
    spark, scans, tmp_path
):
    lookups = [("names_by_plate", "P1", 1, 1)] * 2 + [
        ("names_by_plate", "P1", 7, 9),
        ("names_by_plate", "p1", 0, 0),
    ]
    requests_path = write_parquet(
        tmp_path / "requests.parquet",
        make_request_rows(*lookups),
        schemas.INDEX_REQUESTS_SCHEMA,
    )
    jobs.build_indexes(spark, scans, str(tmp_path / "built"))
    for condition in ("seq > 2", "seq < 4"):
        stores.merge_scans(spark, scans, str(tmp_path / "grown"), condition)

    for store, version in (("built", 1), ("grown", 2)):
        assert rows(
            stores.serve_lookups(
                spark,
                str(tmp_path / store),
                requests_path,
                str(tmp_path / f"from-{store}"),
            )
        ) == [
            (version, "names_by_plate", "P1", 1, 1, True, 1, "b.jpg", None, 2),
            (version, "names_by_plate", "P1", 7, 9, True, None, None, None, 1),
            (version, "names_by_plate", "p1", 0, 0, False, None, None, None, 1),
        ]


def test_expiry_purges_items_from_all_files_and_is_atomic_and_idempotent(
    spark, tmp_path
):
    scan_rows = [
        make_scan(1, ("OLD", 90), ("P", 90), digest="d1"),
        make_scan(2, ("P", 90), digest="d2", uploaded_at=None),
    ]
    scan_rows.append(make_scan(3, ("P", 90), digest="d1", uploaded_at=at(days=2)))
    scans_path = write_parquet(
        tmp_path / "log.parquet", scan_rows, schemas.SCANS_SCHEMA
    )
    store_path = str(tmp_path / "store")
    stores.merge_scans(spark, scans_path, store_path)
    table = results.index_items(spark, store_path)
    rows_before = rows(table.read())

    with crash_before_commit("index_items"), pytest.raises(Stopped):
        stores.expire_scans(spark, store_path, scans_path, "2025-04-01")
    assert rows(table.read()) == rows_before

    changes_df = stores.expire_scans(
        spark, store_path, scans_path, "2025-04-01"
    ).filter("index_name = 'digests_by_plate'")
    expected = [("OLD", 0, "d1", None), ("P", 0, "d2", 1), ("P", 1, "d1", 0)]
    assert rows(changes_df.drop("index_name", "confidence")) == expected
    assert rows(
        spark.read.parquet(table.path).drop("part").select(*table.read().columns)
    ) == rows(table.read())
    stores.expire_scans(spark, store_path, scans_path, "2025-04-01")
    assert table.manifest().version == 2


def indexed(spark, folder, scan_rows):
    scans_path = write_parquet(folder / "log.parquet", scan_rows, schemas.SCANS_SCHEMA)
    store_path = str(folder / "store")
    stores.merge_scans(spark, scans_path, store_path)
    return store_path, scans_path


def test_expiry_flags_and_ranks_stored_items_without_recomputation(
    spark, tmp_path, as_if_large
):
    scan_rows = [
        make_scan(n, *((f"P{n}-{k}", 90) for k in range(10)), uploaded_at=at(days=n))
        for n in range(50)
    ]
    store_path, scans_path = indexed(spark, tmp_path, scan_rows)

    with stages_of(spark) as stages:
        changes = rows(
            stores.expire_scans(spark, store_path, scans_path, at(days=5).isoformat())
        )
    assert (len(changes), sum(new_pos is None for *_, new_pos in changes)) == (
        2000,
        200,
    )
    # Flagging, refreshing and rewriting the items take one pass each; assigning list positions takes five.
    assert sum(stage.inputRecords() for stage in stages) < 9 * len(changes)


def test_expiry_handles_duplicate_scans_null_timestamps_and_unindexed_scans(
    spark, tmp_path, either_size
):
    def make_photo_scan(seq, *candidates, **kwargs):
        return make_scan(seq, *candidates, digest="d", **kwargs)

    scan_rows = [
        make_photo_scan(1, ("A", 90), ("B", 90), ("", 90)),
        make_photo_scan(2, ("C", 90), uploaded_at=None),
    ] * 2
    scan_rows += [
        make_photo_scan(3, ("A", 90), ("B", 95), uploaded_at=at(days=2)),
        make_photo_scan(4, text="unreadable"),
    ]
    store_path, _ = indexed(spark, tmp_path, scan_rows)
    unindexed_scan = make_photo_scan(5, ("NEW", 90), uploaded_at=at(days=2))
    scans_path = write_parquet(
        tmp_path / "longer.parquet", [*scan_rows, unindexed_scan], schemas.SCANS_SCHEMA
    )

    changes = rows(stores.expire_scans(spark, store_path, scans_path, "2025-04-01"))
    assert [row[2:] for row in changes if row[0] == "plates_by_digest"] == [
        (0, "B", 95, 0),
        (1, "C", 90, 2),
        (2, "", 90, None),
        (3, "B", 90, None),
        (4, "A", 90, 1),
    ]
    assert {row[1]: row[-1] for row in changes if row[0] == "digests_by_plate"} == {
        "": None,
        "A": 0,
        "B": 0,
        "C": 0,
    }

    unchanged = [
        (name, key, new_pos, entry, confidence, new_pos)
        for name, key, _, entry, confidence, new_pos in changes
    ]
    rerun_df = stores.expire_scans(spark, store_path, scans_path, "2025-04-01")
    assert_same_rows(rows(rerun_df), [row for row in unchanged if row[-1] is not None])


def test_slices_are_end_inclusive_and_support_negative_indices(spark, lists):
    expected = {
        (0, -1): "cba",
        (0, 1): "cb",
        (-5, 0): "c",
        (-2, 2**31 - 1): "ba",
        (2, 1): "",
        (3, 9): "",
        (-9, -4): "",
    }
    request_rows = make_request_rows(
        *(("names_by_plate", "P1", *bounds) for bounds in [*expected, (None, None)])
    )

    actual = dict.fromkeys(expected, "")
    for _, _, start, end, _, entry, _ in rows(
        requests.get_slices(
            lists, make_df(spark, request_rows, schemas.INDEX_REQUESTS_SCHEMA)
        )
    ):
        actual[start, end] += entry[0]
    assert actual == expected


def test_incremental_merge_handles_overlap_and_is_atomic_and_idempotent(
    spark, scans, tmp_path
):
    index_path = str(tmp_path / "photos")
    stored = rows(
        jobs.merge_index_increment(
            spark, scans, index_path, where="seq IN (2, 3)"
        ).drop("action")
    )

    with crash_before_commit("index"), pytest.raises(Stopped):
        jobs.merge_index_increment(spark, scans, index_path)
    assert rows(PhotoIndex(spark, index_path).read()) == stored

    merged = rows(jobs.merge_index_increment(spark, scans, index_path))
    assert merged == [
        ("P1", "d1", 1, 2, 90.0, "updated"),
        ("P1", "d2", 2, 1, 95.0, "kept"),
        ("P2", "d1", 1, 2, 86.0, "updated"),
        ("P3", "d3", 4, 1, 88.0, "inserted"),
    ]
    assert rows(jobs.merge_index_increment(spark, scans, index_path)) == [
        (*row[:-1], "kept") for row in merged
    ]
