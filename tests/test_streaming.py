"""Streaming jobs must converge to the batch result regardless of micro-batch boundaries and restarts."""

import hashlib
import json
import os
import random
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from citeplate import schemas
from citeplate.citations.locality import with_percentage
from citeplate.jobs.photos import publish_photo_folder, retry_failed_photos
from citeplate.jobs.stores import answer_live_lookups
from citeplate.photos.direct_sender import DirectSender
from citeplate.photos.recognizers import CommandRecognizer, embedded_report
from citeplate.photos.uploads import FIRST_DIRECT_SEQ, with_sender
from citeplate.plans import streams as expected
from citeplate.plans.indexes import INDEX_LOOKUP_SQL
from citeplate.plates.indexes import assign_list_positions
from citeplate.sources.tables import table_path
from citeplate.streaming import photos, results, scans, totals
from citeplate.streaming.runner import await_queries
from tests import builders as build
from tests.support import Stopped, assert_matches_sql, rows, crash_before_commit

N_ARRIVALS = 3


class Folders(NamedTuple):
    store: str
    restart: str


@pytest.fixture
def folders(tmp_path):
    return Folders(str(tmp_path / "store"), str(tmp_path / "restart"))


@pytest.fixture
def arrive(odd_data, tmp_path):
    """Return a function that writes a random third of a table to a source directory and returns that directory."""

    def write_batch(table_name, batch_index):
        table = pq.read_table(table_path(odd_data, table_name))
        shuffled = random.Random(table_name).sample(range(len(table)), len(table))
        (tmp_path / table_name).mkdir(exist_ok=True)
        pq.write_table(
            table.take(shuffled[batch_index::N_ARRIVALS]),
            tmp_path / table_name / f"{batch_index}.parquet",
        )
        return str(tmp_path / table_name)

    return write_batch


def remove_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(commit.name) for commit in Path(checkpoint_dir, "commits").glob("[0-9]*")
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        Path(checkpoint_dir, "commits", filename).unlink()


def run_with_restarts(start_stream, checkpoint_dir):
    """Run ``start_stream(batch_index)`` for each input batch, replaying the previous micro-batch on each restart."""
    for batch_index in range(N_ARRIVALS):
        if batch_index:
            remove_last_commit(checkpoint_dir)
        await_queries(start_stream(batch_index))


def test_indexes_match_batch_result_and_serve_lookups(
    spark, odd_data, arrive, folders, tmp_path
):
    run_with_restarts(
        lambda i: scans.stream_index_append(spark, arrive("scans", i), *folders),
        folders.restart,
    )
    index_df = assign_list_positions(results.index_items(spark, folders.store).read())
    assert_matches_sql(index_df, odd_data, expected.STREAM_INDEX_APPEND_SQL)

    lookup_df = answer_live_lookups(
        spark,
        folders.store,
        table_path(odd_data, "index_requests"),
        str(tmp_path / "out"),
    )
    assert_matches_sql(lookup_df, odd_data, INDEX_LOOKUP_SQL)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            scans.stream_hourly_scan_counts,
            results.hourly_counts,
            expected.STREAM_HOURLY_SCAN_COUNTS_SQL,
        ),
        (scans.stream_plate_visits, results.visits, expected.STREAM_PLATE_VISITS_SQL),
    ],
    ids=["hourly counts", "visits"],
)
def test_late_scans_are_never_dropped(
    spark, odd_data, arrive, folders, job, table, sql
):
    run_with_restarts(
        lambda i: job(spark, arrive("scans", i), *folders), folders.restart
    )
    assert_matches_sql(table(spark, folders.store).read(), odd_data, sql)


def test_watches_match_photos_regardless_of_arrival_order(
    spark, odd_data, arrive, folders
):
    def start_stream(i):
        return scans.stream_plate_watch(
            spark, arrive("scans", i), arrive("index_requests", i), *folders
        )

    run_with_restarts(start_stream, folders.restart)
    assert_matches_sql(
        results.alerts(spark, folders.store).read(),
        odd_data,
        expected.STREAM_PLATE_WATCH_SQL,
    )


def test_citations_are_counted_exactly_once(spark, odd_data, arrive, folders):
    def start_stream(i):
        citations_dir = arrive("citations", i)
        return totals.stream_same_state_percent(
            spark, table_path(odd_data, "patents"), citations_dir, *folders
        )

    run_with_restarts(start_stream, folders.restart)
    percentages_df = with_percentage(results.state_counts(spark, folders.store).read())
    assert_matches_sql(percentages_df, odd_data, expected.STREAM_SAME_STATE_PERCENT_SQL)


def test_new_text_files_update_totals_and_quarantine(spark, tmp_path, folders):
    lookup_path = build.write_text_files(
        tmp_path / "side", {"amounts": ["a,1", "a,10", "broken"]}
    )
    batches = [["a,1", "b,2"], ["a,1", "a,x"], ["c,3", "a,1"]]

    def start_stream(i):
        records_dir = build.write_text_files(
            tmp_path / "records", {f"f{i}": batches[i]}
        )
        return totals.stream_lookup_adjusted_sum(
            spark, records_dir, lookup_path, *folders
        )

    run_with_restarts(start_stream, folders.restart)
    assert rows(results.adjusted_totals(spark, folders.store).read()) == [
        ("a", 3, 33),
        ("b", 1, 2),
        ("c", 1, 3),
    ]
    assert rows(results.rejected_records(spark, folders.store).read()) == [
        ("f1", "a,x", "bad value")
    ]
    assert rows(results.rejected_listings(spark, folders.store).read()) == [
        ("amounts", "broken", "bad amount")
    ]


def test_late_scan_merges_two_visits_in_running_query(spark, tmp_path, folders):
    def write_scan(seq, minutes):
        row = build.make_scan(
            seq, ("A", 90), ("A", 90 + seq), taken_at=build.at(minutes=minutes)
        )
        Path(
            build.write_parquet(tmp_path / "scans/_draft", [row], schemas.SCANS_SCHEMA)
        ).rename(tmp_path / f"scans/{seq}")

    write_scan(1, 0)
    write_scan(2, 60)
    [query] = scans.stream_plate_visits(
        spark, str(tmp_path / "scans"), *folders, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert results.visits(spark, folders.store).read().count() == 2
        write_scan(3, 30)
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(results.visits(spark, folders.store).read()) == [
        ("A", build.START_TIME, build.at(minutes=60), 3, 93.0)
    ]


def test_subscriber_catches_up_after_downtime(spark, odd_data, arrive, folders):
    def subscribe(name, batch_index):
        return scans.stream_subscriber(
            spark, name, arrive("scans", batch_index), *folders
        )

    store_dir, checkpoint_dir = folders
    await_queries(subscribe("geotags", 0))
    run_with_restarts(lambda i: subscribe("plates", i), f"{checkpoint_dir}/plates")
    assert (
        spark.read.parquet(f"{store_dir}/geotags").count()
        < spark.read.parquet(f"{store_dir}/plates").count()
    )

    await_queries(subscribe("geotags", N_ARRIVALS - 1))
    combined_df = spark.read.parquet(f"{store_dir}/plates").union(
        spark.read.parquet(f"{store_dir}/geotags")
    )
    assert_matches_sql(combined_df, odd_data, expected.STREAM_FANOUT_SUBSCRIBERS_SQL)


def test_each_upload_is_published_with_receipt_or_rejected_exactly_once(
    spark, odd_data, arrive, tmp_path, folders
):
    (store_dir, checkpoint_dir), landing_dir = folders, str(tmp_path / "landing")

    def start_stream(i):
        return photos.stream_upload_publish(
            spark, arrive("uploads", i), landing_dir, *folders
        )

    run_with_restarts(start_stream, f"{checkpoint_dir}/landing")
    messages_df = spark.read.parquet(landing_dir).selectExpr(
        "seq", "filename", "digest", "bigint(length(content)) AS n_bytes"
    )
    assert_matches_sql(messages_df, odd_data, expected.STREAM_UPLOAD_PUBLISH_SQL)
    receipts = [
        json.loads(line) for (line,) in rows(spark.read.text(f"{store_dir}/receipts"))
    ]
    assert receipts == [
        {"digest": digest} for (digest,) in rows(messages_df.select("digest"))
    ]
    processed_df = messages_df.select("seq").union(
        spark.read.parquet(f"{store_dir}/rejected").select("seq")
    )
    assert rows(processed_df) == rows(
        spark.read.parquet(table_path(odd_data, "uploads")).select("seq")
    )


def test_hidden_empty_and_old_files_are_published_exactly_once_across_restarts(
    spark, tmp_path, folders
):
    photo_dir = tmp_path / "photos"
    landing_dir = str(tmp_path / "landing")
    (photo_dir / "a folder").mkdir(parents=True)
    batches = [
        {"_DSC0001.JPG": b"abc", "empty": b""},
        {".x.jpg": b"abc"},
        {"photo 2": b"de"},
    ]

    def start_stream(i):
        for name, content in batches[i].items():
            (photo_dir / name).write_bytes(content)
            # Backdate the file, since a copied photo can keep its capture time as its mtime.
            os.utime(photo_dir / name, (10**9 - i, 10**9 - i))
        return photos.stream_folder_publish(
            spark, str(photo_dir), landing_dir, folders.restart
        )

    run_with_restarts(start_stream, folders.restart)
    files = [
        (name, hashlib.md5(content).hexdigest(), content)
        for batch in batches
        for name, content in batch.items()
    ]
    assert [message[1:] for message in rows(spark.read.parquet(landing_dir))] == files


def test_files_matching_unfinished_pattern_are_skipped_and_recorded(
    spark, tmp_path, folders
):
    photo_dir = build.write_text_files(tmp_path / "photos", {"a": [], "b.part": []})
    landing_dir = str(tmp_path / "landing")
    await_queries(
        photos.stream_folder_publish(
            spark, photo_dir, landing_dir, folders.restart, unfinished=r"\.part$"
        )
    )

    assert rows(spark.read.parquet(landing_dir).select("filename")) == [("a",)]
    assert rows(DirectSender(spark, landing_dir).skipped.read().select("filename")) == [
        ("b.part",)
    ]


@pytest.mark.parametrize(
    "step", ["photos.direct_sender.append_once", "sources.filesystem.move_into"]
)
def test_interrupted_publish_resumes_with_unique_sequence_numbers(
    spark, tmp_path, monkeypatch, step
):
    monkeypatch.setattr("citeplate.sources.folders.PATHS_PER_PAGE", 20)
    photo_dir = build.write_text_files(
        tmp_path / "photos", {f"{n:02}": [] for n in range(50)}
    )
    sender = DirectSender(spark, str(tmp_path / "landing"))
    with patch(f"citeplate.{step}", side_effect=Stopped), pytest.raises(Stopped):
        sender.publish_new(photo_dir)
    sender.publish_new(photo_dir)

    published_df = spark.read.parquet(str(tmp_path / "landing")).select(
        "seq", "filename"
    )
    assert rows(published_df) == [(FIRST_DIRECT_SEQ + n, f"{n:02}") for n in range(50)]


def test_single_worker_consumes_upload_stream_and_both_folder_senders(
    spark, tmp_path, folders
):
    def recognizer(content):
        return json.dumps(
            {
                "results": [
                    {"candidates": [{"plate": content[:2].hex(), "confidence": 90}]}
                ]
            }
        )

    landing_dir = str(tmp_path / "landing")
    publish_photo_folder(
        spark,
        build.write_text_files(tmp_path / "old", {"a.txt": ["text"]}),
        landing_dir,
    )
    build.write_parquet(
        tmp_path / "uploads/first",
        [(7, None, "b c.png", build.PNG)],
        schemas.UPLOADS_SCHEMA,
    )
    sources = str(tmp_path / "uploads"), build.write_text_files(
        tmp_path / "new", {"_d.bmp": ["BM"]}
    )
    for _ in range(2):
        await_queries(
            photos.stream_photo_service(
                spark, *sources, landing_dir, *folders, recognizer, more_formats=True
            )
        )

    log_df = with_sender(results.worker_log(spark, folders.store).read())
    assert rows(log_df.select("sender", "source_key", "status")) == [
        ("folder", "_d.bmp", "ok"),
        ("folder", "a.txt", "not_image"),
        ("web", "7", "ok"),
    ]
    sightings_df = results.sightings(spark, folders.store).read()
    assert rows(sightings_df.select("filename", "plate")) == [
        ("_d.bmp", "424d"),
        ("b_c.png", "8950"),
    ]


def test_missing_recognizer_consumes_no_messages_and_failed_photos_are_retried(
    spark, tmp_path, folders
):
    def flaky_recognizer(content):
        if b"LATE" in content:
            raise TimeoutError("no answer")
        return embedded_report(content)

    contents = [
        build.jpeg(comment=build.report([(plate, 90)])) for plate in ("EARLY", "LATE")
    ] + [build.PNG]
    messages = [
        (seq, f"{seq}.jpg", f"d{seq}", content) for seq, content in enumerate(contents)
    ]
    landing_dir = str(
        Path(
            build.write_parquet(
                tmp_path / "landing/first", messages, schemas.MESSAGES_SCHEMA
            )
        ).parent
    )
    worker_log = results.worker_log(spark, folders.store)
    missing_recognizer = CommandRecognizer(("no-such-program",))

    with pytest.raises(StreamingQueryException, match="can't be started"):
        await_queries(
            photos.stream_photo_worker(spark, landing_dir, *folders, missing_recognizer)
        )
    assert worker_log.manifest().version == 0
    await_queries(
        photos.stream_photo_worker(spark, landing_dir, *folders, flaky_recognizer)
    )
    with pytest.raises(PySparkException, match="can't be started"):
        retry_failed_photos(spark, landing_dir, folders.store, missing_recognizer)
    assert rows(worker_log.read().select("seq", "status")) == [
        (0, "ok"),
        (1, "failed"),
        (2, "failed"),
    ]

    with crash_before_commit("sightings"), pytest.raises(Stopped):
        retry_failed_photos(spark, landing_dir, folders.store, embedded_report)
    assert rows(
        retry_failed_photos(spark, landing_dir, folders.store, embedded_report).select(
            "seq"
        )
    ) == [(2,)]
    permanent_error = "ValueError: only a JPEG can hold a report"
    expected_log = [(0, "ok", None), (1, "ok", None), (2, "failed", permanent_error)]
    assert rows(worker_log.read().select("seq", "status", "error")) == expected_log
    assert rows(
        results.sightings(spark, folders.store).read().select("seq", "plate")
    ) == [(0, "EARLY"), (1, "LATE")]


def test_worker_handles_invalid_files_late_messages_and_crash_between_writes(
    spark, tmp_path, folders
):
    exif_segment = build.make_exif_segment(
        gps_tags=build.make_gps_directory(*build.gps(1.5, -2))
    )
    photo = build.jpeg(
        exif_segment, comment=build.report([("A", 90), ("B", 90), ("A", 90)])
    )

    def publish_and_process(batch_name, *messages):
        build.write_parquet(
            tmp_path / "landing" / batch_name, messages, schemas.MESSAGES_SCHEMA
        )
        await_queries(
            photos.stream_photo_worker(
                spark, str(tmp_path / "landing"), *folders, embedded_report
            )
        )

    with crash_before_commit("sightings"), pytest.raises(StreamingQueryException):
        publish_and_process(
            "first",
            (5, "a.jpg", "d1", photo),
            (6, "b.jpg", "d1", photo),
            (7, "c.txt", "d2", b"text"),
        )
    publish_and_process(
        "second", (1, "a.jpg", "d1", photo), (8, "d.png", "d3", build.PNG)
    )

    assert rows(results.sightings(spark, folders.store).read()) == [
        (1, 0, "a.jpg", "d1", "A", 90.0),
        (1, 1, "a.jpg", "d1", "B", 90.0),
        (6, 0, "b.jpg", "d1", "A", 90.0),
        (6, 1, "b.jpg", "d1", "B", 90.0),
    ]
    assert rows(
        results.worker_log(spark, folders.store)
        .read()
        .select("seq", "status", "geotag")
    ) == [
        *((seq, "ok", ("ok", 1.5, -2.0)) for seq in (1, 5, 6)),
        (7, "not_image", ("error", None, None)),
        (8, "failed", ("error", None, None)),
    ]
