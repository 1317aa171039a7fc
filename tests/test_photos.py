"""Tests for EXIF parsing, geotagging, plate recognition and indexing. Photos are synthetic, many corrupt by design."""

import hashlib
import json
import re
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from citeplate import schemas
from citeplate.jobs import indexes as index_jobs
from citeplate.jobs import photos as jobs
from citeplate.photos.exif import read_camera
from citeplate.photos.jpeg import DamagedFile, parse_exif_tags
from citeplate.photos.recognizers import CommandRecognizer, embedded_report
from citeplate.plans import common_sql as sql
from citeplate.plans import photos as plans
from citeplate.plans import streams
from citeplate.plates import places
from tests import builders as build
from tests.builders import (
    BYTE,
    FRACTION,
    LONG,
    PNG,
    SHORT,
    SIGNED_FRACTION,
    TEXT,
    make_exif_segment,
    jpeg,
    report,
    make_jpeg_segment,
)
from tests.support import assert_same_rows, connect, rows

LATITUDE = [(40, 1), (26, 1), (4614, 100)]
LONGITUDE = [(79, 1), (58, 1), (5520, 100)]
EXIF_TAGS = {
    "main": [
        (271, TEXT, " Acme \0hidden"),
        (274, SHORT, [1]),
        (274, SHORT, [6]),
        (64123, LONG, [7, 2**32 - 1]),
    ],
    "exif": [(33434, FRACTION, [(10, 0)]), (37380, SIGNED_FRACTION, [(-1, 3)])],
    "gps_tags": [
        (0, BYTE, [2, 3, 0, 0]),
        (1, TEXT, ""),
        (2, FRACTION, LATITUDE),
        (99, SHORT, []),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a job over uploads with the given contents or (name, content) pairs, numbered from 0."""

    def run_job(job, files, *options):
        named_files = [
            file if isinstance(file, tuple) else ("a.jpg", file) for file in files
        ]
        uploads = [
            (seq, None, name, content)
            for seq, (name, content) in enumerate(named_files)
        ]
        input_path = build.write_parquet(
            tmp_path / "in.parquet", uploads, schemas.UPLOADS_SCHEMA
        )
        return job(spark, input_path, str(tmp_path / "out"), *options)

    return run_job


def make_geotagged_jpeg(*gps_fields, **options):
    return jpeg(
        make_exif_segment(gps_tags=build.make_gps_directory(*gps_fields), **options)
    )


@pytest.mark.parametrize("order", "<>")
def test_exif_tags_round_trip_in_both_byte_orders(run, order):
    decoy = make_jpeg_segment(
        0xE1, b"other" + make_exif_segment([(271, TEXT, "Decoy")])
    )
    photo = jpeg(
        decoy,
        b"\xff",
        make_exif_segment(**EXIF_TAGS, order=order),
        make_exif_segment([(272, TEXT, "Second")]),
    )

    assert [row[1:] for row in rows(run(jobs.extract_exif, [photo[:-9]]))] == [
        ("gps", 0, "GPSVersionID", "2 3 0 0"),
        ("gps", 1, "GPSLatitudeRef", ""),
        ("gps", 2, "GPSLatitude", "40/1 26/1 4614/100"),
        ("gps", 99, "99", ""),
        ("main", 271, "Make", " Acme "),
        ("main", 274, "Orientation", "6"),
        ("main", 33434, "ExposureTime", "10/0"),
        ("main", 37380, "ExposureBiasValue", "-1/3"),
        ("main", 64123, "64123", "7 4294967295"),
    ]


def test_corrupt_segments_yield_no_tags_and_are_rejected(spark, run, tmp_path):
    bad_offset_photo = jpeg(
        make_exif_segment([(271, TEXT, "Acme"), (34853, LONG, [9999])])
    )
    files = [
        jpeg(make_exif_segment(**EXIF_TAGS))[:40],
        bad_offset_photo,
        jpeg(make_jpeg_segment(0xE1, b"Exif\0\0??")),
        jpeg(),
        PNG,
        b"",
    ]

    assert rows(run(jobs.extract_exif, files)) == []
    assert rows(
        spark.read.parquet(str(tmp_path / "out/rejected")).select("seq", "damage")
    ) == [
        (0, "the segment is cut short"),
        (1, "the segment points outside itself"),
        (2, "the segment has no byte order"),
    ]


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.dictionaries(st.integers(2, 220), st.integers(0, 255), max_size=6),
    st.integers(0, 400),
)
def test_corrupt_input_raises_only_damaged_file(mutations, length):
    photo = bytearray(jpeg(make_exif_segment(**EXIF_TAGS)))
    for offset, value in mutations.items():
        photo[offset] = value
    try:
        main, gps, _ = parse_exif_tags(bytes(photo[:length]))
    except DamagedFile:
        return
    assert all(isinstance(tag.text(), str) for tag in [*main.values(), *gps.values()])
    assert read_camera(bytes(photo[:length]))[-1] is None


def test_unknown_tag_type_is_reported_and_other_tags_are_parsed(spark, run, tmp_path):
    photo = jpeg(make_exif_segment([(271, TEXT, "Acme"), (300, 99, [1])]))
    assert rows(run(jobs.extract_exif, [photo]).select("tag_name")) == [("Make",)]
    rejected = spark.read.parquet(str(tmp_path / "out/rejected")).select("damage")
    assert rows(rejected) == [("tags of unknown type were skipped: 300",)]


def test_geotagging_distinguishes_missing_gps_from_unreadable_files(run):
    cases = [
        (make_geotagged_jpeg(LATITUDE, "N", LONGITUDE, "W"), "ok", 40.44615, -79.982),
        (
            make_geotagged_jpeg([*LATITUDE, (1, 0)], "n", LONGITUDE, "E", order=">")[
                :-12
            ],
            "ok",
            -40.44615,
            79.982,
        ),
        (jpeg(), "no_gps"),
        (jpeg(make_exif_segment([(271, TEXT, "Acme")])), "no_gps"),
        (make_geotagged_jpeg(LATITUDE, "", LONGITUDE, "W"), "no_gps"),
        (make_geotagged_jpeg([], "N", LONGITUDE, "W"), "no_gps"),
        (make_geotagged_jpeg(LATITUDE[:1], "N", None, "W"), "no_gps"),
        (make_geotagged_jpeg(LATITUDE[:2], "N", LONGITUDE, "W"), "error"),
        (make_geotagged_jpeg(LATITUDE, "N", [(1, 0), (0, 1), (0, 1)], "W"), "error"),
        (make_geotagged_jpeg(LATITUDE, "N", LONGITUDE, "W")[:60], "error"),
        (PNG, "error"),
        (b"", "error"),
    ]
    expected = [
        (seq, *outcome, None, None)[:4] for seq, (_, *outcome) in enumerate(cases)
    ]
    assert_same_rows(
        rows(run(jobs.geotag_photos, [case[0] for case in cases])), expected
    )


def test_recognition_failures_include_error_reason(run):
    decoy = make_jpeg_segment(
        0xE2, make_jpeg_segment(0xFE, report([("DECOY", 99)]).encode())
    )
    files = [
        jpeg(
            decoy,
            make_jpeg_segment(0xFE, report([("A", 90), ("B", 60), ("C", 70)]).encode()),
            comment="second",
        ),
        jpeg(comment="{}"),
        jpeg(comment="[]"),
        jpeg(decoy),
        jpeg(comment=report([("A", 90)]))[:20],
        PNG,
        b"%PDF",
    ]
    assert [
        row[1:] for row in rows(run(jobs.recognize_plates, files, embedded_report, 70))
    ] == [
        ("ok", [("A", 90.0), ("C", 70.0)], None),
        ("ok", [], None),
        ("failed", [], "the report is not a JSON object"),
        ("failed", [], "ValueError: the photo has no comment segment"),
        ("failed", [], "DamagedFile: the segment is cut short"),
        ("failed", [], "ValueError: only a JPEG can hold a report"),
        ("not_image", [], None),
    ]


def test_recognizer_is_called_only_on_accepted_images_once_each(run, tmp_path):
    call_log_path = str(tmp_path / "calls")

    def spy_recognizer(content):
        with open(call_log_path, "ab") as log:
            log.write(content[-1:])
        return '{"results": [{"candidates": [{"plate": "A", "confidence": 99}]}]}'

    files = [
        ("a.png", PNG + b"1"),
        ("b.txt", PNG + b"2"),
        ("c.exe", PNG + b"3"),
        ("d.png", b"text 4"),
    ]
    assert run(jobs.index_photos, files, spy_recognizer).count() == 8
    assert sorted((tmp_path / "calls").read_text()) == ["1", "2"]


def test_non_string_recognizer_output_fails_only_that_photo(run):
    results = run(
        jobs.recognize_plates,
        [PNG, jpeg()],
        lambda content: 7 if content[:1] == b"\x89" else "{}",
    )
    assert [row[1] for row in rows(results)] == ["failed", "ok"]


def test_command_recognizer_reports_are_archived_as_scan_log(spark, run, tmp_path):
    # Stub recognizer that reports the image's byte length as the plate and fails on PNG files.
    program = f"""
import sys
image = sys.stdin.buffer.read()
sys.exit("no PNG support") if image.startswith(b"\\x89") else print({report([("%d", 90)])!r} % len(image))
"""
    archive = run(
        jobs.archive_reports,
        [jpeg(), PNG, b"text"],
        CommandRecognizer((sys.executable, "-c", program)),
    )

    assert rows(archive.select("seq", "error")) == [
        (0, None),
        (1, "RuntimeError: exit status 1: no PNG support"),
    ]
    sightings = index_jobs.extract_sightings(
        spark, str(tmp_path / "out/reports"), str(tmp_path / "sightings")
    )
    assert rows(sightings) == [
        (0, 0, "a.jpg", hashlib.md5(jpeg()).hexdigest(), str(len(jpeg())), 90.0)
    ]


def test_hanging_recognizer_command_times_out(run):
    recognizer = CommandRecognizer(
        (sys.executable, "-c", "import time; time.sleep(60)"), timeout_seconds=0.2
    )
    [(_, status, _, error)] = rows(run(jobs.recognize_plates, [PNG], recognizer))
    assert (status, error.split(":")[0]) == ("failed", "TimeoutExpired")


def test_indexing_quarantines_rejected_uploads_and_writes_four_indexes(
    spark, run, tmp_path
):
    photo = jpeg(comment=report([("P1", 90)]))
    run(
        jobs.index_photos,
        [("../my car.jpg", photo), ("a.JPG", photo), (None, photo), ("b.png", PNG)],
        embedded_report,
    )

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/out/{name}")

    assert rows(read_output("rejected").select("seq", "reason")) == [
        (1, "ending not allowed"),
        (2, "no name"),
    ]
    assert rows(read_output("recognitions").select("seq", "status")) == [
        (0, "ok"),
        (3, "failed"),
    ]
    assert len(list((tmp_path / "out/indexes").glob("index_name=*"))) == 4
    assert rows(read_output("indexes/index_name=names_by_plate")) == [
        ("P1", 0, "my_car.jpg", None, 0)
    ]


def test_publish_photo_folder_appends_files_without_validation(spark, tmp_path):
    for folder, name, content in (("one", "a b.EXE", b"abc"), ("two", "empty", b"")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / name).write_bytes(content)
        landing = jobs.publish_photo_folder(
            spark, str(tmp_path / folder), str(tmp_path / "landing")
        )

    assert [row[1:] for row in rows(landing)] == [
        ("a b.EXE", hashlib.md5(b"abc").hexdigest(), b"abc"),
        ("empty", hashlib.md5(b"").hexdigest(), b""),
    ]


def find_plates_by_text_search(content):
    """Return the plates in a sample photo by searching for the report text instead of parsing JPEG segments."""
    start = content.find(b"\xff\xfe", max(0, content.find(b'{"') - 4))
    try:
        text = content[
            start + 4 : start + 2 + int.from_bytes(content[start + 2 : start + 4])
        ]
        candidates = json.loads(text)["results"][0]["candidates"]
        return [
            (c["plate"], float(c["confidence"]))
            for c in candidates
            if c.get("confidence", 0) >= 85
        ]
    except (ValueError, LookupError, TypeError):
        return []


@pytest.fixture(scope="module")
def sample_sightings(sample_data):
    messages = connect(sample_data).sql(
        f"SELECT seq, filename, digest, content FROM ({sql.MESSAGES}) ORDER BY seq"
    )
    return [
        (seq, pos, filename, digest, *candidate)
        for seq, filename, digest, content in messages.fetchall()
        for pos, candidate in enumerate(find_plates_by_text_search(content))
    ]


def test_sample_photo_recognition_matches_text_search(spark, sample_data):
    uploads = connect(sample_data).sql("SELECT seq, content FROM uploads").fetchall()
    actual = rows(plans.recognize_plates(spark, sample_data).drop("status"))
    assert_same_rows(
        actual, [(seq, find_plates_by_text_search(content)) for seq, content in uploads]
    )


def test_sample_indexes_match_sequential_reference(
    spark, sample_data, sample_sightings
):
    index = {}
    for _, _, filename, digest, plate, confidence in sample_sightings:
        for key, item in (
            (("plates_by_digest", digest), (plate, confidence)),
            (("plates_by_name", filename), (plate, confidence)),
            (("digests_by_plate", plate), (digest, None)),
            (("names_by_plate", plate), (filename, None)),
        ):
            if item not in index.setdefault(key, []):
                index[key].insert(0, item)

    expected = [
        (*key, position, *item)
        for key, items in index.items()
        for position, item in enumerate(items)
    ]
    assert_same_rows(rows(plans.photo_plate_index(spark, sample_data)), expected)


def test_stream_worker_deduplicates_sightings_keeping_first(
    spark, sample_data, sample_sightings
):
    first_by_key = {sighting[2:]: sighting for sighting in reversed(sample_sightings)}
    assert_same_rows(
        rows(streams.stream_photo_worker(spark, sample_data)), first_by_key.values()
    )


def test_sample_geotags_match_extracted_exif_tags(spark, sample_data):
    tags = {
        (seq, name): value
        for seq, _, _, name, value in rows(plans.extract_exif(spark, sample_data))
    }

    def parse_degrees(seq, name, positive_ref):
        numbers = [
            int(number) for number in re.findall(r"\d+", tags.get((seq, name), ""))
        ][:6]
        if len(numbers) < 6 or 0 in numbers[1::2] or not tags.get((seq, f"{name}Ref")):
            return None
        magnitude = sum(numbers[2 * n] / numbers[2 * n + 1] / 60**n for n in range(3))
        return magnitude if tags[seq, f"{name}Ref"] == positive_ref else -magnitude

    expected = {
        (
            seq,
            parse_degrees(seq, "GPSLatitude", "N"),
            parse_degrees(seq, "GPSLongitude", "E"),
        )
        for seq, _ in tags
    }
    geotagged = (
        plans.photo_geotags(spark, sample_data).filter("status = 'ok'").drop("status")
    )
    assert_same_rows(rows(geotagged), [row for row in expected if None not in row])
    assert not geotagged.isEmpty()


def test_stream_worker_log_matches_batch_results_for_accepted_uploads(spark, odd_data):
    accepted = (
        connect(odd_data)
        .sql(f"SELECT seq, filename, digest FROM ({sql.MESSAGES})")
        .fetchall()
    )
    status_by_seq = dict(rows(plans.recognize_plates(spark, odd_data).drop("plates")))

    log_entries = streams.stream_consume(spark, odd_data).select(
        "seq", "filename", "digest", "status"
    )
    assert_same_rows(
        rows(log_entries),
        [(*message, status_by_seq[message[0]]) for message in accepted],
    )


@pytest.mark.parametrize("job", [jobs.index_photos, jobs.archive_reports])
def test_missing_recognizer_executable_fails_job(run, job):
    with pytest.raises(PySparkException, match="no-such-program can't be started"):
        run(job, [jpeg()], CommandRecognizer(("no-such-program",)))


def test_uploads_produce_scan_log_usable_for_tracks(run):
    def make_photo(timestamp, gps_fields, **options):
        return jpeg(
            make_exif_segment(
                exif=[(36867, TEXT, timestamp)],
                gps_tags=build.make_gps_directory(*gps_fields),
            ),
            **options,
        )

    plate_report = report([("P1", 90)])
    files = [
        make_photo("2025:03:30 00:00:00", build.gps(0, 1), comment=plate_report),
        make_photo("2025:03:30 01:00:00", build.gps(0, 2), comment=plate_report),
        make_photo("2025:02:30 00:00:00", ([(1, 0)], "", None, None)),
        jpeg(make_jpeg_segment(0xE1, b"Exif\0\0??"), comment="not JSON"),
        b"text",
        ("refused.exe", b""),
    ]
    scan_log = run(jobs.write_scan_log, files, embedded_report)

    assert rows(scan_log.select("seq", "report", "taken_at", "gps")) == [
        (0, plate_report, build.START_TIME, build.gps(0, 1)),
        (1, plate_report, build.at(hours=1), build.gps(0, 2)),
        (2, None, None, ([(1, 0)], "", None, None)),
        (3, "not JSON", None, None),
        (4, None, None, None),
    ]
    assert rows(places.tracks(scan_log).select("plate", "lon")) == [
        ("P1", 1.0),
        ("P1", 2.0),
    ]
