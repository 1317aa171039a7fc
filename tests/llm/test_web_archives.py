"""Tests for ARC to WARC conversion. Captures are synthetic, and some files are intentionally corrupt."""

import base64
import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeplate.llm import arc, warc, web_archives
from citeplate.session import session_settings
from tests.support import rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
ABC_DIGEST = "VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"


def make_arc_record(
    block, url="http://a.example/", date="19961104142103", version=1, length=None
):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {length or len(block)}\n".encode()
        + block
        + b"\n"
    )


def description(version=1):
    return make_arc_record(
        f"{version} 0 test\nURL IP-address Archive-date\n".encode(),
        "filedesc://old.arc",
        version=version,
    )


def read_arc_records(*parts):
    return list(arc.read(io.BytesIO(b"".join(parts))))


@settings(database=None, deadline=None)
@given(
    st.lists(st.binary() | st.just(make_arc_record(b"looks like a record"))),
    st.sampled_from([1, 2]),
)
def test_blocks_round_trip_through_arc_and_warc(blocks, version):
    captures = read_arc_records(
        description(version),
        *(make_arc_record(block, version=version) for block in blocks),
    )
    warc_bytes = b"".join(
        warc.build_capture_record("old.arc", capture) for capture in captures
    )
    records = list(warc.read(io.BytesIO(warc_bytes)))

    assert [record.block for record in records] == blocks
    assert len({record.headers["warc-record-id"] for record in records}) == len(blocks)


def test_parses_mixed_version_headers_with_spaces_and_short_dates():
    nonstandard_record = b"http://a.example/my page.html 192.0.2.1 199611041421 text/html; charset=x 1\nA\n"
    first, second = read_arc_records(
        description(),
        nonstandard_record,
        description(2),
        make_arc_record(b"B", version=2),
    )

    assert (first.url, first.date) == (
        "http://a.example/my page.html",
        datetime(1996, 11, 4, 14, 21, tzinfo=UTC),
    )
    assert (first.ip, first.content_type, first.block) == (
        "192.0.2.1",
        "text/html; charset=x",
        b"A",
    )
    assert (second.content_type, second.block) == ("text/html", b"B")


def test_reader_reports_corruption_and_resumes_at_next_record():
    parts = [
        b"noise\nmore noise\n",
        make_arc_record(b"one"),
        make_arc_record(b"too long", length=3),
        make_arc_record(b"two"),
    ]
    records = read_arc_records(
        description(),
        *parts,
        make_arc_record(b"x", date="19961341000000"),
        make_arc_record(b"cut", length=10**17),
    )
    no_header = "no header line"
    wrong_length = "wrong declared length"
    assert [record[-1] for record in records] == [
        no_header,
        b"one",
        wrong_length,
        b"two",
        no_header,
        wrong_length,
    ]
    assert read_arc_records(make_arc_record(b"one")) == [
        arc.CorruptRecord(0, "no description of a known version")
    ]


@pytest.mark.parametrize("length", [20, 100, 10**17])
def test_oversized_declared_length_does_not_drop_subsequent_records(length):
    corrupt_record = make_arc_record(b"short", length=length)
    records = read_arc_records(
        description(),
        corrupt_record,
        make_arc_record(b"one"),
        corrupt_record,
        make_arc_record(b"two\nlines"),
        make_arc_record(b"three"),
    )
    wrong_length = "wrong declared length"
    assert [record[-1] for record in records] == [
        wrong_length,
        b"one",
        wrong_length,
        b"two\nlines",
        b"three",
    ]


def test_capture_metadata_maps_to_warc_headers():
    [capture] = read_arc_records(
        description(), make_arc_record(HTTP_HEADER + b"abc", "http://a.example/a b")
    )
    [(headers, _)] = warc.read(
        io.BytesIO(warc.build_capture_record("old.arc", capture))
    )
    assert headers == {
        "warc-type": "response",
        "warc-record-id": warc.capture_id("old.arc", capture),
        "warc-date": "1996-11-04T14:21:03Z",
        "warc-target-uri": "http://a.example/a%20b",
        "warc-ip-address": "192.0.2.1",
        "warc-warcinfo-id": warc.record_id("old.arc"),
        "warc-payload-digest": f"sha1:{ABC_DIGEST}",
        "warc-block-digest": f"sha1:{warc.digest(HTTP_HEADER + b'abc')}",
        "content-type": "application/http; msgtype=response",
        "content-length": str(len(HTTP_HEADER) + 3),
    }


def test_truncated_warc_file_raises():
    with pytest.raises(ValueError, match="declared length"):
        list(warc.read(io.BytesIO(warc.serialize({}, b"payload")[:-6])))


@pytest.fixture
def crawl(tmp_path):
    v1_records = [
        description(),
        make_arc_record(HTTP_HEADER + b"abc", "http://late/", "20000101000000"),
        make_arc_record(b"data", "dns:a.example"),
    ]
    v1_records += [make_arc_record(HTTP_HEADER, "http://empty/")] * 2 + [
        make_arc_record(HTTP_HEADER + bytes(20_000_000), "http://long/")
    ]
    v2_records = [description(2)]
    v2_records += [
        make_arc_record(HTTP_HEADER + b"abc", f"http://{name}/", version=2)
        for name in ("early", "tied", "cut")
    ]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/a.arc").write_bytes(b"".join(v1_records))
    (tmp_path / "arc/_b.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))[:-30]
    )
    (tmp_path / "arc/c.arc").write_bytes(b"")
    (tmp_path / "arc/notes.txt").write_bytes(b"not an archive")
    return str(tmp_path / "arc")


def test_directory_conversion_deduplicates_payloads(
    spark, crawl, tmp_path, either_size
):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        report_df = web_archives.convert_arc(spark, crawl, str(tmp_path / "warc"))
    expected_counts = [
        (0, 0, 0, None),
        (2, 1, 1, "entry 2: broken compression"),
        (5, 2, 0, None),
    ]
    assert rows(report_df.drop("source", "path")) == expected_counts

    records_df = web_archives.read_warc(spark, str(tmp_path / "warc")).filter(
        "record_type != 'warcinfo'"
    )
    resolved_df = web_archives.resolve_revisits(records_df.drop("payload"), "url")
    reference_exprs = "original.url AS original", "headers['warc-refers-to-date']"
    assert rows(
        resolved_df.selectExpr("url", "record_type", "payload_bytes", *reference_exprs)
    ) == [
        ("dns:a.example", "resource", 4, None, None),
        ("http://early/", "response", 3, None, None),
        ("http://empty/", "response", 0, None, None),
        ("http://empty/", "revisit", 0, "http://empty/", "1996-11-04T14:21:03Z"),
        ("http://late/", "revisit", 0, "http://early/", "1996-11-04T14:21:03Z"),
        ("http://long/", "response", 20_000_000, None, None),
        ("http://tied/", "revisit", 0, "http://early/", "1996-11-04T14:21:03Z"),
    ]
    server_col = web_archives.http_header("server")
    early_df = records_df.filter("url = 'http://early/'").select(
        "payload", "payload_digest", server_col
    )
    assert rows(early_df) == [(b"abc", ABC_DIGEST, "test")]


def test_conversion_is_deterministic_and_respects_min_revisit_bytes(
    spark, crawl, tmp_path
):
    def convert(name):
        report_df = web_archives.convert_arc(
            spark, crawl, str(tmp_path / name), min_revisit_bytes=4
        )
        assert rows(report_df.select("n_revisits").distinct()) == [(0,)]
        return {file.name: file.read_bytes() for file in Path(tmp_path, name).iterdir()}

    files = convert("first")
    assert files == convert("second")
    assert (
        zlib.decompressobj(31).decompress(files["a.arc.warc.gz"]).count(b"WARC/1.1\r\n")
        == 1
    )
    with pytest.raises(FileExistsError):
        convert("first")


def test_empty_directory_produces_no_files(spark, tmp_path):
    assert (
        rows(web_archives.convert_arc(spark, str(tmp_path), str(tmp_path / "warc")))
        == []
    )
    assert rows(web_archives.read_warc(spark, str(tmp_path / "warc"))) == []


def test_reads_zero_padded_gzip_members_of_any_size(spark, tmp_path):
    # Synthetic payloads: one empty, one larger than the read buffer, and one incompressible.
    payloads = [b"", b"ab" * 2_000_000, hashlib.shake_128().digest(300_000), b"last"]
    members = [
        gzip.compress(warc.serialize({"WARC-Type": "resource"}, payload))
        for payload in payloads
    ]
    (tmp_path / "padded.warc.gz").write_bytes(
        members[0] + bytes(20_000).join(members[1:]) + bytes(3)
    )

    expected = [
        (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        for payload in payloads
    ]
    records_df = web_archives.read_warc(spark, str(tmp_path))
    assert rows(records_df.select("payload_bytes", "payload_digest")) == sorted(
        expected
    )
