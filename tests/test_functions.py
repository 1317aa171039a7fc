"""Table-driven tests for column expressions. Reports and filenames are synthetic, and many are deliberately malformed."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct

from citeplate import schemas
from citeplate.functions import filenames, geo, images, ratios, reports, text, times
from citeplate.session import session_settings
from tests.builders import PNG, make_df, report
from tests.support import assert_same_rows, rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Check an expression on the ``given`` column against (input, expected) cases, with ANSI mode on and off."""

    def assert_cases(expression, cases, input_type="string"):
        input_df = make_df(
            spark,
            [(i, value) for i, (value, _) in enumerate(cases)],
            f"place int, given {input_type}",
        )
        expected = [(i, result) for i, (_, result) in enumerate(cases)]
        assert_same_rows(
            rows(input_df.select("place", expression.alias("result"))), expected
        )

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_parse_int_accepts_only_in_range_ascii_digits_with_optional_sign(check):
    valid_cases = [
        ("7", 7),
        ("+7", 7),
        ("-0", 0),
        ("0" * 40 + "7", 7),
        ("-2147483648", -(2**31)),
    ]
    invalid_values = [
        None,
        "",
        "+",
        " 7",
        "7 ",
        "7\n",
        "7.0",
        "1e2",
        "٧",
        "7L",
        "2147483648",
    ]
    check(
        text.parse_field("given", "int"),
        valid_cases + [(value, None) for value in invalid_values],
    )


def test_parse_float_rejects_special_values_padding_and_suffixes(check):
    valid_cases = [("0.5", 0.5), (".5", 0.5), ("-2.", -2.0), ("25e-2", 0.25)]
    invalid_values = ["NaN", "inf", "1f", " 1", ".", "0x1"]
    check(
        text.parse_field("given", "float"),
        valid_cases + [(value, None) for value in invalid_values],
    )


def test_split_fields_drops_trailing_empty_fields(check):
    cases = [
        ("a,,", ["a"]),
        (",b", ["", "b"]),
        (",,", []),
        ("", [""]),
        ("a, ,", ["a", " "]),
        ("a,,b", ["a", "", "b"]),
    ]
    check(text.split_fields_drop_trailing_empty("given"), cases)


def test_split_key_value_splits_on_first_comma(check):
    cases = [
        ("a,1,2", ["a", "1,2"]),
        ("a", ["a", None]),
        (" a ,", [" a ", ""]),
        ("", ["", None]),
    ]
    check(array(*text.split_key_value("given")), cases)


def test_strip_trims_spaces_and_control_characters_but_not_nbsp_or_del(check):
    check(
        text.strip("given"),
        [("\t\0 a b\r ", "a b"), ("\xa0a\x7f", "\xa0a\x7f"), ("  ", "")],
    )


def test_unquote_fields_removes_one_pair_of_enclosing_quotes(check):
    cases = [('"a"', "a"), ('""a""', '"a"'), ('""', ""), ('"a","",b,"c"', "a,,b,c")]
    check(
        text.unquote_fields("given"),
        cases + [(line, line) for line in ('"', '"a" ', 'x"a"', '"a,b"', '","')],
    )


def test_is_full_match_rejects_partial_matches(check):
    check(
        text.is_full_match("given", "US|JP"),
        [("US", True), ("USA", False), ("xJP", False), ("US\n", False)],
    )


def test_join_fields_writes_nulls_as_empty_fields(check):
    check(
        text.join_fields(["given", lit(None), lit(3)]), [("a", "a,,3"), (None, ",,3")]
    )


def test_percentage_divides_before_scaling_and_handles_zero_denominator(check):
    check(
        ratios.percentage(lit(1), "given").cast("string"),
        [(3, "33.33333333333333"), (0, None)],
        "bigint",
    )


def test_allowed_extension_requires_exact_match(check):
    allowed = ["a.jpg", "a.tar.gif", "notes.txt", ".png", "b.jpeg", "c.pdf"]
    rejected = ["a.JPG", "jpg", "a.jpg.exe", "a.jpg ", "a.jpg\n", "", None]
    check(
        filenames.has_allowed_extension("given"),
        [(name, name in allowed) for name in allowed + rejected],
    )


def test_filenames_are_sanitized_to_safe_ascii(check):
    cases = [
        ("../my car (1).jpg", "my_car_1.jpg"),
        ("day 2/ \t\x0bramp.jpg", "day_2_ramp.jpg"),
        ("C:\\pics\\café & co.jpg", "Cpicscaf__co.jpg"),
        ("_ミロ\xa0.jpg", "jpg"),
    ]
    check(filenames.clean_filename("given"), cases)


def test_image_format_is_detected_from_magic_bytes(check):
    cases = [
        (b"\xff\xd8\xff", "JPEG"),
        (PNG, "PNG"),
        (b"GIF87a", "GIF"),
        (b"GIF89a!", "GIF"),
    ]
    invalid_cases = [
        (content, None) for content in (b"", b"\xff\xd8", b"%PDF", b"GIF88a", PNG[:7])
    ]
    check(images.image_format("given"), cases + invalid_cases, "binary")


def test_content_digest_is_hex_md5(check):
    check(
        images.content_digest("given"),
        [(b"abc", "900150983cd24fb0d6963f7d28e17f72")],
        "binary",
    )


def test_gps_position_status_is_ok_no_gps_or_error(check):
    lat = [(40, 1), (26, 1), (4614, 100)]
    lon = [(79, 1), (58, 1), (5520, 100)]
    cases = [
        ((lat, "N", lon, "W"), ("ok", 40.44615, -79.982)),
        ((lat + [(1, 0)], "n", lon, "E"), ("ok", -40.44615, 79.982)),
        (None, ("no_gps", None, None)),
        ((None, "N", lon, "W"), ("no_gps", None, None)),
        ((lat[:1], "N", [], "W"), ("no_gps", None, None)),
        ((lat, "N", lon, ""), ("no_gps", None, None)),
        ((lat[:2], "N", lon, "W"), ("error", None, None)),
        ((lat, "N", [(1, 1), (1, 0), (1, 1)], "W"), ("error", None, None)),
    ]
    check(struct(*geo.position("given").values()), cases, schemas.GPS_TYPE)


def test_great_circle_distance_wraps_across_antimeridian(check):
    distance = F.round(geo.great_circle_km(lit(0), lit(179.5), lit(0), "given"), 1)
    check(
        distance,
        [(-179.5, 111.2), (179.5, 0.0), (-0.5, 20015.1), (None, None)],
        "double",
    )


def test_utc_date_ignores_session_time_zone_before_and_after_epoch(spark, check):
    cases = [
        (datetime(year, 12, 31, 23, 59, 59, 999999, UTC), date(year, 12, 31))
        for year in (1969, 2024)
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        check(times.utc_date("given"), cases, "timestamp")


def test_extract_plates_returns_only_high_confidence_candidates_of_first_vehicle(check):
    cases = [
        (report([("A", 85), ("B", 84.9), ("C", None)], [("Z", 99)]), [("A", 85.0)]),
        (
            report([("é ", 86), ("A", 99), ("A", 99)]),
            [("é ", 86.0), ("A", 99.0), ("A", 99.0)],
        ),
        (report([("A", 90), (None, 10)]), [("A", 90.0)]),
        (report([("A", 90), ("B", "95"), ("C", "NaN"), ("D", True)]), [("A", 90.0)]),
        (report([("A", 90), (None, 85)]), []),
        (report([], [("Z", 99)]), []),
        (report(), []),
        (None, []),
    ]
    check(reports.extract_plates("given"), cases)


def test_non_object_element_does_not_invalidate_other_elements(check):
    valid_candidate = '{"plate": "G", "confidence": 90}'
    expected = [("G", 90.0)]
    cases = [
        (f'{{"results": [{{"candidates": [{valid_candidate}]}}, "x"]}}', expected),
        (
            f'{{"results": [{{"candidates": ["x", {valid_candidate}, 7, null, []]}}]}}',
            expected,
        ),
        (
            f'{{"results": [{{"a": 1, "a": 2, "candidates": [{valid_candidate}, "x"]}}]}}',
            expected,
        ),
        (
            f'{{"results": [{{"candidates": [{valid_candidate}]}}, {{"candidates": 5}}]}}',
            expected,
        ),
        (f'{{"results": ["x", {{"candidates": [{valid_candidate}]}}]}}', []),
        (
            f'{{"results": [{{"candidates": [[{valid_candidate}], {json.dumps(valid_candidate)}]}}]}}',
            [],
        ),
        (f'{{"results": {{"candidates": [{valid_candidate}]}}}}', []),
    ]
    check(reports.extract_plates("given"), cases)


def test_parse_float_returns_null_on_overflow(check):
    check(
        text.parse_field("given", "float"),
        [("1e39", None), ("-1e39", None), ("0.5", 0.5)],
    )


def test_confidence_threshold_is_configurable(check):
    check(
        reports.extract_plates("given", 70),
        [(report([("A", 70), ("B", 69)]), [("A", 70.0)])],
    )


def test_report_parsing_requires_single_json_object(check):
    payload = report([("A", 90)])
    valid = [
        payload,
        f" {payload}\n",
        "{}",
        '{"results": 5}',
        '{"results": [7]}',
        '{"a": 1, "a": 2}',
    ]
    invalid = [
        None,
        "",
        "text",
        "null",
        "7",
        f"[{payload}]",
        payload[:-1],
        payload + "}",
        payload + " x",
        payload * 2,
    ]
    invalid += [
        f"{payload},{payload}",
        payload.replace('"', "'"),
        payload.replace("90", "NaN"),
        payload.replace("90", "9x"),
    ]
    valid.append('{"results": 5, "a": 1, "a": 2}')
    invalid += [
        payload + '],"x":[1',
        payload + '],"closed":true} junk',
        payload + ',{"seal":true}]}',
    ]
    check(
        reports.parse_report_results("given").isNotNull(),
        [(value, value in valid) for value in valid + invalid],
    )
