"""Generate a small synthetic dataset of edge cases, many of them intentionally malformed.

The data is skewed: a third of each table's rows share one hot key. Most other values have low
cardinality, so duplicates, ties and exact boundary values are common.
"""

import hashlib
import random

from citeplate import schemas
from citeplate.sources.tables import table_path
from tests import builders as build

BAD_NUMBERS = [
    "",
    " 7",
    "7 ",
    "+7",
    "007",
    "-0",
    "7.0",
    "1e2",
    "D7",
    '"7"',
    "٧",
    "2147483648",
    "9" * 20,
]
KEYS = ["", " a", "a ", "A", "é", "é", '"q"', "🚲", "ｚ", " n", "k" * 500, "b", "c"]
PLATES = [
    "AB124",
    "AB12",
    "XAB123",
    "BA123",
    "ab123",
    " AB123",
    "ÄB123",
    "🚗B123",
    "",
    "ZZ9",
    "ZZ8",
    "Q",
    "LONE1",
]
NAMES = [
    None,
    "",
    "jpg",
    ".jpg",
    "a.JPG",
    "a.jpg.exe",
    "a.png ",
    "../a (2).jpg",
    "é\t/ x_.tar.gif",
    "_.txt",
    "a.jpg\n",
]
BROKEN_REPORTS = [
    None,
    "",
    "no json",
    "null",
    "7",
    "{}",
    '{"results": []}',
    '{"results": 5}',
    '{"results": [{}]}',
    "{'results': []}",
    build.report([("AB123", 99)])[:-3],
    build.report([("AB123", 99)]) + " trailing",
    build.report([("AB123", 99)]) + "}",
    build.report([("AB123", 99)]) + ",{}",
    f"[{build.report([('AB123', 99)])}]",
    build.report([("AB123", "99"), ("ZZ9", 90), ("Q", True)]),
]
BROKEN_GPS_TAGS = [
    None,
    (None, "N", [(1, 1)] * 3, "E"),
    ([], "N", [(1, 1)] * 3, "E"),
    ([(1, 1)] * 3, "", [(1, 1)] * 3, "E"),
    ([(1, 1)] * 3, "n", [(1, 1)] * 3 + [(1, 0)], "e"),
    ([(1, 1)] * 2, "N", [(1, 1)] * 3, "E"),
    ([(1, 1), (1, 0), (1, 1)], "N", [(1, 1)] * 3, "E"),
    ([(1, 1), None, (None, 1)], "N", [(1, 1)] * 3, "E"),
    build.gps(91, 10),
]
# Pairs of points within 200 metres of each other, across the equator, prime meridian, antimeridian and North Pole.
COORDINATES = [
    *[(0.0005, -0.0005), (-0.0005, 0.0005)],
    *[(10, 179.9995), (10, -179.9995)],
    *[(89.9995, 0), (89.9995, 180)],
    (40.1, -80),
]


def write(folder):
    """Generate all tables and write them to ``folder`` as Parquet."""
    rng = random.Random(1)
    for name, generate_rows in TABLE_GENERATORS.items():
        build.write_parquet(
            table_path(folder, name), generate_rows(rng), schemas.TABLE_SCHEMAS[name]
        )


def _skewed_choice(chance, hot_value, other_values):
    return hot_value if chance.random() < 1 / 3 else chance.choice(other_values)


def _make_digest(number):
    return hashlib.md5(str(number).encode()).hexdigest()


def _random_attributes(chance):
    year = chance.choice([None, -3, 1979, 1980, 1984, 1985, 1999])
    return {
        "country": _skewed_choice(
            chance, "US", ["US"] * 6 + ["us", " US", "AUS", "JP", "", None]
        ),
        "postate": _skewed_choice(
            chance, "CA", ["NY", "NY", "ca", "CA ", "", None, "A,B", 'T"X', "N\nL"]
        ),
        "gyear": year,
        "gdate": year and year * 3,
        "assignee": chance.choice(["0", "", None, "1", "2"]),
        "nclass": chance.choice([None, "", "10", "10", "20"]),
        "cat": chance.choice([None, "", "1", "2"]),
        "subcat": chance.choice([None, "11", "21"]),
        "ratiocit": chance.choice([None, 0.1, 1.0]),
    }


def _seeded_attributes(seed):
    return _random_attributes(random.Random(seed))


def _generate_patents(chance):
    unique_patents = [
        build.make_patent(patent_id, **_seeded_attributes(patent_id))
        for patent_id in range(-1, 110)
    ]
    null_id_patents = [
        build.make_patent(None, "COUNTRY", "POSTATE"),
        build.make_patent(None, "US", "CA"),
    ]
    return null_id_patents * 2 + unique_patents + chance.choices(unique_patents, k=40)


def _generate_citations(chance):
    patent_ids = [None, *range(-1, 120)]
    random_pairs = [
        (_skewed_choice(chance, 100, patent_ids), _skewed_choice(chance, 3, patent_ids))
        for _ in range(1500)
    ]
    citation_counts = {200: 10, 201: 8, 202: 7, 203: 10}
    overlapping_pairs = [
        (citing, cited)
        for citing, count in citation_counts.items()
        for cited in range(count)
    ]
    return (
        random_pairs + overlapping_pairs + [(None, None)] * 2 + [(2**63 - 1, -(2**63))]
    )


def _random_number_text(chance):
    return (
        chance.choice(BAD_NUMBERS)
        if chance.random() < 0.2
        else str(_skewed_choice(chance, 7, range(90, 125)))
    )


def _generate_patent_lines(chance):
    def make_line():
        attributes = _random_attributes(chance) | {
            "country": chance.choice(['"US"', '"US"', "US", '"JP"', '""', '"']),
            "postate": chance.choice(['"CA"', '"CA"', "CA", '"NY"\t', '""', "", " "]),
            "claims": chance.choice(BAD_NUMBERS),
            "ratiocit": chance.choice(["", ".5", "1.", "NaN", "1f", " 1", "0.1"]),
        }
        full_line = build.make_patent_line(_random_number_text(chance), **attributes)
        return chance.choice(
            [full_line] * 6
            + [
                full_line + ",extra",
                ",".join(full_line.split(",")[: chance.randrange(8)]),
            ]
        )

    redelivered_lines = [
        build.make_patent_line(patent_id, **_seeded_attributes(patent_id))
        for patent_id in range(10, 50)
    ]
    redelivered_lines = [line for line in redelivered_lines if "\n" not in line]
    header = ",".join(f'"{name.upper()}"' for name in schemas.PATENT_FIELDS)
    new_lines = [make_line() for _ in range(120)]
    return build.make_numbered_lines(
        {
            "a.txt": [header, *redelivered_lines, *new_lines[:80]],
            "b.txt": new_lines[80:],
        }
    )


def _generate_citation_lines(chance):
    def make_line():
        return ",".join(
            _random_number_text(chance)
            for _ in range(chance.choice([2] * 10 + [0, 1, 3]))
        )

    return build.make_numbered_lines(
        {
            name: [
                '"CITING","CITED"',
                "100,3",
                ",,",
                *(make_line() for _ in range(200)),
            ]
            for name in "ab"
        }
    )


def _generate_record_lines(chance):
    def make_line():
        value = chance.choice(
            [*BAD_NUMBERS, "1,2", *["2147483647", "-2147483648", "2147483647", "5"] * 8]
        )
        return (
            _skewed_choice(chance, "a", KEYS) + chance.choice([","] * 12 + [""]) + value
        )

    return build.make_numbered_lines(
        {
            name: ["", ",", "a,,", *(make_line() for _ in range(150))]
            for name in ("r1", "r2")
        }
    )


def _generate_lookup_lines(chance):
    amounts = [*BAD_NUMBERS, "2147483647", "\t3 ", "4,revised", "-9"]
    lines = [
        f"{chance.choice(['a', ' b ', 'unused', *KEYS[:-3]])},{chance.choice(amounts)}"
        for _ in range(60)
    ]
    return build.make_numbered_lines({"side": ["", "lonely", *lines]})


def _generate_uploads(chance):
    contents = [
        b"",
        b"\xff\xd8",
        b"%PDF",
        b"GIF87a",
        b"GIF89a..",
        build.PNG,
        build.jpeg(),
        build.jpeg(comment="{}"),
    ]
    photo = build.jpeg(comment=build.report([("AB123", 90)]))
    return [
        (
            seq,
            chance.choice([None, build.START_TIME]),
            _skewed_choice(chance, "photo.jpg", NAMES),
            _skewed_choice(chance, photo, contents),
        )
        for seq in range(0, 160, 2)
    ]


def _random_timestamp(chance):
    days = chance.randrange(4)
    minutes = chance.choice([-5, 0, 0, 5, 30, 35, 65])
    return build.at(days=days, minutes=minutes, microseconds=chance.choice([0, 0, 1]))


def _generate_scans(chance):
    def make_plate_candidates():
        confidences = [None, 70, 84.99, 85, 85.0, 90.5, 90.5, 99]
        plates = [
            _skewed_choice(chance, "AB123", [*PLATES, None])
            for _ in range(chance.randrange(4))
        ]
        return [(plate, chance.choice(confidences)) for plate in plates]

    def make_row(seq):
        report = build.report(
            *(make_plate_candidates() for _ in range(chance.randint(1, 3)))
        )
        return (
            seq,
            chance.choice([None, *[_random_timestamp(chance)] * 9]),
            _skewed_choice(
                chance, "photo.jpg", [f"{n}.jpg" for n in range(20)] + ["", "Photo.jpg"]
            ),
            _make_digest(_skewed_choice(chance, 0, range(400))),
            chance.choice(BROKEN_REPORTS) if chance.random() < 0.2 else report,
            chance.choice(
                [None, build.at(days=-30000), *[_random_timestamp(chance)] * 12]
            ),
            (
                chance.choice(BROKEN_GPS_TAGS)
                if chance.random() < 0.2
                else build.gps(*chance.choice(COORDINATES))
            ),
        )

    return [make_row(seq) for seq in chance.sample(range(-10, 10**12), 500)] + [
        build.make_scan(-11, ("ALONE", 91))
    ]


def _generate_plate_labels(chance):
    digests = [_make_digest(_skewed_choice(chance, 0, range(450))) for _ in range(400)]
    return [
        (digest, _skewed_choice(chance, "AB123", [*PLATES, None, None]))
        for digest in digests
    ]


def _generate_index_requests(chance):
    def make_lookup():
        plate = _skewed_choice(
            chance, "AB123", [*PLATES, "AB132", "AB1234", "ZZ", "P" * 3000]
        )
        return chance.choice(
            [
                (
                    "plates_by_digest",
                    _make_digest(_skewed_choice(chance, 0, range(450))),
                ),
                (
                    "plates_by_name",
                    chance.choice(["photo.jpg", "PHOTO.JPG", "3.jpg", ""]),
                ),
                ("digests_by_plate", plate),
                ("names_by_plate", plate),
                ("plates_by_owner", plate),
            ]
        )

    bounds = [None, None, 0, 1, 3, -1, -3, 500, -(2**31), 2**31 - 1]
    return [
        (
            request_id,
            _random_timestamp(chance),
            *make_lookup(),
            chance.choice(bounds),
            chance.choice(bounds),
        )
        for request_id in range(300)
    ]


TABLE_GENERATORS = {
    "patents": _generate_patents,
    "citations": _generate_citations,
    "patent_lines": _generate_patent_lines,
    "citation_lines": _generate_citation_lines,
    "record_lines": _generate_record_lines,
    "lookup_lines": _generate_lookup_lines,
    "uploads": _generate_uploads,
    "scans": _generate_scans,
    "plate_labels": _generate_plate_labels,
    "index_requests": _generate_index_requests,
}
