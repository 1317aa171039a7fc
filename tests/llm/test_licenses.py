"""Tests for license detection. The notices in this file are test data and do not grant any license."""

import random
import re

from citeplate.llm import plans
from citeplate.llm.license_signatures import SIGNATURES, Priority, Signature
from citeplate.llm.licenses import scan_licenses
from tests.llm import texts as build
from tests.llm.texts import EDGE_CASE_TEXTS, documents
from tests.support import get_physical_plan, rows


def make_matching_text(pattern):
    """Build a string that matches the regex by dropping optional parts and taking each first alternative."""
    pattern = re.sub(r"\[(.)[^]]*]\{2}", r"\1\1", pattern)
    pattern = re.sub(r"\[(.)[^]]*]\+?", r"\1", pattern)
    while group := re.search(r"\(\?:([^()]*)\)(\??)", pattern):
        pattern = pattern.replace(
            group[0], "" if group[2] else group[1].split("|")[0], 1
        )
    return re.sub(r".\?", "", pattern.split("|")[0])


def test_every_signature_contains_its_keyword_and_is_detected_in_its_example(spark):
    examples = [make_matching_text(signature.pattern) for signature in SIGNATURES]
    actual = rows(scan_licenses(documents(spark, examples)).select("doc_id", "labels"))

    assert len(SIGNATURES) > 250
    for signature, example, (_, labels) in zip(
        SIGNATURES, examples, actual, strict=True
    ):
        assert signature.keyword in example.split()
        assert re.fullmatch(signature.pattern, example)
        assert (signature.label or "") in labels.split(","), example


def test_keeps_most_specific_detection_and_preserves_base_labels(spark):
    cases = [
        ("Released under the MIT License.", "mit", 0.7),
        (
            "SPDX-License-Identifier: Apache-2.0 OR GPL-2.0-or-later",
            "apache-2.0,gpl-2.0-or-later",
            0.9,
        ),
        ("GNU Lesser General Public\nLicense", "gpl,lgpl", 0.7),
        ("CC BY-NC-SA 4.0. Some rights reserved.", "cc-by-nc-sa,creative-commons", 0.9),
        ("This is not licensed under the MIT license", "mit", 0.0),
        ("It is not in the public domain.", "", 0.0),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy",
            "mit",
            1.0,
        ),
        ("submit licenses to the general public", "", 0.0),
        ("MİT license, mit\xa0license", "", 0.0),
    ]
    result = scan_licenses(documents(spark, [case[0] for case in cases]))
    assert [
        row[1:] for row in rows(result.select("doc_id", "text", "labels", "score"))
    ] == cases
    assert rows(result.filter("doc_id = 2").select("detections")) == [
        ([("lgpl", 1, 5)],)
    ]


def test_distinguishes_licenses_with_shared_wording(spark):
    shared_clause = '(the "License"); you may not use this file except in compliance with the License.'
    cases = [
        (
            f"Licensed under the Apache License, Version 2.0 {shared_clause}",
            "apache,apache-2.0",
        ),
        (
            f"The contents of this file are subject to the Mozilla Public License Version 1.1 {shared_clause}",
            "mpl-1.1",
        ),
        (
            "and/or other materials provided with the distribution.\n\nTHIS SOFTWARE IS PROVIDED",
            "bsd-2-clause",
        ),
        (
            "and/or other materials provided with the distribution.\n3. Neither the name",
            "",
        ),
        (
            "without being bound by section 3 of the GNU GPL.\n\n2. Conveying Modified Versions.",
            "",
        ),
    ]
    result = scan_licenses(documents(spark, [case[0] for case in cases]))
    assert [row[1:] for row in rows(result.select("doc_id", "text", "labels"))] == cases


def test_suppression_matches_brute_force(spark):
    patterns = [
        "a",
        "a b",
        "a (?:b|c)",
        "b a",
        "a b c",
        "c a a",
        "(?:a )?a a",
        "b b a c",
    ]
    signatures = [
        Signature(f"s{n}", "a", pattern, Priority(n % 3 // 2 + 1))
        for n, pattern in enumerate(patterns)
    ]
    texts = [" ".join(random.Random(n).choices("abc", k=n)) for n in range(80)]

    def find_unsuppressed_detections(doc_text):
        matches = [
            (match.start() // 2, match.end() // 2 + 1, index, signature.priority)
            for index, signature in enumerate(signatures)
            for match in re.finditer(signature.pattern, doc_text)
        ]

        def suppresses(a, b):
            contains = a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2] < b[2])
            return (
                a[0] < b[1] and b[0] < a[1] and a[3] > b[3] or contains and a[3] == b[3]
            )

        return [
            (f"s{m[2]}", *m[:2])
            for m in sorted(matches)
            if not any(suppresses(other, m) for other in matches)
        ]

    result = scan_licenses(documents(spark, texts), signatures).select(
        "doc_id", "detections"
    )
    assert rows(result) == list(enumerate(map(find_unsuppressed_detections, texts)))


def test_handles_edge_cases_and_text_with_many_matches(spark):
    texts = [(1, "x " + "MIT license " * 30_000)] * 2 + [
        (None, doc_text) for doc_text in EDGE_CASE_TEXTS
    ]
    result = scan_licenses(build.with_conflicting_columns(documents(spark, texts)))

    assert rows(
        result.select(
            "n_words",
            "n_base",
            "first_word",
            "last_word",
            "base_labels",
            "score",
            "words",
        )
    ) == [
        *(
            (n_words, 0, None, None, "", 0.0, "words")
            for n_words in (0, 0, 0, 1, 2, 4, 5)
        ),
        *[(60_001, 30_000, 1, 59_999, "mit", 0.7, "words")] * 2,
    ]
    assert rows(scan_licenses(documents(spark, []))) == []


def test_sample_matches_sql_without_python_udf_or_shuffle(spark, sample_data):
    result = plans.license_labels(spark, sample_data)
    build.assert_columns_match_sql(result, sample_data, plans.BASE_LICENSE_PHRASES_SQL)
    assert not re.search("Python|Exchange", get_physical_plan(result).split("\n\n")[0])
