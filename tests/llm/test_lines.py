"""Tests for patience diff and the removal of duplicate line blocks."""

import itertools
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeplate.llm import lines, patience, plans
from tests.llm import texts as build
from tests.llm.texts import documents, text
from tests.support import rows

A, B, C, D = (text(name, 12) for name in "ABCD")


def brute_force_line_dedup(texts):
    """Yield ``(doc_id, text)`` with duplicate blocks removed by brute force. Expects ``texts`` ordered by ID."""
    lines_by_doc = {
        doc_id: [line.strip() for line in doc.split("\n") if line.strip()]
        for doc_id, doc in texts.items()
    }
    doc_ids_by_line = defaultdict(set)
    for doc_id, doc_lines in lines_by_doc.items():
        for line in doc_lines:
            doc_ids_by_line[line].add(doc_id)

    def is_frequent_phrase(line):
        return (
            len(doc_ids_by_line[line]) >= 5
            and sum(any(map(str.isalnum, word)) for word in line.split()) > 1
        )

    def should_remove(block):
        return sum(map(len, block)) >= 40 or any(map(is_frequent_phrase, block))

    for doc_id, doc_lines in lines_by_doc.items():
        raw_lines = texts[doc_id].split("\n")
        line_numbers = [number for number, line in enumerate(raw_lines) if line.strip()]
        sources = {
            source
            for line in doc_lines
            for source in doc_ids_by_line[line]
            if source < doc_id
        }
        common = {
            index
            for source in sources
            for index, _ in patience.align(doc_lines, lines_by_doc[source])
        }
        runs = [
            list(run)
            for is_common, run in itertools.groupby(
                range(len(doc_lines)), common.__contains__
            )
            if is_common
        ]
        blocks = [
            run for run in runs if should_remove([doc_lines[index] for index in run])
        ]
        removed = {
            number
            for run in blocks
            for number in range(line_numbers[run[0]], line_numbers[run[-1]] + 1)
        }
        yield doc_id, "\n".join(
            line for number, line in enumerate(raw_lines) if number not in removed
        )


def get_remaining_lines(spark, lines_by_doc, **options):
    result = lines.remove_duplicate_blocks(
        documents(spark, ["\n".join(doc) for doc in lines_by_doc]), **options
    )
    return [row[1].splitlines() for row in rows(result)]


@settings(database=None, deadline=None)
@given(st.text("abcdef", max_size=12), st.text("abcdef", max_size=12))
def test_alignment_pairs_equal_items_in_order(left, right):
    pairs = patience.align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in itertools.pairwise(pairs))
    assert len(patience.align(left, left)) == len(left)


@settings(database=None, deadline=None)
@given(st.permutations(range(7)))
def test_alignment_of_unique_items_has_maximum_length(shuffled):
    increasing = (
        seq
        for n in range(8)
        for seq in itertools.combinations(shuffled, n)
        if list(seq) == sorted(seq)
    )
    assert len(patience.align(shuffled, range(7))) == max(map(len, increasing))


def test_repeated_items_are_aligned_from_unique_anchors():
    assert patience.align("x}a}b}y", "}}a}b}}") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
    ]


@settings(database=None, deadline=None, max_examples=500)
@given(st.text("abcdwxyz", max_size=30), st.text("abcde", max_size=8))
def test_excerpt_alignment_matches_full_sequence_alignment(longer, shorter):
    positions, excerpt = patience.SequenceIndex(longer).excerpt_for(shorter)
    assert [
        (positions[i], j) for i, j in patience.align(excerpt, shorter)
    ] == patience.align(longer, shorter)
    assert [
        (i, positions[j]) for i, j in patience.align(shorter, excerpt)
    ] == patience.align(shorter, longer)
    assert len(excerpt) <= 2 * sum(item in shorter for item in longer) + 1


@pytest.mark.parametrize("max_rare_holders", [500, 1], ids=["rare", "boilerplate"])
def test_removes_duplicate_block_from_later_document_regardless_of_frequency(
    spark, max_rare_holders
):
    cases = [
        (f"Title\n{A}\n}}\n{B}\nmore\nThanks", None),
        (f"new\n  {A}\r\n\n}}\n{B}\nother\nThanks", "new\nother\nThanks"),
        (f"Title\n{C}\n{C}", None),
        (f"{C}\n{D}\n{B}", D),
        (f"Title\n{C}\n{C}", ""),
        ("", None),
        ("\n \n", None),
        (None, None),
    ]
    docs = documents(spark, [original for original, _ in cases])
    result = lines.remove_duplicate_blocks(docs, max_rare_holders=max_rare_holders)
    assert [row[1] for row in rows(result)] == [
        original if deduped is None else deduped for original, deduped in cases
    ]


def test_blocks_report_source_document_and_exclude_moved_lines(spark):
    docs = documents(
        spark, [(7, "\n".join([A, B, C])), (9, "\n".join([C, "own", A, B]))]
    )
    assert rows(lines.find_duplicate_blocks(docs)) == [(9, 2, 4, 7)]


def test_removes_duplicate_whose_lines_first_appeared_in_a_different_order(spark):
    docs = documents(
        spark, ["\n".join(order) for order in ([A, B, C], [C, A, B], [C, A, B])]
    )
    assert [row[1] for row in rows(lines.remove_duplicate_blocks(docs))] == [
        f"{A}\n{B}\n{C}",
        C,
        "",
    ]


@pytest.mark.parametrize("max_rare_holders", [500, 1], ids=["rare", "boilerplate"])
def test_line_unaligned_with_first_source_falls_back_to_later_sources(
    spark, max_rare_holders
):
    moved = [[A, B, C], [C, A, B, "x"], [C, A, B, "y"]]
    repeated = [[D], [D, "p", D], [D, "q", D]]
    actual = get_remaining_lines(
        spark, moved + repeated, max_rare_holders=max_rare_holders
    )
    assert actual == [[A, B, C], [C, "x"], ["y"], [D], ["p", D], ["q"]]


@pytest.mark.parametrize("max_rare_holders", [500, 1], ids=["rare", "boilerplate"])
def test_deduplication_of_shuffled_lines_matches_brute_force(spark, max_rare_holders):
    rng = random.Random(0)
    line_pool = [text(n, 12) for n in range(12)]
    texts = {
        n: "\n".join(rng.choices(line_pool, k=rng.randint(1, 9))) for n in range(60)
    }
    result = lines.remove_duplicate_blocks(
        documents(spark, list(texts.items())), max_rare_holders=max_rare_holders
    )
    assert rows(result.select("doc_id", "text")) == list(brute_force_line_dedup(texts))


def test_removes_short_multiword_lines_with_high_document_frequency(spark):
    removed_cases = [("All rights reserved.", 5), ("返回首页", 5)]
    retained_cases = [("See you soon", 4), ("Introduction", 9), ("} else {", 9)]
    lines_by_doc, expected = [], []
    for line, n_docs in removed_cases + retained_cases:
        for n in range(n_docs):
            unique_line = f"own {len(lines_by_doc)}"
            lines_by_doc.append([unique_line, line])
            expected.append(
                [unique_line]
                if n and (line, n_docs) in removed_cases
                else [unique_line, line]
            )
    assert get_remaining_lines(spark, lines_by_doc) == expected


def test_handles_long_documents_sharing_lines_with_many_short_documents(
    spark, monkeypatch
):
    monkeypatch.setattr(lines, "LINES_PER_BUNDLE", 100)
    n_short = 20_000
    shared_lines = [
        f"saying number {n}, which is long enough to be a block" for n in range(n_short)
    ]
    short_texts = [
        f"heading {n}\n{line}\nending {n}" for n, line in enumerate(shared_lines)
    ]
    docs = documents(
        spark,
        ["\n".join(shared_lines[::2]), *short_texts, "\n".join(shared_lines[1::2])],
    )

    blocks_from_first_doc = [(n + 1, 1, 2, 0) for n in range(0, n_short, 2)]
    assert rows(lines.find_duplicate_blocks(docs)) == [
        *blocks_from_first_doc,
        (n_short + 1, 0, n_short // 2, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(lines.remove_duplicate_blocks(documents(spark, []))) == []


def test_sample_matches_brute_force(spark, sample_data):
    texts = dict(
        build.connect(sample_data)
        .sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
        .fetchall()
    )
    expected = list(brute_force_line_dedup(texts))

    assert expected != list(texts.items())
    assert (
        rows(plans.deduplicated_lines(spark, sample_data).select("doc_id", "text"))
        == expected
    )
