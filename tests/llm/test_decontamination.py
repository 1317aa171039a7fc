"""Tests for benchmark overlap detection, validated against a brute-force comparison of all windows."""

import random
import re

import pytest

from citeplate.llm import decontamination, plans
from citeplate.llm.decontamination import (
    OverlapConfig,
    decontaminate,
    find_overlaps,
    flag_contaminated,
)
from tests.builders import make_df
from tests.llm import texts as build
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    mutate_words,
    documents,
    generate_words,
    text,
)
from tests.support import rows


def benchmark(spark, items):
    return make_df(spark, list(enumerate(items)), "item_id bigint, text string")


def find_overlapping_positions(doc_text, item):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (doc_text, item)
    )
    window, max_mismatches = (
        (13, 2)
        if len(item_words) >= 13
        else (len(item_words), int(len(item_words) >= 7))
    )
    return {
        start + offset
        for start in range(len(doc_words) - window + 1)
        for item_start in range(len(item_words) - window + 1)
        if sum(
            a != b
            for a, b in zip(doc_words[start : start + window], item_words[item_start:])
        )
        <= max_mismatches
        for offset in range(window)
    }


@pytest.mark.parametrize(
    ("seeds_per_block", "max_places"),
    [(3_000_000, 16), (250, 16), (8_000, 0)],
    ids=["one block", "blocks", "crowded"],
)
def test_spans_cover_exactly_the_overlapping_windows(
    spark, monkeypatch, seeds_per_block, max_places
):
    monkeypatch.setattr(decontamination, "SEEDS_PER_BLOCK", seeds_per_block)
    monkeypatch.setattr(decontamination, "MAX_PLACES_PER_SEED", max_places)
    rng, items, texts = (
        random.Random(0),
        [text(n, size) for n, size in enumerate([150, 30, 13, 9, 5])],
        [],
    )
    for n in range(80):
        item = rng.choice(items).split()
        start = rng.choice([0, rng.randrange(len(item))])
        excerpt = mutate_words(
            item[start : start + 90], *rng.sample(range(90), rng.randrange(22))
        )
        texts.append(
            " ".join(
                generate_words(-n - 1, n % 3)
                + excerpt
                + generate_words(f"end {n}", n % 4)
            )
        )
    texts += EDGE_CASE_TEXTS
    spans = rows(
        find_overlaps(documents(spark, texts), benchmark(spark, [*items, None, ""]))
    )

    expected = {
        (doc_id, item_id, pos)
        for doc_id, doc_text in enumerate(texts)
        for item_id, item in enumerate(items)
        for pos in find_overlapping_positions(doc_text, item)
    }
    actual = {
        (doc_id, item_id, pos)
        for doc_id, item_id, start, end in spans
        for pos in range(start, end)
    }
    assert actual == expected
    assert {item_id for _, item_id, _ in expected} == {0, 1, 2, 3, 4}


def test_shared_template_is_not_matched_once_per_item(spark):
    template = generate_words("template", 18)
    items = [" ".join(template + generate_words(n, 12)) for n in range(300)] + [
        " ".join(template[4:12])
    ]
    texts = [
        " ".join(
            generate_words("before", 55)
            + mutate_words(template, 3, 9)
            + generate_words("after", 5)
        ),
        " ".join(mutate_words(items[250].split(), 20)),
        " ".join(template[3:13]),
        " ".join(mutate_words(template, 5, 8, 11)),
    ]
    spans = rows(find_overlaps(documents(spark, texts), benchmark(spark, items)))

    expected = {
        (doc_id, item_id, pos)
        for doc_id, doc_text in enumerate(texts)
        for item_id, item in enumerate(items)
        for pos in find_overlapping_positions(doc_text, item)
    }
    actual = {
        (doc_id, item_id, pos)
        for doc_id, item_id, start, end in spans
        for pos in range(start, end)
    }

    def get_min_item_id_by_position(matches):
        return {
            (doc_id, pos): item_id
            for doc_id, item_id, pos in sorted(matches, reverse=True)
        }

    assert actual <= expected
    assert get_min_item_id_by_position(actual) == get_min_item_id_by_position(expected)
    assert {(0, 0), (1, 250), (2, 300)} <= {span[:2] for span in spans}
    assert len(spans) < 40


@pytest.mark.parametrize("max_places", [16, 0], ids=["plain", "crowded"])
def test_matches_short_and_cjk_items_and_logs_empty_item_count(
    spark, monkeypatch, caplog, max_places
):
    monkeypatch.setattr(decontamination, "MAX_PLACES_PER_SEED", max_places)
    items = [[f"w{size}n{pos}" for pos in range(size)] for size in range(1, 13)]
    cases = [(item, len(item)) for item in items] + [
        (mutate_words(item, 0, 3), 0) for item in items
    ]
    cases += [
        (mutate_words(item, pos), len(item) * (len(item) >= 7))
        for item in items
        for pos in range(len(item))
    ]
    # Synthetic test data: a question, and a text that contains it with one character changed.
    question = "小明每天早上骑车去学校要用多少分钟"
    near_duplicate = "请问小红每天早上骑车去学校要用多少分钟呢"
    docs = documents(
        spark,
        [" ".join(["before", *words, "after"]) for words, _ in cases]
        + [near_duplicate],
    )
    result = flag_contaminated(
        docs, benchmark(spark, [*map(" ".join, items), question, "?!", None])
    )

    assert [row[2] for row in rows(result)] == [n_words for _, n_words in cases] + [
        len(question)
    ]
    assert "2 benchmark items have no words" in caplog.text


def test_flags_ignore_case_and_punctuation_and_handle_edge_cases(spark, either_size):
    item = generate_words("item", 20)
    texts = [
        ",\n".join(item).upper(),
        f"{text('long', 200_000)} {' '.join(mutate_words(item, 6, 13))}",
        " ".join(mutate_words(item, *range(0, 20, 4))),
        None,
        (0, " ".join(item)),
        (None, " ".join(item)),
    ]
    docs = build.with_conflicting_columns(documents(spark, texts))
    items = build.with_conflicting_columns(benchmark(spark, [" ".join(item)] * 2))

    uncontaminated = False, 0, 0, None
    expected = [
        (None, *uncontaminated),
        (0, True, 20, 1, 0),
        (1, True, 20, 1, 0),
        (2, *uncontaminated),
        (3, *uncontaminated),
    ]
    assert rows(flag_contaminated(docs, items)) == expected
    decontaminated = decontaminate(docs, items)
    assert decontaminated.columns == docs.columns
    assert rows(decontaminated.select("doc_id")) == [(None,), (2,), (3,)]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        rows(flag_contaminated(documents(spark, []), benchmark(spark, [text(0, 20)])))
        == []
    )
    assert rows(
        flag_contaminated(documents(spark, [text(0, 20)]), benchmark(spark, []))
    ) == [(0, False, 0, 0, None)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapConfig(masks=("1111111",))


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, sample_data
):
    query = "SELECT doc_id, EXISTS (FROM benchmark b WHERE contains(d.text, b.text)) FROM documents d ORDER BY 1"
    actual = rows(
        plans.benchmark_overlaps(spark, sample_data).select("doc_id", "contaminated")
    )
    assert actual == build.connect(sample_data).sql(query).fetchall()
