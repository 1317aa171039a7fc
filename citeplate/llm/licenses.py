"""Detecting licence statements with ordered signature rules, using built-in functions only.

1. A text's words pick the signatures whose keyword is among them. Most texts pick few or none.
2. Only those signatures' patterns run. Each match is a detection over an interval of words.
3. A detection is suppressed if one of higher priority overlaps it, or one of the same priority contains
   it. Of two with the same interval and priority, the earlier signature stands.

Everything happens within the row, so a scan is one pass without a shuffle.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    lit,
    map_keys,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    zeroifnull,
    zip_with,
)

from citeplate.functions import let
from citeplate.llm.corpus import with_struct_fields
from citeplate.llm.license_signatures import SIGNATURES, Priority, Signature

# Words are separated by every ASCII character but the digits and the letters, which are in lower case by then.
WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

CONFIDENCE = {
    Priority.HINT: 0.4,
    Priority.NAME: 0.7,
    Priority.VERSION: 0.9,
    Priority.WORDING: 1.0,
}

_RULES_SCHEMA = "map<string, array<struct<number: int, label: string, pattern: string, priority: int, is_base: boolean>>>"


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add what the signatures find in each row's text.

    - ``n_words``: the number of words.
    - ``n_base``, ``first_word``, ``last_word``: the number of matches of the base signatures, suppressed or
      not, and their smallest and largest start, or null.
    - ``base_labels``: their labels. ``labels``: those and the labels of all detections that stand. Both
      are distinct, sorted and joined by commas.
    - ``score``: the ``CONFIDENCE`` of the surest detection that stands, or 0.
    - ``detections``: the ``label, start, end`` of those that stand, in order.

    A null or empty text has no words, empty labels and a score of 0. Repeated rows are each scanned, alike;
    columns with these names are replaced; an empty table stays empty.
    """
    lower_case = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)

    def scan(words: Column) -> Column:
        return let(
            _detect_licenses(words, signatures),
            lambda found: _build_report(size(words), found),
        )

    return with_struct_fields(
        documents,
        let(array_remove(split(lower_case, WORD_SEPARATOR_PATTERN), ""), scan),
    )


def _detect_licenses(words: Column, signatures: Sequence[Signature]) -> Column:
    """``start, end, number, priority, label, is_base`` for every match, by start."""
    by_keyword = defaultdict(list)
    for number, signature in enumerate(signatures):
        whole_words = f" ((?:{signature.pattern}))(?= )"
        by_keyword[signature.keyword].append(
            signature._asdict() | {"number": number, "pattern": whole_words}
        )
    rules = from_json(lit(json.dumps(by_keyword)), _RULES_SCHEMA)
    picked = flatten(
        transform(
            array_intersect(words, map_keys(rules)), lambda keyword: rules[keyword]
        )
    )

    def run(line: Column) -> Column:
        matching = F.filter(picked, lambda rule: regexp_like(line, rule["pattern"]))
        return sort_array(
            flatten(transform(matching, lambda rule: _match_rule(line, rule)))
        )

    return let(concat(lit(" "), array_join(words, " "), lit(" ")), run)


def _match_rule(line: Column, rule: Column) -> Column:
    """One rule's detections. Its matches are put in brackets, which no word holds, to learn their words' places."""

    def detections(marked: Column) -> Column:
        def places(bracket: str) -> Column:
            return array_compact(
                transform(
                    marked, lambda word, place: when(word.contains(bracket), place)
                )
            )

        details = [
            rule[name].alias(name)
            for name in ("number", "priority", "label", "is_base")
        ]
        return zip_with(
            places("<"),
            places(">"),
            lambda first, last: struct(
                first.alias("start"), (last + 1).alias("end"), *details
            ),
        )

    return let(
        split(trim(regexp_replace(line, rule["pattern"], lit(" <$1>"))), " "),
        detections,
    )


def _filter_unsuppressed(found: Column) -> Column:
    """The labelled detections that no other suppresses.

    Two that overlap start within the longer one's length, and at most one per rule starts at a word.
    That limits how far apart they can be in the list, so a text full of matches takes linear time.
    """
    longest = array_max(transform(found, lambda one: one["end"] - one["start"]))

    def within(reach: Column) -> Column:
        def stands(one: Column, place: Column) -> Column:
            neighbours = F.slice(
                found, greatest(place - reach, lit(0)) + 1, 2 * reach + 1
            )
            return one["label"].isNotNull() & ~exists(
                neighbours, lambda other: _suppresses(other, one)
            )

        return F.filter(found, stands)

    return let(longest * size(array_distinct(found["number"])), within)


def _suppresses(other: Column, one: Column) -> Column:
    overlaps = (other["start"] < one["end"]) & (one["start"] < other["end"])
    contains = (other["start"] <= one["start"]) & (one["end"] <= other["end"])
    wins_tie = (other["end"] - other["start"] > one["end"] - one["start"]) | (
        other["number"] < one["number"]
    )
    outranks = overlaps & (other["priority"] > one["priority"])
    return outranks | (contains & (other["priority"] == one["priority"]) & wins_tie)


def _build_report(n_words: Column, found: Column) -> Column:
    base = F.filter(found, lambda one: one["is_base"])
    confidences = array(
        *(lit(CONFIDENCE.get(priority, 0.0)) for priority in range(max(Priority) + 1))
    )

    def joined(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    def fields(standing: Column) -> Column:
        return struct(
            n_words.cast("bigint").alias("n_words"),
            size(base).cast("bigint").alias("n_base"),
            array_min(base["start"]).cast("bigint").alias("first_word"),
            array_max(base["start"]).cast("bigint").alias("last_word"),
            joined(base["label"]).alias("base_labels"),
            joined(concat(base["label"], standing["label"])).alias("labels"),
            confidences[zeroifnull(array_max(standing["priority"]))].alias("score"),
            transform(
                standing,
                lambda one: struct(
                    *(one[name].alias(name) for name in ("label", "start", "end"))
                ),
            ).alias("detections"),
        )

    return let(_filter_unsuppressed(found), fields)
