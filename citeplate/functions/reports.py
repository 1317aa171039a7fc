"""Parse the JSON reports produced by a plate recognizer.

A report contains one result per detected vehicle. Each result has a list of candidates: alternative
readings of that vehicle's plate, with a confidence from 0 to 100.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    struct,
    to_json,
    transform,
    when,
)

from citeplate.functions import ColumnOrName, as_column, let

# Minimum confidence for a plate candidate to be accepted.
DEFAULT_THRESHOLD = 85.0

CANDIDATE_SCHEMA = "struct<plate: string, confidence: double>"
CANDIDATES_SCHEMA = f"array<{CANDIDATE_SCHEMA}>"
RESULTS_SCHEMA = f"array<struct<candidates: {CANDIDATES_SCHEMA}>>"

# A random field name, so that a report can't spoof the envelope that wraps it during parsing.
_SENTINEL = f"seal_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}


def parse_report_results(report: ColumnOrName) -> Column:
    """Return the report's results array (empty if absent), or null if the text isn't a single valid JSON object.

    A result or candidate that is not an object keeps its array position, with null fields.

    Spark's parser stops after the first value, so the text is wrapped in an envelope with a sentinel
    that is parsed as the second element only if the report is exactly one complete value. The parser
    also flags both syntax errors and type mismatches as corrupt records; the few flagged reports get a
    syntax-only check and are then parsed element by element.
    """
    report = as_column(report)
    envelope_json = concat(
        lit(f'{{"{_SENTINEL}":['), report, lit(f',{{"{_SENTINEL}":true}}]}}')
    )

    def parse_envelope(*fields: str) -> Column:
        fields_ddl = ", ".join([f"{_SENTINEL}: boolean", *fields])
        return from_json(
            envelope_json,
            f"{_SENTINEL} array<struct<{fields_ddl}>>, mismatch string",
            _STRICT_JSON_OPTIONS,
        )

    def is_valid(envelope: Column) -> Column:
        return envelope["mismatch"].isNull() & get(envelope[_SENTINEL], 1)[_SENTINEL]

    def extract_results(envelope: Column) -> Column:
        typed_results = coalesce(get(envelope[_SENTINEL], 0)["results"], array())
        fallback_results = coalesce(_parse_results_by_element(report), array())
        return when(is_valid(envelope), typed_results).when(
            let(parse_envelope(), is_valid), fallback_results
        )

    return when(
        report.rlike(r"\A\s*\{"),
        let(parse_envelope(f"results: {RESULTS_SCHEMA}"), extract_results),
    )


def first_vehicle_candidates(results: ColumnOrName) -> Column:
    """Return the first vehicle's candidates, or an empty array (never null). Other vehicles aren't indexed."""
    return coalesce(get(results, 0)["candidates"], array())


def filter_by_confidence(
    candidates: ColumnOrName, threshold: Column | float = DEFAULT_THRESHOLD
) -> Column:
    """Return the candidates with a confidence of at least ``threshold``, preserving order.

    If any of them has a null plate, the report is considered unreliable and the result is empty.
    """
    filtered = F.filter(
        candidates, lambda candidate: candidate["confidence"] >= threshold
    )
    return let(
        filtered,
        lambda accepted: when(
            forall(accepted, lambda x: x["plate"].isNotNull()), accepted
        ).otherwise(array()),
    )


def extract_plates(
    report: ColumnOrName, threshold: float = DEFAULT_THRESHOLD
) -> Column:
    """Return the first vehicle's plate candidates that meet ``threshold``, or an empty array (never null)."""
    return filter_by_confidence(
        first_vehicle_candidates(parse_report_results(report)), threshold
    )


def _parse_results_by_element(report: Column) -> Column:
    def parse_candidates(result: Column) -> Column:
        return transform(
            _json_array_elements(result, "candidates"),
            lambda text: from_json(text, CANDIDATE_SCHEMA, _STRICT_JSON_OPTIONS),
        )

    return transform(
        _json_array_elements(report, "results"),
        lambda result: struct(parse_candidates(result).alias("candidates")),
    )


def _json_array_elements(json_object: Column, field: str) -> Column:
    """Return each element of an array field as a JSON string.

    Variant parsing distinguishes an object from a string containing JSON, but rejects objects with
    duplicate keys, so string parsing is the fallback.
    """
    variants, strings = (
        from_json(json_object, f"{field} array<{data_type}>")[field]
        for data_type in ("variant", "string")
    )
    return coalesce(transform(variants, lambda element: to_json(element)), strings)
