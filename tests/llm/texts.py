"""Test data builders for the corpus tests. All generated text is synthetic."""

import random
import re
from pathlib import Path

import duckdb

from citeplate.llm.corpus import TABLE_SCHEMAS
from citeplate.sources.tables import table_path
from tests.builders import make_df
from tests.support import assert_same_rows

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]

# Tokenization edge cases: empty input, all ASCII whitespace, non-delimiting Unicode spaces, and mixed scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    " a\vb\fc\r\nd ",
    "no\xa0break here\x1c\x85",
    "ÉA Éa İ \0 😀 日本語",
]

# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = [
    "count",
    "edit",
    "label",
    "row",
    "rest",
    "score",
    "kept",
    "N_WORDS",
    "n_lines",
    "words",
    "a.b",
]


def generate_words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def text(seed, n_words):
    return " ".join(generate_words(seed, n_words))


def mutate_words(words, *indices):
    return [f"x{i}{word}" if i in indices else word for i, word in enumerate(words)]


def words_of(whole):
    return re.findall(r"[^\x20\x09-\x0D]+", whole or "")


def documents(spark, texts):
    """Build a documents DataFrame from texts (assigned IDs starting at 0) or (id, text) pairs."""
    records = [
        item if isinstance(item, tuple) else (doc_id, item)
        for doc_id, item in enumerate(texts)
    ]
    return make_df(spark, records, "doc_id bigint, text string")


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def labels(spark, label_col, values):
    return make_df(spark, list(enumerate(values)), f"doc_id bigint, {label_col} int")


def connect(data_dir):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_columns_match_sql(df, data_dir, sql):
    """Assert that the columns returned by the SQL query match the DataFrame's by name, type and value."""
    expected = connect(data_dir).sql(sql).to_arrow_table()
    actual = df.select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
