"""Tests for the corpus pipeline stages, from raw documents to packed sequences."""

import pytest

import corpus_pipeline
from citeplate.llm.corpus import TABLE_SCHEMAS, load, store
from citeplate.sources.tables import table_path
from tests.builders import write_parquet
from tests.llm import texts as build
from tests.llm.texts import EDGE_CASE_TEXTS, mutate_words, generate_words, text
from tests.support import rows

FOOTER = text("footer", 15)
ITEM = text("item", 30)
SAMPLE_TEXTS = {
    1: f"{text(1, 200)}\n{FOOTER}",
    2: " ".join(f"{word}###" for word in generate_words(2, 100)),
    3: f"{text(1, 200)}\n{FOOTER}",
    4: f"{text(4, 100)}\n{FOOTER}",
    5: " ".join(mutate_words(generate_words(1, 200), 100)),
    6: f"{text(6, 100)} {ITEM}",
    7: text(7, 5_000),
    8: None,
}


def write_data_folder(folder, texts):
    tables = {
        "documents": [
            (doc_id, doc_text, None, "web", doc_text and len(doc_text))
            for doc_id, doc_text in texts
        ],
        "labels": [
            (doc_id, int("#" not in doc_text), None)
            for doc_id, doc_text in texts
            if doc_text and doc_id
        ],
        "benchmark": [(1, ITEM)],
    }
    for name, table_rows in tables.items():
        write_parquet(table_path(folder, name), table_rows, TABLE_SCHEMAS[name])
    return str(folder)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    examples = [
        (n, " ".join(word + "###" * (n % 2) for word in generate_words(n, n)))
        for n in range(100, 140)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("corpus"), [*SAMPLE_TEXTS.items(), *examples]
    )


def test_each_stage_processes_output_of_previous_stage(spark, data):
    docs = input_docs = build.with_conflicting_columns(
        load(spark, data, "documents").filter("doc_id < 100")
    )
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, data))
        assert docs.columns == input_docs.columns
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows(docs.select("doc_id"))])

    assert doc_ids_by_stage == [
        [1, 3, 4, 5, 6, 7],
        [1, 4, 5, 6, 7],
        [1, 4, 6, 7],
        [1, 4, 7],
    ]
    expected = [(1, SAMPLE_TEXTS[1]), (4, text(4, 100)), (7, SAMPLE_TEXTS[7])]
    assert rows(docs.select("doc_id", "text")) == expected
    assert docs.filter("n_chars = length(text) AND n_lines = 'n_lines'").count() == len(
        expected
    )


def test_pipeline_packs_retained_documents_despite_executor_loss(spark, data, losses):
    pieces = corpus_pipeline.run(spark, data)
    assert rows(pieces.select("doc_id").distinct()) == [
        (doc_id,) for doc_id in [1, 4, 7, *range(100, 140, 2)]
    ]
    assert (
        pieces.groupBy("doc_id", "doc_tokens")
        .sum("length")
        .filter("`sum(length)` != doc_tokens")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_case_texts_and_duplicate_or_null_ids(
    spark, data, name, stage
):
    valid_text = text("good", 80)
    docs = build.documents(
        spark,
        [*EDGE_CASE_TEXTS, (50, valid_text), (50, valid_text), (None, valid_text)],
    )
    expected = (
        [None, 50, 50]
        if name == "quality_rules"
        else [None, *range(len(EDGE_CASE_TEXTS)), 50]
    )
    assert [
        doc_id for (doc_id,) in rows(store(stage(spark, docs, data)).select("doc_id"))
    ] == expected


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_data_folder(tmp_path, []))) == []
