"""Tests for loading text file deliveries and merging them into a citation store."""

import itertools

import pytest

from citeplate import schemas
from citeplate.citations.deliveries import CitationStore
from citeplate.jobs import deliveries as jobs
from tests.builders import (
    make_df,
    make_patent,
    make_patent_line,
    write_parquet,
    write_text_files,
)
from tests.costs import stages_of
from tests.support import Stopped, rows, crash_before_commit


@pytest.fixture
def store(spark, tmp_path):
    patents = [
        make_patent(1, postate="CA"),
        make_patent(1, postate="CA"),
        make_patent(2, postate="CA"),
        make_patent(3, postate="NY"),
    ]
    citations = [(2, 1), (2, 1), (3, 1), (1, 3), (9, 1), (None, 1)]
    path = str(tmp_path / "store")
    jobs.import_patents(
        spark,
        write_parquet(tmp_path / "p.parquet", patents, schemas.PATENTS_SCHEMA),
        path,
    )
    jobs.import_citations(
        spark,
        write_parquet(tmp_path / "c.parquet", citations, schemas.CITATIONS_SCHEMA),
        path,
    )
    return path


@pytest.fixture
def deliver(spark, store, tmp_path):
    run_ids = itertools.count()

    def run_job(job, *lines):
        run_dir = tmp_path / f"run{next(run_ids)}"
        return job(
            spark,
            write_text_files(run_dir / "in", {"f": ["HEADER", *lines]}),
            store,
            str(run_dir / "out"),
        )

    return run_job


def test_every_patent_line_is_loaded_or_rejected(spark, tmp_path):
    lines = [
        "HEADER",
        make_patent_line("007", '"US"', '""', claims="many"),
        "",
        make_patent_line(" 8"),
        "9",
    ]
    loaded_df = jobs.load_patent_files(
        spark, write_text_files(tmp_path / "in", {"f": lines}), str(tmp_path / "out")
    )

    assert rows(loaded_df) == [(2, *make_patent(7)), (5, *make_patent(9, None))]
    assert [
        row[:3] for row in rows(spark.read.parquet(str(tmp_path / "out/rejected")))
    ] == [(line_number, "f", lines[line_number - 1]) for line_number in (1, 3, 4)]


def test_citation_lines_are_stored_by_status(spark, tmp_path):
    input_dir = write_text_files(tmp_path / "in", {"f": ["A,B", "+1,02,x", "1", ",2"]})
    jobs.load_citation_files(spark, input_dir, str(tmp_path / "out"))

    assert rows(
        spark.read.parquet(str(tmp_path / "out/citations")).select(
            "status", "citing", "cited", "line"
        )
    ) == [
        ("no_cited", 1, None, "1"),
        ("no_citing", None, 2, ",2"),
        ("no_ids", None, None, "A,B"),
        ("ok", 1, 2, None),
    ]


def test_patent_merge_is_idempotent(spark, store, deliver, tmp_path):
    lines = (
        make_patent_line(1, postate="CA"),
        make_patent_line(2, postate="TX"),
        make_patent_line(2, postate="NY"),
        make_patent_line(4),
    )
    first_run_df = deliver(jobs.merge_patent_delivery, *lines).select(
        "ipatent", "postate", "action"
    )
    version = CitationStore(spark, store).patents.manifest().version
    rerun_df = deliver(jobs.merge_patent_delivery, *lines)

    assert rows(first_run_df) == [
        (1, "CA", "unchanged"),
        (2, "NY", "updated"),
        (3, "NY", "kept"),
        (4, None, "inserted"),
    ]
    assert {action for (action,) in rows(rerun_df.select("action"))} == {
        "unchanged",
        "kept",
    }
    assert CitationStore(spark, store).patents.manifest().version == version
    assert rows(CitationStore(spark, store).patents.read()) == rows(
        rerun_df.drop("action")
    )
    assert rows(spark.read.parquet(str(tmp_path / "run0/out/rejected"))) == [
        (1, "f", "HEADER", "no number")
    ]


def test_citation_merge_is_idempotent(spark, store, deliver):
    first_run_df = deliver(jobs.merge_citation_delivery, "5,5", "02,1", "5,5", "5,")
    version = CitationStore(spark, store).citations.manifest().version
    deliver(jobs.merge_citation_delivery, "5,5", "02,1", "5,5", "5,")

    assert rows(first_run_df.filter("action != 'kept'")) == [
        (2, 1, "resent", 3),
        (5, 5, "inserted", 2),
    ]
    assert CitationStore(spark, store).citations.manifest().version == version
    assert rows(CitationStore(spark, store).citations.read()) == [
        (1, 3),
        (2, 1),
        (3, 1),
        (5, 5),
        (9, 1),
    ]


def test_merge_crash_before_commit_leaves_table_unchanged(spark, store, deliver):
    original_rows = rows(CitationStore(spark, store).patents.read())
    with crash_before_commit("patents"), pytest.raises(Stopped):
        deliver(jobs.merge_patent_delivery, make_patent_line(2, postate="TX"))
    assert rows(CitationStore(spark, store).patents.read()) == original_rows


def test_import_does_not_overwrite_existing_table(spark, store, tmp_path):
    with pytest.raises(FileExistsError):
        jobs.import_patents(spark, str(tmp_path / "p.parquet"), store)


def test_refresh_handles_late_arriving_updated_and_no_longer_us_patents(
    spark, store, deliver
):
    def refresh_counts():
        return rows(jobs.refresh_same_state_counts(spark, store))

    assert refresh_counts() == [("CA", 2, 1), ("NY", 1, 0)]

    deliver(jobs.merge_patent_delivery, make_patent_line(9))
    assert refresh_counts() == refresh_counts() == [("CA", 3, 1), ("NY", 1, 0)]

    deliver(
        jobs.merge_patent_delivery,
        make_patent_line(3, postate="TX"),
        make_patent_line(2, "JP"),
    )
    deliver(jobs.merge_citation_delivery, "3,3", "3,1")
    deliver(
        jobs.merge_patent_delivery,
        make_patent_line(3, postate="CA"),
        make_patent_line(1, postate="CA", claims=5),
    )
    with crash_before_commit("same_state_counts"), pytest.raises(Stopped):
        refresh_counts()
    assert refresh_counts() == [("CA", 4, 3)]


def build_count_store(spark, path, patents, citations):
    citation_store = CitationStore(spark, str(path))
    citation_store.import_patents(make_df(spark, patents, schemas.PATENTS_SCHEMA))
    citation_store.import_citations(make_df(spark, citations, schemas.CITATIONS_SCHEMA))
    citation_store.refresh_counts()
    return citation_store


def test_refresh_shares_citation_scans_between_citing_and_cited_keys(
    spark, tmp_path, as_if_large
):
    patents = [make_patent(patent_id, postate="CA") for patent_id in range(100)]
    citations = list(itertools.product(range(100), repeat=2))
    citation_store = build_count_store(spark, tmp_path, patents, citations[1:])

    citation_store.patents.merge(
        make_df(spark, [make_patent(7, postate="NY")], schemas.PATENTS_SCHEMA)
    )
    with stages_of(spark) as stages:
        assert rows(citation_store.refresh_counts()) == [
            ("CA", 9899, 9800),
            ("NY", 100, 1),
        ]
    # Expect two scans: one to detect hot patent keys and one for the join.
    assert sum(stage.inputRecords() for stage in stages) < 2.5 * len(citations)

    citation_store.citations.merge(
        make_df(spark, citations[:1], schemas.CITATIONS_SCHEMA)
    )
    with stages_of(spark) as stages:
        assert rows(citation_store.refresh_counts()) == [
            ("CA", 9900, 9801),
            ("NY", 100, 1),
        ]
    # No patent changed state, so the existing citations are not scanned.
    assert sum(stage.inputRecords() for stage in stages) < 0.5 * len(citations)


def test_refresh_handles_missing_states_and_conflicting_records(
    spark, tmp_path, either_size
):
    patents = [
        make_patent(1, postate="CA"),
        make_patent(2, postate="NY"),
        make_patent(3),
        make_patent(4, postate=""),
        make_patent(5, None),
    ]
    patents += [
        make_patent(None, postate="CA"),
        make_patent(6, postate="TX"),
        make_patent(6, postate="TX", claims=1),
    ]
    patents += [make_patent(7, postate="CA"), make_patent(7, postate="NY")]
    citations = [
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
        (1, 3),
        (1, 4),
        (2, 2),
        (2, 2),
        (2, 6),
        (1, 7),
        (None, 1),
        (1, None),
    ]
    citation_store = build_count_store(spark, tmp_path, patents, citations)
    assert rows(citation_store.counts.read()) == [
        ("CA", 4, 1),
        ("NY", 2, 1),
        ("TX", 2, 0),
    ]

    def upsert_and_refresh(*records):
        citation_store.patents.merge(
            make_df(spark, list(records), schemas.PATENTS_SCHEMA)
        )
        return rows(citation_store.refresh_counts())

    assert upsert_and_refresh(make_patent(3, postate="CA"), make_patent(7)) == [
        ("CA", 4, 2),
        ("NY", 1, 1),
        ("TX", 2, 0),
    ]
    assert upsert_and_refresh(
        make_patent(2, postate="TX"), *[make_patent(6, postate="TX")] * 2
    ) == [("CA", 4, 2), ("TX", 2, 2)]
