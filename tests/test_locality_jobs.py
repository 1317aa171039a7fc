"""Test the locality jobs on a small citation graph with hand-computed expected results."""

import pytest
from pyspark.errors import AnalysisException

from citeplate import schemas
from citeplate.citations import audit, locality, samples
from citeplate.citations.staging import StagingArea
from citeplate.jobs import locality as jobs
from citeplate.jobs.quarantine import InvalidInputError
from citeplate.sources.text import read_csv
from citeplate.workspace import materialize
from tests.builders import (
    make_df,
    make_patent,
    make_patent_line,
    write_parquet,
    write_text_files,
)
from tests.costs import stages_of
from tests.support import (
    Stopped,
    assert_same_rows,
    rows,
    crash_before_commit,
    read_output_lines,
)

# Covers foreign patents, a missing state, unknown patents, a self-citation and a duplicate citation.
PATENTS = [(1, "US", "CA"), (2, "US", "CA"), (3, "US", "NY"), (4, "US", "TX")]
PATENTS += [(5, "JP", None), (6, "US", None), (7, "DE", None)]
CITATIONS = [
    (2, 1),
    (3, 1),
    (5, 1),
    (99, 1),
    (6, 1),
    (1, 3),
    (4, 4),
    (4, 4),
    (1, 5),
    (7, 5),
    (1, 6),
    (1, 98),
]


@pytest.fixture
def tables(spark, tmp_path):
    return (
        write_parquet(
            tmp_path / "patents.parquet",
            [make_patent(*row) for row in PATENTS],
            schemas.PATENTS_SCHEMA,
        ),
        write_parquet(
            tmp_path / "citations.parquet", CITATIONS, schemas.CITATIONS_SCHEMA
        ),
    )


@pytest.fixture
def folders(tmp_path):
    """Write the same graph in the supplier's raw CSV format, with headers and quoted strings."""
    patent_lines = [
        make_patent_line(patent_id, f'"{country}"', f'"{state or ""}"')
        for patent_id, country, state in PATENTS
    ]
    header = ",".join(f'"{name.upper()}"' for name in schemas.PATENT_FIELDS)
    citation_lines = [f"{citing},{cited}" for citing, cited in CITATIONS]
    return (
        write_text_files(
            tmp_path / "patents",
            {"a": [header, *patent_lines[:3]], "b": [header, *patent_lines[3:]]},
        ),
        write_text_files(
            tmp_path / "citations", {"a": ['"CITING","CITED"', *citation_lines]}
        ),
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_percent_prints_counts_and_writes_percentages(spark, tables, out, capsys):
    jobs.same_state_percent(spark, *tables, out)

    assert capsys.readouterr().out.split() == ["(CA,3,1)", "(NY,1,0)", "(TX,2,2)"]
    assert read_output_lines(f"{out}/percent") == [
        "CA,33.33333333333333",
        "NY,0.0",
        "TX,100.0",
    ]


def test_percent_from_text_preserves_original_quoting(spark, folders, out):
    jobs.same_state_percent(spark, *folders, out, from_text=True)
    assert read_output_lines(f"{out}/percent") == [
        '"",0.0',
        '"CA",33.33333333333333',
        '"NY",0.0',
        '"TX",100.0',
    ]


@pytest.mark.parametrize("has_variants", [False, True])
def test_percent_counts_fan_out_on_duplicate_and_conflicting_patents(
    spark, has_variants
):
    records = (
        [make_patent(1, postate="CA")] * 3
        + [make_patent(2, postate="CA")] * 2
        + [make_patent(2, postate="NY"), make_patent(2)]
    )
    citations_df = make_df(spark, [(2, 1), (1, 2), (1, 2)], schemas.CITATIONS_SCHEMA)

    stats_df = locality.same_state_percent(
        make_df(spark, records, schemas.PATENTS_SCHEMA), citations_df, has_variants
    )
    assert rows(stats_df) == [("CA", 24, 18, 75.0), ("NY", 6, 0, 0.0)]


def test_fraction_counts_foreign_and_unknown_citing_patents(spark, folders, out):
    jobs.same_state_fraction(spark, *reversed(folders), out)
    assert read_output_lines(f"{out}/fraction") == [
        '""\t0.33333334',
        '"CA"\t0.2',
        '"NY"\t0.0',
        '"TX"\t1.0',
    ]


def test_fraction_can_group_by_citing_state(spark, folders, out):
    jobs.same_state_fraction(spark, *reversed(folders), out, by="citing")
    assert read_output_lines(f"{out}/fraction") == [
        '""\t0.33333334',
        '"CA"\t0.2',
        '"NY"\t0.0',
        '"TX"\t1.0',
    ]

    write_text_files(folders[1], {"b": ["3,3", "3,404"]})
    fractions_df = jobs.same_state_fraction(
        spark, *reversed(folders), out + "2", by="citing"
    )
    assert dict(rows(fractions_df))['"NY"'] == pytest.approx(1 / 3)


def test_fraction_uses_last_line_per_patent_and_quarantines_short_lines(
    spark, folders, out
):
    write_text_files(
        folders[0],
        {
            "c": [
                "header",
                make_patent_line(" 3", "", '"CA"\t'),
                "3,1999",
                make_patent_line(4, "US", ""),
            ]
        },
    )
    jobs.same_state_fraction(spark, *reversed(folders), out)

    assert read_output_lines(f"{out}/fraction") == ['""\t0.33333334', '"CA"\t0.5']
    assert rows(spark.read.parquet(f"{out}/rejected")) == [
        ("c", "3,1999", "short line")
    ]
    with pytest.raises(InvalidInputError, match="short line in c"):
        jobs.same_state_fraction(spark, *reversed(folders), out + "2", strict=True)


def test_fraction_fails_when_patent_files_are_missing(spark, folders, out):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.same_state_fraction(spark, folders[1], folders[0] + "-missing", out)


def test_citations_within_sample_appear_twice_unless_once_is_set(spark, either_size):
    sample_df = make_df(
        spark, [make_patent(*PATENTS[i]) for i in (0, 1, 3)], schemas.PATENTS_SCHEMA
    )
    citations_df = make_df(spark, CITATIONS, schemas.CITATIONS_SCHEMA)
    default_df = samples.get_citations_for_sample(citations_df, sample_df)
    once_df = samples.get_citations_for_sample(citations_df, sample_df, once=True)

    assert (default_df.count(), once_df.count()) == (14, 11)
    assert rows(locality.same_state_percent(sample_df, default_df)) == [
        ("CA", 2, 2, 100.0),
        ("TX", 4, 4, 100.0),
    ]
    assert rows(locality.same_state_percent(sample_df, once_df)) == [
        ("CA", 1, 1, 100.0),
        ("TX", 2, 2, 100.0),
    ]


@pytest.mark.parametrize("method", samples.SAMPLING_METHODS)
def test_patent_and_citation_outputs_use_same_sample(spark, tables, out, method):
    matched_df = jobs.sample_citation_graph(
        spark, *tables, f"{out}/p", f"{out}/c", fraction=0.5, seed=3, method=method
    )

    sampled_ids = {int(line.split(",")[0]) for line in read_output_lines(f"{out}/p")}
    assert 0 < len(sampled_ids) < len(PATENTS)
    assert sorted(read_output_lines(f"{out}/p")) == [
        make_patent_line(*row) for row in PATENTS if row[0] in sampled_ids
    ]
    expected = [
        pair
        for endpoint in (0, 1)
        for pair in CITATIONS
        if pair[endpoint] in sampled_ids
    ]
    assert sorted(read_output_lines(f"{out}/c")) == sorted(
        f"{citing},{cited}" for citing, cited in expected
    )
    assert_same_rows(rows(matched_df.drop("matched_end")), expected)


def test_full_sample_of_text_files_doubles_counts(spark, folders, tmp_path, out):
    sample_path = str(tmp_path / "sample")
    stats_df = jobs.sampled_same_state_percent(
        spark, *folders, sample_path, out, fraction=1, from_text=True
    )
    assert [row[:3] for row in rows(stats_df)] == [
        ('""', 2, 0),
        ('"CA"', 6, 2),
        ('"NY"', 2, 0),
        ('"TX"', 4, 4),
    ]


def test_written_random_sample_matches_returned_sample(spark, tables, out):
    sample_df = jobs.sample_patents(spark, tables[0], out, fraction=0.5)
    assert rows(read_csv(spark, f"{out}/patents", schemas.PATENTS_SCHEMA)) == rows(
        sample_df
    )


def test_jobs_fail_when_output_exists(spark, tables, folders, tmp_path, out):
    existing_path = str(tmp_path)
    for run_job in (
        lambda: jobs.same_state_percent(spark, *tables, existing_path),
        lambda: jobs.same_state_fraction(spark, *reversed(folders), existing_path),
        lambda: jobs.sample_citation_graph(spark, *tables, out, existing_path),
        lambda: jobs.sampled_same_state_percent(spark, *tables, out, existing_path),
    ):
        with pytest.raises(FileExistsError):
            run_job()
    assert not (tmp_path / "out").exists()


def test_staging_atomically_overwrites_previous_data(spark, tables, tmp_path, out):
    assert jobs.stage_citation_states(spark, *tables, out).count() == len(CITATIONS)
    new_citations_path = write_parquet(
        tmp_path / "fewer.parquet", [(3, 1), (None, 5)], schemas.CITATIONS_SCHEMA
    )

    staged_df = jobs.stage_citation_states(spark, tables[0], new_citations_path, out)
    assert rows(staged_df) == [
        (None, None, 5, None, ",,5,"),
        (3, "NY", 1, "CA", "3,NY,1,CA"),
    ]
    assert rows(spark.read.text(out).select("value")) == [(",,5,",), ("3,NY,1,CA",)]
    assert spark.read.text(out, recursiveFileLookup=True).count() == 2

    with crash_before_commit("out"), pytest.raises(Stopped):
        jobs.stage_citation_states(spark, *tables, out)
    assert rows(StagingArea(spark, out).read()) == rows(staged_df)


def test_state_with_comma_is_staged_unquoted_and_round_trips(spark, tmp_path, out):
    patents = [
        make_patent(1, postate="A,B"),
        make_patent(2, postate="C\nD\r"),
        make_patent(3, postate="E"),
    ]
    citations_path = write_parquet(
        tmp_path / "c.parquet",
        [(1, 3), (1, 3), (3, 2), (3, 3)],
        schemas.CITATIONS_SCHEMA,
    )
    staged_df = jobs.stage_citation_states(
        spark,
        write_parquet(tmp_path / "p", patents, schemas.PATENTS_SCHEMA),
        citations_path,
        out,
    )

    assert rows(staged_df.drop("staged_line")) == [
        *[(1, "A,B", 3, "E")] * 2,
        (3, "E", 2, "C\nD\r"),
        (3, "E", 3, "E"),
    ]
    assert spark.read.text(out).filter("value = '1,A,B,3,E'").count() == 2


def test_audit_writes_invalid_rows_with_failed_checks(spark, tables, out):
    jobs.audit_citation_graph(spark, *tables, out)

    assert {
        (row.citing, row.cited): row.failed
        for row in spark.read.parquet(f"{out}/citations").collect()
    } == {
        (4, 4): {"self_citation": 2, "repeated_citation": 1},
        (99, 1): {"unknown_citing": 1},
        (1, 98): {"unknown_cited": 1},
    }
    assert rows(spark.read.parquet(f"{out}/patents")) == [
        (6, "US", None, 1, [("us_without_state", 1)])
    ]


def test_audit_shuffles_citations_once_per_join_key(spark, as_if_large):
    patents_df = make_df(
        spark,
        [make_patent(patent_id) for patent_id in range(100)],
        schemas.PATENTS_SCHEMA,
    )
    citations_df = materialize(
        spark.range(10_000).selectExpr("id div 100 AS citing", "id % 100 AS cited")
    )

    with stages_of(spark) as stages:
        assert len(rows(audit.find_invalid_citations(patents_df, citations_df))) == 100
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2.5 * 10_000
