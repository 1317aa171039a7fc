"""Plans that measure citation locality."""

from pyspark.sql import DataFrame, SparkSession

from citeplate.citations import breakdowns, graph, locality
from citeplate.jobs import locality as jobs
from citeplate.plans import common_sql as sql
from citeplate.plans.inputs import get_graph_paths, load_graph_tables
from citeplate.sources.tables import table_path
from citeplate.workspace import new_scratch_path

_COUNTS = "count(*) AS total, count(*) FILTER (a.state = b.state) AS same"


def same_state_percent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count citations between US patents per cited state and compute the same-state percentage."""
    return jobs.same_state_percent(
        spark, *get_graph_paths(sf_dir), new_scratch_path(spark, "percent")
    )


SAME_STATE_PERCENT_SQL = sql.with_pct(f"""
WITH domestic AS (SELECT ipatent, postate AS state FROM patents WHERE contains(country, 'US'))
SELECT b.state, {_COUNTS}
FROM citations JOIN domestic a ON citing = a.ipatent JOIN domestic b ON cited = b.ipatent
WHERE b.state IS NOT NULL GROUP BY b.state
""")


def same_state_percent_from_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the same-state percentage directly from the supplier's text delivery."""
    patents_path = table_path(sf_dir, "patent_lines")
    citations_path = table_path(sf_dir, "citation_lines")
    return jobs.same_state_percent(
        spark,
        patents_path,
        citations_path,
        new_scratch_path(spark, "percent"),
        from_text=True,
    )


SAME_STATE_PERCENT_FROM_TEXT_SQL = sql.with_pct(f"""
WITH domestic AS (
    SELECT {sql.number("f[1]", "bigint")} AS ipatent, nullif(f[6], '') AS state
    FROM (SELECT string_split(line, ',') AS f FROM patent_lines) WHERE contains(f[5], 'US')
)
SELECT b.state, {_COUNTS}
FROM ({sql.TYPED_CITATION_LINES}) JOIN domestic a ON citing = a.ipatent JOIN domestic b ON cited = b.ipatent
WHERE b.state IS NOT NULL GROUP BY b.state
""")


def same_state_fraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the same-state fraction of all incoming citations per cited state, from the text delivery."""
    citations_path = table_path(sf_dir, "citation_lines")
    patents_path = table_path(sf_dir, "patent_lines")
    return jobs.same_state_fraction(
        spark, citations_path, patents_path, new_scratch_path(spark, "fraction")
    )


SAME_STATE_FRACTION_SQL = f"""
WITH states AS (
    SELECT {sql.trim_whitespace("f[1]")} AS id, arg_max({sql.trim_whitespace("f[6]")}, line_no) AS state
    FROM (
        SELECT line_no, string_split(line, ',') AS f FROM patent_lines
        QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
    )
    WHERE len(f) >= 6 GROUP BY id
)
SELECT b.state, (count(*) FILTER (a.state = b.state) / count(*))::FLOAT AS fraction
FROM citation_lines JOIN states b ON b.id = {sql.AFTER_COMMA} LEFT JOIN states a ON a.id = {sql.BEFORE_COMMA}
WHERE b.state <> '' GROUP BY b.state
"""


def same_state_fraction_by_citing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the same-state fraction of all outgoing citations per citing state."""
    patents_df, citations_df = load_graph_tables(spark, sf_dir)
    return locality.same_state_fraction(
        graph.get_nodes_with_state(patents_df), citations_df, by="citing"
    )


SAME_STATE_FRACTION_BY_CITING_SQL = f"""
SELECT a.state, {_COUNTS}, same / total AS fraction
FROM citations JOIN ({sql.LOCATED_PATENTS}) a ON citing = a.ipatent
LEFT JOIN ({sql.LOCATED_PATENTS}) b ON cited = b.ipatent
GROUP BY a.state
"""


def stage_citation_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add both patents' states to every citation, write the result to a staging directory and read it back."""
    return jobs.stage_citation_states(
        spark, *get_graph_paths(sf_dir), new_scratch_path(spark, "stage")
    )


STAGE_CITATION_STATES_SQL = f"""
SELECT citing, a.state AS citing_state, cited, b.state AS cited_state,
    concat(citing, ',', a.state, ',', cited, ',', b.state) AS staged_line
FROM citations LEFT JOIN ({sql.KNOWN_PATENTS}) a ON citing = a.ipatent
LEFT JOIN ({sql.KNOWN_PATENTS}) b ON cited = b.ipatent
"""


def citation_origin_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each state's incoming citations by origin."""
    return breakdowns.compute_origin_breakdown(*load_graph_tables(spark, sf_dir))


CITATION_ORIGIN_BREAKDOWN_SQL = f"""
SELECT b.state,
    CASE WHEN a.ipatent IS NULL THEN 'unknown' WHEN a.country IS NULL OR NOT contains(a.country, 'US') THEN 'foreign'
        WHEN a.state IS NULL THEN 'no_state' WHEN a.state = b.state THEN 'same_state' ELSE 'other_state' END AS origin,
    count(*) AS n_citations, count(*) / sum(count(*)) OVER (PARTITION BY b.state) AS share
FROM citations JOIN ({sql.LOCATED_PATENTS}) b ON cited = b.ipatent
LEFT JOIN ({sql.KNOWN_PATENTS}) a ON citing = a.ipatent
GROUP BY b.state, origin
"""


def state_citation_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the state-to-state citation matrix, with each flow's share and lift."""
    return breakdowns.compute_state_flows(*load_graph_tables(spark, sf_dir))


STATE_CITATION_FLOWS_SQL = f"""
SELECT *, n_citations / sum(n_citations) OVER received AS share_received,
    n_citations * sum(n_citations) OVER () / (sum(n_citations) OVER received * sum(n_citations) OVER made) AS lift
FROM (
    SELECT a.state AS citing_state, b.state AS cited_state, count(*) AS n_citations
    FROM {sql.LOCATED_CITATIONS} GROUP BY ALL
)
WINDOW received AS (PARTITION BY cited_state), made AS (PARTITION BY citing_state)
"""


def locality_by_attribute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the citing/cited match percentage for country, state, assignee, class, subcategory and category."""
    return breakdowns.compute_match_rate_by_attribute(*load_graph_tables(spark, sf_dir))


LOCALITY_BY_ATTRIBUTE_SQL = sql.with_pct(f"""
WITH traits AS (
    SELECT ipatent, name, value
    FROM ({sql.KNOWN_PATENTS}) UNPIVOT (value FOR name IN (country, postate, assignee, nclass, subcat, cat))
    WHERE value <> '' AND NOT (name = 'assignee' AND value = '0')
)
SELECT b.name AS attribute_name, b.value AS attribute_value,
    count(*) AS total, count(*) FILTER (a.value = b.value) AS same
FROM citations JOIN traits a ON citing = a.ipatent JOIN traits b ON cited = b.ipatent
GROUP BY a.name, b.name, b.value HAVING min(a.name) = b.name
""")


def locality_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each state's same-state percentage per citing year and over a trailing five-year window."""
    return breakdowns.compute_locality_trend(*load_graph_tables(spark, sf_dir))


LOCALITY_TREND_SQL = f"""
WITH yearly AS (
    SELECT b.state, a.gyear AS citing_year, {_COUNTS}
    FROM {sql.LOCATED_CITATIONS} WHERE a.gyear IS NOT NULL GROUP BY ALL
)
SELECT *, same / total * 100 AS pct, (
    SELECT sum(same) / sum(total) * 100 FROM yearly
    WHERE state = y.state AND citing_year BETWEEN y.citing_year - 4 AND y.citing_year
) AS pct_5y
FROM yearly y
"""


def locality_by_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute locality by citation lag, reporting assignee self-citations separately."""
    return breakdowns.compute_locality_by_lag(*load_graph_tables(spark, sf_dir))


LOCALITY_BY_LAG_SQL = sql.with_pct(f"""
SELECT a.gyear - b.gyear AS lag_years,
    coalesce(a.assignee = b.assignee AND a.assignee NOT IN ('', '0'), false) AS same_owner, {_COUNTS}
FROM {sql.LOCATED_CITATIONS} GROUP BY ALL
""")


def locality_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute locality by the cited patent's state, category and decade, with all subtotals."""
    return breakdowns.cube(*load_graph_tables(spark, sf_dir))


LOCALITY_CUBE_SQL = sql.with_pct(f"""
SELECT grouping(state, cat, decade)::INT AS summed_mask, state, cat, decade,
    count(*) AS total, count(*) FILTER (is_local) AS same, count(DISTINCT cited) AS n_cited
FROM (
    SELECT cited, b.state, b.cat, (floor(b.gyear / 10) * 10)::INT AS decade, a.state = b.state AS is_local
    FROM {sql.LOCATED_CITATIONS}
)
GROUP BY CUBE (state, cat, decade) HAVING total > 0
""")


def locality_matched_controls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each state, compare the locality of citing patents with controls matched on class and year."""
    return breakdowns.compare_with_matched_controls(*load_graph_tables(spark, sf_dir))


LOCALITY_MATCHED_CONTROLS_SQL = f"""
WITH located AS ({sql.LOCATED_PATENTS}), edges AS ({sql.EDGES})
SELECT state, count(*) AS n_edges, avg(observed) * 100 AS observed_pct, avg(expected) * 100 AS control_pct
FROM (
    SELECT e.citing, e.cited, b.state, (a.state = b.state)::INT AS observed, avg((c.state = b.state)::INT) AS expected
    FROM edges e JOIN located a ON e.citing = a.ipatent JOIN located b ON e.cited = b.ipatent
    JOIN located c ON c.nclass = a.nclass AND c.gyear = a.gyear AND c.ipatent <> e.cited
    ANTI JOIN edges other ON other.citing = c.ipatent AND other.cited = e.cited
    GROUP BY ALL
)
GROUP BY state
"""


def approx_citation_lag_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate citation lag quantiles per state, for local and non-local citations."""
    return breakdowns.compute_lag_quantiles(*load_graph_tables(spark, sf_dir))
