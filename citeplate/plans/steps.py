"""Plans that run a single step of a larger job in isolation, for debugging unexpected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, inline, lit, posexplode, sequence

from citeplate import schemas
from citeplate.citations import graph, locality, samples, staging
from citeplate.functions import filenames, geo, images, ratios, reports, text
from citeplate.lookups import profile, totals
from citeplate.operators.joins import lookup_join
from citeplate.plans import common_sql as sql
from citeplate.plans.inputs import load_graph_tables
from citeplate.plans.locality import SAME_STATE_PERCENT_SQL, STAGE_CITATION_STATES_SQL
from citeplate.sources import sinks
from citeplate.sources.stored import StoredTable
from citeplate.sources.tables import load
from citeplate.sources.text import parse_delimited, read_delimited, read_lines
from citeplate.workspace import checkpoint, new_scratch_path

_DOMESTIC_PATENTS = "SELECT * FROM patents WHERE contains(country, 'US')"


# Lookup-adjusted sum steps


def filter_field_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the record lines that have exactly two fields."""
    return (
        profile.with_field_counts(load(spark, sf_dir, "record_lines"))
        .filter("accepted")
        .select("line_no", "line")
    )


FILTER_FIELD_COUNT_SQL = (
    f"SELECT line_no, line FROM record_lines WHERE len({sql.SPLIT_FIELDS}) = 2"
)


def join_lookup_default(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each valid record to its lookup amount, defaulting to 0 for unmatched keys."""
    amounts = totals.get_latest_amounts(
        totals.parse_lookup_lines(load(spark, sf_dir, "lookup_lines"))
    )
    return totals.with_amounts(_load_records(spark, sf_dir).dropna(), amounts)


JOIN_LOOKUP_DEFAULT_SQL = f"""
SELECT record_key, value, coalesce(amount, 0) AS amount
FROM ({sql.RECORDS}) LEFT JOIN ({sql.AMOUNTS}) USING (record_key)
"""


def parse_and_add(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the lookup amount to each valid record's value, using 64-bit arithmetic."""
    return join_lookup_default(spark, sf_dir).selectExpr(
        "record_key", "value + amount AS adjusted"
    )


PARSE_AND_ADD_SQL = (
    f"SELECT record_key, value + amount AS adjusted FROM ({JOIN_LOOKUP_DEFAULT_SQL})"
)


def sum_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count valid records and sum their values per key, before the lookup adjustment."""
    return totals.sum_by_key(_load_records(spark, sf_dir))


SUM_BY_KEY_SQL = f"""
SELECT record_key, count(*) AS n_records, sum(value)::BIGINT AS value_sum FROM ({sql.RECORDS}) GROUP BY record_key
"""


def sort_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort the per-key sums by the key's UTF-8 bytes, matching the order of the text output."""
    return (
        sum_by_key(spark, sf_dir)
        .select("record_key", "value_sum")
        .orderBy("record_key")
    )


SORT_BY_KEY_SQL = (
    f"SELECT record_key, value_sum FROM ({SUM_BY_KEY_SQL}) ORDER BY record_key"
)


def sink_key_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the sums as key<TAB>value text and read the lines back."""
    output_dir = new_scratch_path(spark, "sums")
    sinks.write_key_value(
        sum_by_key(spark, sf_dir).select("record_key", "value_sum"), output_dir
    )
    return read_lines(spark, output_dir).select("line")


SINK_KEY_VALUE_SQL = (
    f"SELECT record_key || chr(9) || value_sum AS line FROM ({SUM_BY_KEY_SQL})"
)


# Locality metric steps


def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the three patent columns used by the locality metrics."""
    return load(spark, sf_dir, "patents").select("ipatent", "country", "postate")


PROJECT_COLUMNS_SQL = "SELECT ipatent, country, postate FROM patents"


def filter_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop citations with a null patent number, which removes headers and malformed rows."""
    return load(spark, sf_dir, "citations").dropna()


FILTER_NOT_NULL_SQL = (
    "SELECT * FROM citations WHERE citing IS NOT NULL AND cited IS NOT NULL"
)


def filter_regex(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter to domestic patents using a full regex match on the country."""
    return project_columns(spark, sf_dir).filter(
        text.is_full_match("country", f"(?s).*{graph.DOMESTIC_COUNTRY}.*")
    )


FILTER_REGEX_SQL = f"SELECT ipatent, country, postate FROM ({_DOMESTIC_PATENTS})"


def join_inner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return citations of domestic patents, with the cited state and the matching patent record count."""
    patents, citations = load_graph_tables(spark, sf_dir)
    return lookup_join(
        citations,
        graph.prefix_node_columns(locality.count_domestic_records(patents), "cited"),
        "cited",
    )


JOIN_INNER_SQL = f"""
SELECT cited, citing, postate AS cited_postate, cited_copies
FROM citations
JOIN (SELECT ipatent, postate, count(*) AS cited_copies FROM ({_DOMESTIC_PATENTS}) GROUP BY ALL) ON cited = ipatent
"""


def join_endpoints_inner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join citations to domestic records at both endpoints, giving the pairs the same-state percentage counts."""
    patents, citations = load_graph_tables(spark, sf_dir)
    return (
        graph.join_endpoints(citations, locality.count_domestic_records(patents))
        .withColumn("citing_copy", explode(sequence(lit(1), "citing_copies")))
        .withColumn("cited_copy", explode(sequence(lit(1), "cited_copies")))
        .select("citing", "citing_postate", "cited", "cited_postate")
    )


JOIN_ENDPOINTS_INNER_SQL = f"""
SELECT citing, a.postate AS citing_postate, cited, b.postate AS cited_postate
FROM citations JOIN ({_DOMESTIC_PATENTS}) a ON citing = a.ipatent JOIN ({_DOMESTIC_PATENTS}) b ON cited = b.ipatent
"""


def join_endpoints_left(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every citation with its citing and cited states, where known."""
    return staging.with_states(*load_graph_tables(spark, sf_dir))


JOIN_ENDPOINTS_LEFT_SQL = (
    f"SELECT * EXCLUDE (staged_line) FROM ({STAGE_CITATION_STATES_SQL})"
)


def format_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each citation and its states as a comma-separated line."""
    return join_endpoints_left(spark, sf_dir).select(
        text.join_fields(list(staging.STAGED_FIELDS)).alias("line")
    )


FORMAT_RECORD_SQL = f"SELECT staged_line AS line FROM ({STAGE_CITATION_STATES_SQL})"


def count_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count citations per cited patent number. Rows with a null citing number are not counted."""
    return (
        load(spark, sf_dir, "citations")
        .groupBy("cited")
        .agg(count("citing").alias("n_citations"))
    )


COUNT_BY_KEY_SQL = (
    "SELECT cited, count(citing) AS n_citations FROM citations GROUP BY cited"
)


def count_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total and same-state citations per cited state, including the null state and states with no matches."""
    return locality.count_matches(
        join_endpoints_left(spark, sf_dir), graph.is_same("state"), "cited_state"
    ).drop("pct")


COUNT_MATCHING_SQL = f"""
SELECT cited_state, count(*) AS total, count(*) FILTER (citing_state = cited_state) AS same
FROM ({STAGE_CITATION_STATES_SQL}) GROUP BY cited_state
"""


def percentage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the percentage of same-state citations per cited state."""
    return count_matching(spark, sf_dir).select(
        "cited_state", ratios.percentage("same", "total").alias("pct")
    )


PERCENTAGE_SQL = f"SELECT cited_state, pct FROM ({sql.with_pct(COUNT_MATCHING_SQL)})"


def match_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the same-state fraction of incoming citations from the typed tables, as a 32-bit float."""
    patents, citations = load_graph_tables(spark, sf_dir)
    fractions = locality.same_state_fraction(
        graph.get_nodes_with_state(patents), citations
    )
    return fractions.select("state", col("fraction").cast("float"))


MATCH_RATIO_SQL = f"""
SELECT cited_state AS state, (same / total)::FLOAT AS fraction FROM ({COUNT_MATCHING_SQL}) WHERE cited_state IS NOT NULL
"""


def join_aggregates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the counts used for the percentage to those used for the fraction, on cited state."""
    all_counts = count_matching(spark, sf_dir).toDF("state", "total_all", "same_all")
    return (
        locality.same_state_percent(*load_graph_tables(spark, sf_dir))
        .drop("pct")
        .join(all_counts, "state")
    )


JOIN_AGGREGATES_SQL = f"""
SELECT state, domestic.total, domestic.same, everyone.total AS total_all, everyone.same AS same_all
FROM ({SAME_STATE_PERCENT_SQL}) domestic JOIN ({COUNT_MATCHING_SQL}) everyone ON state = cited_state
"""


def dump_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Print and return the counts used for the same-state percentage, without writing an output table."""
    counts = checkpoint(
        locality.same_state_percent(*load_graph_tables(spark, sf_dir)).drop("pct")
    )
    sinks.print_rows(counts)
    return counts


DUMP_COUNTS_SQL = f"SELECT state, total, same FROM ({SAME_STATE_PERCENT_SQL})"


def stage_and_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each patent's state to a staging table and read it back."""
    staging_table = StoredTable(
        spark,
        new_scratch_path(spark, "stage"),
        "ipatent bigint, state string",
        history=0,
    )
    staging_table.replace(graph.get_nodes_with_state(load(spark, sf_dir, "patents")))
    return staging_table.read()


STAGE_AND_RELOAD_SQL = f"SELECT ipatent, state FROM ({sql.LOCATED_PATENTS})"


# Sampling and ingestion steps


def sample_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deterministic 5% sample of patent records."""
    return samples.sample_patents(load(spark, sf_dir, "patents"))


SAMPLE_ROWS_SQL = f"SELECT * FROM patents WHERE {sql.IS_SAMPLED}"


def join_semi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return citations of known patents. Duplicate citations are kept, and duplicate patents cause no fan-out."""
    patents, citations = load_graph_tables(spark, sf_dir)
    return lookup_join(
        citations,
        graph.prefix_node_columns(graph.nodes(patents), "cited"),
        "cited",
        "left_semi",
    )


JOIN_SEMI_SQL = (
    "SELECT cited, citing FROM citations WHERE cited IN (SELECT ipatent FROM patents)"
)


def union_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the stored and incoming citations, without merging or deduplicating."""
    incoming = parse_delimited(
        load(spark, sf_dir, "citation_lines"), schemas.CITATION_FIELDS, keep_quotes=True
    )
    return load(spark, sf_dir, "citations").union(
        incoming.select(*schemas.CITATION_FIELDS)
    )


UNION_ALL_SQL = f"SELECT citing, cited FROM citations UNION ALL SELECT citing, cited FROM ({sql.TYPED_CITATION_LINES})"


def sink_delimited(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the citations as comma-separated text and read them back."""
    output_dir = new_scratch_path(spark, "citations")
    sinks.write_delimited(load(spark, sf_dir, "citations"), output_dir)
    return read_delimited(spark, output_dir, schemas.CITATION_FIELDS, keep_quotes=True)


SINK_DELIMITED_SQL = "SELECT citing, cited FROM citations"


# Photo indexing steps


def filter_extension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the uploads with an allowed file extension."""
    return (
        load(spark, sf_dir, "uploads")
        .filter(filenames.has_allowed_extension("filename"))
        .select("seq", "filename")
    )


FILTER_EXTENSION_SQL = (
    f"SELECT seq, filename FROM uploads SEMI JOIN ({sql.MESSAGES}) USING (seq)"
)


def sanitize_filename(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each accepted upload's original filename and the sanitised filename used for indexing."""
    return filter_extension(spark, sf_dir).withColumn(
        "clean_name", filenames.clean_filename("filename")
    )


SANITIZE_FILENAME_SQL = f"""
SELECT seq, uploads.filename, message.filename AS clean_name FROM uploads JOIN ({sql.MESSAGES}) message USING (seq)
"""


def content_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each upload's content digest."""
    return load(spark, sf_dir, "uploads").select(
        "seq", images.content_digest("content").alias("digest")
    )


CONTENT_DIGEST_SQL = "SELECT seq, md5(content) AS digest FROM uploads"


def parse_plate_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all plate candidates for each scan's first vehicle, regardless of confidence."""
    candidates = reports.first_vehicle_candidates(
        reports.parse_report_results("report")
    )
    exploded = load(spark, sf_dir, "scans").select(
        "seq", posexplode(candidates).alias("candidate_pos", "candidate")
    )
    return exploded.select("seq", "candidate_pos", "candidate.*")


PARSE_PLATE_JSON_SQL = f"SELECT seq, candidate_pos, plate, confidence FROM ({sql.CANDIDATES}) WHERE result_pos = 0"


def filter_confidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the candidates that meet the confidence threshold."""
    return load(spark, sf_dir, "scans").select(
        "seq", inline(reports.extract_plates("report"))
    )


FILTER_CONFIDENCE_SQL = f"SELECT seq, plate, confidence FROM ({sql.SIGHTINGS})"


def dms_to_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each scan's coordinates to decimal degrees, without applying hemisphere signs."""
    degrees = (
        geo.dms_to_degrees(f"gps.{name}").alias(name)
        for name in ("latitude", "longitude")
    )
    return load(spark, sf_dir, "scans").select("seq", *degrees)


DMS_TO_DEGREES_SQL = f"""
SELECT seq, {sql.degrees("gps.latitude")} AS latitude, {sql.degrees("gps.longitude")} AS longitude FROM scans
"""


def signed_lat_lon(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each scan's signed coordinates and the hemisphere tags that determine the signs."""
    positions = load(spark, sf_dir, "scans").withColumns(geo.position("gps"))
    return positions.select(
        "seq", "gps.latitude_ref", "lat", "gps.longitude_ref", "lon"
    )


SIGNED_LAT_LON_SQL = f"""
SELECT seq, gps.latitude_ref, lat, gps.longitude_ref, lon FROM scans JOIN ({sql.POSITIONS}) USING (seq)
"""


def _load_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return totals.parse_records(load(spark, sf_dir, "record_lines")).select(
        "record_key", "value"
    )
