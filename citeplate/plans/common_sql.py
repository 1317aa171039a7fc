"""DuckDB SQL fragments shared by multiple plans."""

from citeplate.schemas import PATENT_FIELDS


def number(expr: str, data_type: str) -> str:
    """Return SQL that casts a string expression to a numeric type, or to null if it is invalid."""
    pattern = (
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        if data_type == "float"
        else "[+-]?[0-9]+"
    )
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {data_type}) END"


def trim_whitespace(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def with_pct(counts_sql: str) -> str:
    return f"SELECT *, same / total * 100 AS pct FROM ({counts_sql})"


def _patent_field(position: int, data_type: str) -> str:
    expr = rf"""regexp_replace(f[{position}], '(?s)^"(.*)"$', '\1')"""
    return f"nullif({expr}, '')" if data_type == "string" else number(expr, data_type)


def degrees(dms_col: str) -> str:
    deg, minutes, seconds = (
        f"{dms_col}[{n}].num / nullif({dms_col}[{n}].den, 0)" for n in (1, 2, 3)
    )
    return f"({deg} + {minutes} / 60 + {seconds} / 3600)"


BEFORE_COMMA = "split_part(line, ',', 1)"
AFTER_COMMA = (
    "CASE WHEN contains(line, ',') THEN substr(line, strpos(line, ',') + 1) END"
)
SPLIT_FIELDS = "CASE WHEN regexp_full_match(line, ',+') THEN [] ELSE string_split(rtrim(line, ','), ',') END"

RECORDS = f"""
SELECT {BEFORE_COMMA} AS record_key, {number(AFTER_COMMA, "int")} AS value FROM record_lines WHERE value IS NOT NULL
"""

AMOUNTS = f"""
SELECT record_key, arg_max(amount, line_no)::BIGINT AS amount, count(*) AS n_listings
FROM (
    SELECT line_no, {trim_whitespace("f[1]")} AS record_key, {number(trim_whitespace("f[2]"), "int")} AS amount
    FROM (SELECT line_no, string_split(line, ',') AS f FROM lookup_lines)
)
WHERE amount IS NOT NULL GROUP BY record_key
"""

ADJUSTED_TOTALS = f"""
SELECT record_key, count(*) AS n_records, sum(value + coalesce(amount, 0))::BIGINT AS total
FROM ({RECORDS}) LEFT JOIN ({AMOUNTS}) USING (record_key) GROUP BY record_key
"""

TYPED_PATENT_LINES = f"""
SELECT line_no,
    {", ".join(f"{_patent_field(n, data_type)} AS {name}" for n, (name, data_type) in enumerate(PATENT_FIELDS.items(), 1))}
FROM (SELECT line_no, string_split(line, ',') AS f FROM patent_lines)
"""

TYPED_CITATION_LINES = f"""
SELECT line_no, file_name, {number("f[1]", "bigint")} AS citing, {number("f[2]", "bigint")} AS cited
FROM (SELECT *, string_split(line, ',') AS f FROM citation_lines)
"""

KNOWN_PATENTS = "SELECT DISTINCT *, nullif(postate, '') AS state FROM patents WHERE ipatent IS NOT NULL"
LOCATED_PATENTS = f"SELECT * FROM ({KNOWN_PATENTS}) WHERE state IS NOT NULL"
EDGES = "SELECT DISTINCT citing, cited FROM citations WHERE citing <> cited"
IS_SAMPLED = "('0x' || substr(md5('42:' || ipatent), 1, 8))::BIGINT < 214748365"

# FROM clause for citations where both patents have a state: ``a`` is the citing patent, ``b`` the cited one.
LOCATED_CITATIONS = f"""
citations JOIN ({LOCATED_PATENTS}) a ON citing = a.ipatent JOIN ({LOCATED_PATENTS}) b ON cited = b.ipatent
"""

MESSAGES = r"""
SELECT seq, md5(content) AS digest, content,
    trim(regexp_replace(regexp_replace(uploads.filename, '[/ \t-\r]+', '_', 'g'), '[^A-Za-z0-9_.-]', '', 'g'), '._')
        AS filename
FROM uploads WHERE regexp_matches(uploads.filename, '\.(txt|pdf|png|jpg|jpeg|gif)$')
"""

IS_VALID_REPORT = "coalesce(CASE WHEN json_valid(report) THEN json_type(report) = 'OBJECT' END, false)"

CANDIDATES = f"""
SELECT seq, result_pos, candidate_pos, candidate ->> '$.plate' AS plate,
    CASE WHEN json_type(candidate, '$.confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (candidate ->> '$.confidence')::DOUBLE END AS confidence
FROM (
    SELECT seq, result_pos, unnest(candidates) AS candidate, unnest(range(len(candidates)))::INT AS candidate_pos
    FROM (
        SELECT seq, unnest(range(len(results)))::INT AS result_pos,
            json_extract(unnest(results), '$.candidates[*]') AS candidates
        FROM (SELECT seq, json_extract(CASE WHEN {IS_VALID_REPORT} THEN report END, '$.results[*]') AS results FROM scans)
    )
)
"""

SIGHTINGS = f"""
SELECT scans.*, plate, confidence, (row_number() OVER (PARTITION BY seq ORDER BY candidate_pos) - 1)::INT AS pos
FROM ({CANDIDATES}) JOIN scans USING (seq)
WHERE result_pos = 0 AND confidence >= 85
QUALIFY bool_and(plate IS NOT NULL) OVER (PARTITION BY seq)
"""

POSTINGS = f"""
WITH s AS MATERIALIZED ({SIGHTINGS})
SELECT 'plates_by_digest' AS index_name, digest AS index_key, plate AS entry, confidence, seq, pos, uploaded_at FROM s
UNION ALL SELECT 'plates_by_name', filename, plate, confidence, seq, pos, uploaded_at FROM s
UNION ALL SELECT 'digests_by_plate', plate, digest, NULL, seq, pos, uploaded_at FROM s
UNION ALL SELECT 'names_by_plate', plate, filename, NULL, seq, pos, uploaded_at FROM s
"""


def build_index_lists_sql(scan_condition: str) -> str:
    """Return SQL that builds the four indexes from scans matching a condition on ``uploaded_at``."""
    return f"""
SELECT index_name, index_key,
    (row_number() OVER (PARTITION BY index_name, index_key ORDER BY min([seq, pos]) DESC) - 1)::INT AS list_pos,
    entry, confidence, min(seq) AS first_seq
FROM ({POSTINGS}) WHERE {scan_condition} GROUP BY index_name, index_key, entry, confidence
"""


INDEX_LISTS = build_index_lists_sql("true")

POSITIONS = f"""
SELECT seq, status, if(status = 'ok', lat, NULL) AS lat, if(status = 'ok', lon, NULL) AS lon
FROM (
    SELECT seq,
        {degrees("gps.latitude")} * if(gps.latitude_ref = 'N', 1, -1) AS lat,
        {degrees("gps.longitude")} * if(gps.longitude_ref = 'E', 1, -1) AS lon,
        CASE WHEN len(gps.latitude) > 0 AND gps.latitude_ref <> ''
            AND len(gps.longitude) > 0 AND gps.longitude_ref <> ''
            THEN if(lat + lon IS NULL, 'error', 'ok') ELSE 'no_gps' END AS status
    FROM scans
)
"""

VALID_POSITIONS = (
    f"SELECT seq, lat, lon FROM ({POSITIONS}) WHERE abs(lat) <= 90 AND abs(lon) <= 180"
)
PHOTOS = "SELECT seq, digest, taken_at FROM scans QUALIFY seq = min(seq) OVER (PARTITION BY digest)"
