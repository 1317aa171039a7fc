"""Explicit schemas for all inputs. Schemas are never inferred, so a malformed file can't change a column type."""

from collections.abc import Mapping


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of field names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


# The supplier's patent fields, in file order. Numeric fields typed as strings are only passed through.
PATENT_FIELDS = {
    "ipatent": "bigint",
    "gyear": "int",
    "gdate": "int",
    "appyear": "int",
    "country": "string",
    "postate": "string",
    "assignee": "string",
    "asscode": "string",
    "claims": "int",
    "nclass": "string",
    "cat": "string",
    "subcat": "string",
    "cmade": "int",
    "creceive": "int",
    "ratiocit": "float",
    "general": "string",
    "original": "string",
    "fwdaplag": "string",
    "bckgtlag": "string",
    "selfctub": "string",
    "selfctlb": "string",
    "secdupbd": "string",
    "secdlwbd": "string",
}
CITATION_FIELDS = {"citing": "bigint", "cited": "bigint"}

PATENTS_SCHEMA = to_ddl(PATENT_FIELDS)
CITATIONS_SCHEMA = to_ddl(CITATION_FIELDS)

# A folder of text files, one row per line. line_no gives the read order across all files.
LINES_SCHEMA = "line_no bigint, file_name string, line string"

# Raw uploads, and the messages built from accepted uploads. seq is the arrival order.
UPLOADS_SCHEMA = "seq bigint, uploaded_at timestamp, filename string, content binary"
MESSAGES_SCHEMA = "seq bigint, filename string, digest string, content binary"

# The scan workers' log: the recogniser's raw JSON report and the photo's raw GPS tags.
FRACTIONS_TYPE = "array<struct<num: bigint, den: bigint>>"
GPS_TYPE = f"struct<latitude: {FRACTIONS_TYPE}, latitude_ref: string, longitude: {FRACTIONS_TYPE}, longitude_ref: string>"
SCANS_SCHEMA = (
    "seq bigint, uploaded_at timestamp, filename string, digest string, report string, "
    f"taken_at timestamp, gps {GPS_TYPE}"
)

PLATE_LABELS_SCHEMA = "digest string, plate string"
INDEX_REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp, index_name string, index_key string, "
    "start_pos int, end_pos int"
)

TABLE_SCHEMAS = {
    "patents": PATENTS_SCHEMA,
    "citations": CITATIONS_SCHEMA,
    "patent_lines": LINES_SCHEMA,
    "citation_lines": LINES_SCHEMA,
    "record_lines": LINES_SCHEMA,
    "lookup_lines": LINES_SCHEMA,
    "uploads": UPLOADS_SCHEMA,
    "scans": SCANS_SCHEMA,
    "plate_labels": PLATE_LABELS_SCHEMA,
    "index_requests": INDEX_REQUESTS_SCHEMA,
}
