"""The corpus operators as functions of ``(spark, sf_dir)``, run on full tables with production settings.

``sf_dir`` is a data folder containing the tables in ``corpus.TABLE_SCHEMAS``. The DuckDB query next to a
plan is the reference that the tests compare it with, for the columns that can be expressed in SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from citeplate.llm import (
    decontamination,
    licenses,
    lines,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    substrings,
    tokens,
    toxicity,
)
from citeplate.llm.corpus import WHITE_SPACE, load
from citeplate.llm.shingles import SimilarityConfig

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a 13-gram from a benchmark item, with at most two words changed."""
    return decontamination.flag_contaminated(
        _load_texts(spark, sf_dir), load(spark, sf_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 80% Jaccard similarity threshold on four-word shingles."""
    return near_duplicates.find_near_duplicate_groups(
        _load_texts(spark, sf_dir), SimilarityConfig(n_words=4)
    )


_LOWER_CASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN_SQL = f"'[^{WHITE_SPACE}]+'"

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWER_CASE_SQL}, {_WORD_PATTERN_SQL}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 80 * (a.n + b.n - common.n)
),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id, min(target) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 35-word spans that occur more than once, and return word counts and a hash of each remaining text."""
    deduplicated = substrings.remove_duplicate_spans(
        _load_texts(spark, sf_dir), window=35
    )
    # Normalise whitespace, rewriting only the runs that aren't already a single space.
    single_spaced = regexp_replace(
        coalesce("text", lit("")), rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(single_spaced), 256).alias("kept_sha256"),
    )


def _build_word_positions_sql(window: int) -> str:
    """Build the CTEs ``texts`` and ``places``. The latter holds each word and the n-gram starting at it, if any."""
    return f"""
texts AS (SELECT doc_id, text, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN_SQL}) AS words FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        unnest([array_to_string(words[i:i + {window - 1}], ' ') FOR i IN range(1, len(words) - {window - 2})]) AS phrase
    FROM texts
)"""


REPEATED_PASSAGES_SQL = f"""
WITH {_build_word_positions_sql(35)},
judged AS (SELECT *, count(phrase) OVER (PARTITION BY phrase) > 1 AS is_repeated FROM places),
covered AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    texts = _load_texts(spark, sf_dir)
    is_held_out = _fold_id(5) == 0
    scored = toxicity.fit(
        texts, load(spark, sf_dir, "labels").filter(~is_held_out)
    ).score(texts)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences mentioned in each document."""
    return licenses.scan_licenses(_load_texts(spark, sf_dir)).drop("text", "detections")


BASE_LICENSE_PHRASES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
),
places AS (
    SELECT doc_id, generate_subscripts(words, 1) - 1 AS place, unnest([
        CASE WHEN words[i:i + 1] = ['mit', 'license'] THEN 'mit'
            WHEN words[i:i + 1] = ['apache', 'license'] THEN 'apache'
            WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl' END
        FOR i IN generate_series(1, len(words))]) AS label
    FROM texts
)
SELECT doc_id, count(place) AS n_words, count(label) AS n_base,
    min(place) FILTER (label IS NOT NULL) AS first_word, max(place) FILTER (label IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one of four folds from training."""
    documents = load(spark, sf_dir, "documents")
    is_held_out = _fold_id(4) == 2
    labels = load(spark, sf_dir, "labels").filter(~is_held_out)
    scored = quality_classifier.fit(documents, labels, metadata=["n_chars"]).score(
        documents, threshold=0.7
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that also appear in an earlier document."""
    return lines.remove_duplicate_blocks(_load_texts(spark, sf_dir))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed thresholds and the boosted-tree model."""
    return (
        fit_quality_rules(spark, sf_dir).judge(_load_texts(spark, sf_dir)).drop("text")
    )


BASE_QUALITY_STATISTICS_SQL = f"""
WITH {_build_word_positions_sql(3)},
judged AS (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS is_repeated FROM places),
covered AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS is_in FROM judged
),
lines AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents),
repeats AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n FROM lines WHERE regexp_matches(line, {_WORD_PATTERN_SQL}) GROUP BY doc_id
)
SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
    coalesce(sum(len(regexp_extract_all(word, '[#*$%&|<>]'))), 0)::BIGINT AS n_symbols,
    coalesce(any_value(repeats.n), 0) AS n_dup_lines, count(word) FILTER (is_in) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM documents LEFT JOIN covered USING (doc_id) LEFT JOIN repeats USING (doc_id) GROUP BY doc_id
"""


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position and checksum of each piece."""
    return compute_piece_checksums(pack_for_training(_load_texts(spark, sf_dir)))


def fit_quality_rules(
    spark: SparkSession, data_folder: str
) -> quality_rules.QualityRules:
    return quality_rules.fit(
        _load_texts(spark, data_folder), load(spark, data_folder, "labels")
    )


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Run ``packing.pack`` with ``TOKENIZER_FILE``, read from the folder configured in the environment."""
    return packing.pack(
        documents, tokens.read_tokenizer_json(TOKENIZER_FILE), EOS_TOKEN_ID
    )


def compute_piece_checksums(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the layout of the packed pieces, with a CRC32 checksum of each piece's token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def _load_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "documents").select("doc_id", "text")


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
