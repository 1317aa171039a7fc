"""Lexicon-based toxicity scoring that fuzzy-matches misspellings and downweights quoted text.

The lexicon is learned from a bounded sample of labelled documents, so it works in any language, and can be
extended with known terms. Words are matched with ``levenshtein.Trie``, each hit is weighted by its context,
and a small logistic regression model maps a text's features to a score. Scoring takes one pass with no shuffle.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    count_if,
    desc,
    least,
    length,
    ln,
    posexplode_outer,
    zeroifnull,
)

from citeplate.llm.corpus import sample_labelled_documents, store, with_struct_fields
from citeplate.llm.levenshtein import MASKING_SIGNS, MAX_TERM_CHARS, Trie
from citeplate.llm.odds import probability
from citeplate.llm.quotation import compute_quotation_scores
from citeplate.llm.words import (
    Words,
    chunk_batches,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    make_text_udf,
)
from citeplate.workspace import materialize_and_measure

# At the start or end of a word, these characters mark an exclamation, hashtag or percentage, not a masked letter.
EDGE_PUNCTUATION = "!#%"

# Minimum log-likelihood ratio of a term's toxic usage against the base rate for it to be added to the lexicon.
MIN_SIGNIFICANCE = 8.0
# Additive smoothing: a term's weight is its fraction of toxic occurrences after adding this many clean ones.
CLEAN_PSEUDOCOUNT = 4
WEIGHT_PER_EDIT = 0.8

FEATURE_NAMES = ("abuse", "misspelled", "quoted", "n_words")
# Priors for the intercept and the log(1 + feature) coefficients. Training regularizes towards these values.
PRIOR_COEFFICIENTS = (-3.0, 7.0, 0.0, 0.0, 0.0)
PRIOR_STRENGTH = (0.1, 0.1, 1.0, 1.0, 10.0)

_HIT_SCHEMA = "struct<position: bigint, term: string, edits: int, quotation: double>"
_SCORES_SCHEMA = f"score: double, predicted: int, hits: array<{_HIT_SCHEMA}>"


class Lexicon:
    """Weighted toxic terms, with an allowlist of similarly spelled benign words (``lookalikes``)."""

    def __init__(self, weights: Mapping[str, float], lookalikes: Sequence[str] = ()):
        self.weights = dict(weights)
        self.trie = Trie(list(weights))
        self.lookalikes = pa.array(lookalikes, pa.string())
        self._exact = np.array(list(weights.values()), np.float64)
        # Downweight fuzzy matches for terms with many benign lookalikes, as they are likely to be false positives.
        self._misspelled = self._exact / (
            1
            + np.bincount(self.trie.search(self.lookalikes)[1], minlength=len(weights))
        )

    def hits(self, words: Words) -> dict[str, np.ndarray]:
        """Return ``position, term, edits, weight, quotation`` for each token with an exact or fuzzy lexicon match."""
        tokens = _Tokens.of(words)
        matches = self.trie.search(tokens.vocabulary), self.trie.search_masked(
            tokens.spellings
        )
        token_ids, term_ids, edits = np.concatenate(matches, axis=1)
        weights = np.where(
            edits == 0,
            self._exact[term_ids],
            self._misspelled[term_ids] * WEIGHT_PER_EDIT**edits,
        )
        is_allowlisted = np.asarray(
            pc.is_in(tokens.vocabulary.take(token_ids), self.lookalikes)
        )
        ranked_matches = np.lexsort((term_ids, -weights, edits))
        ranked_matches = ranked_matches[~is_allowlisted[ranked_matches]]
        matched_token_ids, first_indices = np.unique(
            token_ids[ranked_matches], return_index=True
        )
        best_matches = np.full(len(tokens.vocabulary), -1)
        best_matches[matched_token_ids] = ranked_matches[first_indices]

        hit_indices = np.flatnonzero(best_matches[tokens.codes] >= 0)
        match_ids = best_matches[tokens.codes[hit_indices]]
        positions = tokens.positions[hit_indices]
        hit_columns = {
            "position": positions,
            "term": term_ids[match_ids],
            "edits": edits[match_ids],
            "weight": weights[match_ids],
        }
        return hit_columns | {"quotation": compute_quotation_scores(words, positions)}


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    coefficients: Sequence[float] = PRIOR_COEFFICIENTS

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``, else 0) and the contributing ``hits``.

        Each hit contains the word position, matched term, edit distance and quotation score. Ties in edit
        distance are broken by highest weight. Null or empty texts have no hits and are scored like any
        other text without hits. Duplicate rows are retained and get the same score. Existing output
        columns are overwritten, and empty input gives empty output.
        """
        terms = pa.array(self.lexicon.trie.terms, pa.string())

        def score_batch(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
            words = Words.of(texts)
            hits = self.lexicon.hits(words)
            scores = probability(
                (
                    _build_design_matrix(_extract_features(words, hits))
                    * self.coefficients
                ).sum(axis=1)
            )
            hit_columns = {
                "position": hits["position"]
                - words.offsets[words.rows[hits["position"]]],
                "term": terms.take(hits["term"]),
                "edits": hits["edits"].astype(np.int32),
                "quotation": hits["quotation"],
            }
            offsets = np.searchsorted(hits["position"], words.offsets)
            hits_per_text = build_list_array(
                offsets, pa.record_batch(hit_columns).to_struct_array()
            )
            return {
                "score": scores,
                "predicted": (scores >= threshold).astype(np.int32),
                "hits": hits_per_text,
            }

        return with_struct_fields(
            documents, make_text_udf(score_batch, _SCORES_SCHEMA)("text")
        )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    known_terms: Sequence[str] = (),
    max_examples: int = 20_000,
    max_terms: int = 2_000,
    max_lookalikes: int = 100_000,
) -> ToxicityModel:
    """Train a toxicity model on at most ``max_examples`` labelled documents, where label 1 means toxic.

    The lexicon contains ``known_terms``, the ``max_terms`` most significant learned terms, and an allowlist of
    the ``max_lookalikes`` most frequent words in clean examples that fuzzy-match a term. If there are no
    labelled examples, the model uses only the known terms and the prior coefficients.
    """
    sample = store(
        sample_labelled_documents(
            documents.select("doc_id", "text"), labels, label_col, max_examples
        )
    )
    token_counts, totals = materialize_and_measure(
        _count_token_usage(sample), toxic=F.sum("toxic"), clean=F.sum("clean")
    )
    weights = _learn_terms(token_counts, totals, max_terms) | dict.fromkeys(
        map(str.lower, known_terms), 1.0
    )
    lexicon = Lexicon(
        weights,
        _find_fuzzy_false_positives(token_counts, Trie(list(weights)), max_lookalikes),
    )

    def featurize(texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words.of(texts)
        return _extract_features(words, lexicon.hits(words))

    features_udf = make_text_udf(
        featurize, ", ".join(f"{name}: double" for name in FEATURE_NAMES)
    )
    examples = (
        with_struct_fields(sample, features_udf("text"))
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    return ToxicityModel(
        lexicon,
        _fit_coefficients(
            _build_design_matrix(examples), np.asarray(examples["label"])
        ),
    )


@dataclass(frozen=True)
class _Tokens:
    """Lowercase tokens produced by splitting words on punctuation, each with its source word's position.

    Masking characters inside a word are preserved; all other punctuation acts as a delimiter.
    """

    vocabulary: pa.Array
    spellings: pa.Array
    """``vocabulary`` entries with their leading and trailing masking characters. Each variant has its own entry."""
    codes: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "_Tokens":
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), rf"[^\pL\pN\pM{MASKING_SIGNS}]+", " "
        )
        parts = pc.ascii_split_whitespace(normalized)
        is_token = (
            pc.binary_length(pc.ascii_trim(parts.flatten(), MASKING_SIGNS)).to_numpy()
            > 0
        )
        encoded = parts.flatten().filter(is_token).dictionary_encode()
        n_parts = np.bincount(
            pc.list_parent_indices(parts).to_numpy()[is_token],
            minlength=len(words.vocabulary),
        )
        counts = words.each(n_parts)
        codes = encoded.indices.to_numpy()[
            concat_ranges(words.each(lengths_to_offsets(n_parts)), counts)
        ]
        vocabulary = pc.ascii_trim(encoded.dictionary, MASKING_SIGNS)
        spellings = pc.ascii_trim(encoded.dictionary, EDGE_PUNCTUATION)
        return cls(
            vocabulary, spellings, codes, np.repeat(np.arange(len(counts)), counts)
        )


def _extract_features(
    words: Words, hits: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Compute each text's word count and total weights of abusive, misspelled abusive, and quoted hits.

    Misspellings are included in ``abuse``, so they count like exact matches unless training learns an adjustment.
    """

    def sum_hit_weights(scale: np.ndarray) -> np.ndarray:
        return np.bincount(
            words.rows[hits["position"]], hits["weight"] * scale, words.n_texts
        ).astype(np.float64)

    abuse = 1 - hits["quotation"]
    return {
        "abuse": sum_hit_weights(abuse),
        "misspelled": sum_hit_weights(abuse * (hits["edits"] > 0)),
        "quoted": sum_hit_weights(hits["quotation"]),
        "n_words": words.counts.astype(np.float64),
    }


def _build_design_matrix(features: dict[str, np.ndarray] | pa.Table) -> np.ndarray:
    log_features = [np.log1p(np.asarray(features[name])) for name in FEATURE_NAMES]
    return np.column_stack([np.ones_like(log_features[0]), *log_features])


def _count_token_usage(sample: DataFrame) -> DataFrame:
    """Return ``token, toxic, clean``: counts of distinct contexts in toxic texts and of occurrences in clean texts.

    Counting distinct adjacent words prevents words in a heavily duplicated toxic text from being learned as toxic terms.
    Quoted occurrences are excluded from both counts.
    """
    occurrences = sample.select("text", "label").mapInArrow(
        _extract_token_occurrences,
        "token string, before bigint, after bigint, clean bigint",
    )
    contexts = occurrences.select(
        "token", "clean", posexplode_outer(array_compact(array("before", "after")))
    )
    distinct_contexts = contexts.groupBy("token", "pos", "col").agg(
        F.sum("clean").alias("clean")
    )
    toxic_count = least(count_if(col("pos") == 0), count_if(col("pos") == 1))
    return distinct_contexts.groupBy("token").agg(
        toxic_count.alias("toxic"), F.sum("clean").alias("clean")
    )


def _extract_token_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield adjacent word hashes for each token occurrence in toxic texts, and per-token counts for clean texts."""
    for batch in chunk_batches(batches):
        words = Words.of(batch["text"])
        tokens = _Tokens.of(words)
        is_unquoted = compute_quotation_scores(words, tokens.positions) < 0.5
        is_toxic = batch["label"].to_numpy()[words.rows[tokens.positions]] == 1

        hashes = words.hashes().view(np.int64)
        toxic_positions = tokens.positions[is_unquoted & is_toxic]
        prev_hashes = np.where(
            toxic_positions > words.offsets[words.rows[toxic_positions]],
            hashes[toxic_positions - 1],
            0,
        )
        next_hashes = np.where(
            words.remaining()[toxic_positions] > 1,
            hashes.take(toxic_positions + 1, mode="clip"),
            0,
        )
        column_names = ["token", "before", "after", "clean"]
        toxic_tokens = tokens.vocabulary.take(tokens.codes[is_unquoted & is_toxic])
        yield pa.record_batch(
            [
                toxic_tokens,
                prev_hashes,
                next_hashes,
                np.zeros(len(toxic_positions), np.int64),
            ],
            column_names,
        )

        clean_counts = np.bincount(tokens.codes[is_unquoted & ~is_toxic])
        clean_codes = np.flatnonzero(clean_counts)
        nulls = pa.nulls(len(clean_codes), pa.int64())
        yield pa.record_batch(
            [
                tokens.vocabulary.take(clean_codes),
                nulls,
                nulls,
                clean_counts[clean_codes],
            ],
            column_names,
        )


def _learn_terms(
    token_counts: DataFrame, totals: dict[str, int | None], max_terms: int
) -> dict[str, float]:
    """Return weights for tokens that occur mostly in toxic texts, at a rate significantly above the base rate."""
    if not (totals["toxic"] and totals["clean"]):
        return {}
    base_rate = totals["toxic"] / (totals["toxic"] + totals["clean"])
    toxic, clean = col("toxic"), col("clean")
    toxic_rate = toxic / (toxic + clean)
    significance = toxic * (ln(toxic_rate) - math.log(base_rate)) + zeroifnull(
        clean * ln((1 - toxic_rate) / (1 - base_rate))
    )
    terms = (
        token_counts.filter(
            (toxic_rate >= (1 + base_rate) / 2) & (significance >= MIN_SIGNIFICANCE)
        )
        .filter(length("token") <= MAX_TERM_CHARS)
        .orderBy(significance.desc(), "token")
        .select("token", toxic / (toxic + clean + CLEAN_PSEUDOCOUNT))
    )
    return dict(terms.take(max_terms))


def _find_fuzzy_false_positives(
    token_counts: DataFrame, trie: Trie, max_lookalikes: int
) -> list[str]:
    """Return words from clean examples that the trie would incorrectly match as misspelled terms."""

    def is_fuzzy_match(tokens: pa.Array) -> pa.Array:
        token_ids, _, edits = trie.search(tokens)
        return pa.array(
            np.isin(
                np.arange(len(tokens)), np.setdiff1d(token_ids, token_ids[edits == 0])
            )
        )

    false_positives = token_counts.filter("clean > toxic").filter(
        arrow_udf(is_fuzzy_match, "boolean")("token")
    )
    return [
        row["token"]
        for row in false_positives.orderBy(desc("clean"), "token").take(max_lookalikes)
    ]


def _fit_coefficients(
    design_matrix: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with L2 regularization towards the prior, using damped Newton steps."""
    coefficients = np.array(PRIOR_COEFFICIENTS)
    prior_strength = np.array(PRIOR_STRENGTH)
    for _ in range(200):
        probs = probability(design_matrix @ coefficients)
        gradient = design_matrix.T @ (probs - labels) + prior_strength * (
            coefficients - PRIOR_COEFFICIENTS
        )
        step = np.linalg.solve(
            (design_matrix.T * probs * (1 - probs)) @ design_matrix
            + np.diag(prior_strength),
            gradient,
        )
        coefficients -= step / max(1.0, np.abs(design_matrix @ step).max(initial=0))
        if np.abs(step).max() < 1e-6:
            break
    return tuple(coefficients.tolist())
