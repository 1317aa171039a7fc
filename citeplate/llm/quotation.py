"""Detect from its context whether a word is used directly or only quoted."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citeplate.llm.words import Words, lengths_to_offsets

# Number of words on each side to search for quotation marks and cue words.
QUOTE_WINDOW = 40
CUE_WINDOW = 5

OPENING_QUOTE_PATTERN = """^[(\\[]*["'“‘„«`]"""
CLOSING_QUOTE_PATTERN = """[^(\\[]["'”’“`][^\\pL\\pN]*$|»"""

# Cues for reported speech or the mention of a word, in English, German, French and Spanish.
REPORTING_WORDS = """
said says saying wrote writes called calling quote quoted quotes quoting reported reportedly allegedly testified
word words term terms phrase slur slurs insult insults epithet means meaning
sagte schrieb nannte zitat zitiert wort begriff schimpfwort
déclaré écrit traité citation mot terme insulte
dijo escribió llamó palabra término insulto
""".split()

# Words that address the reader, in the same languages.
SECOND_PERSON_WORDS = "you you're you’re your yourself dich dein deine bist toi vous t'es tú eres usted".split()

IN_QUOTES_SCORE = 0.7
REPORTED_SCORE = 0.6
SECOND_PERSON_SCORE = -0.3


def compute_quotation_scores(words: Words, positions: np.ndarray) -> np.ndarray:
    """Score the words at ``positions`` from 0 (used directly) to 1 (clearly quoted).

    Enclosing quotation marks and nearby reporting words raise the score, and nearby second-person words lower it.
    """
    doc_starts = words.offsets[words.rows[positions]]
    doc_ends = words.offsets[words.rows[positions] + 1]
    clean_vocab = pc.utf8_trim(pc.utf8_lower(words.vocabulary), "\"'“”‘’„«»()[].,:;!?")

    def has_nearby_cue(cues: list[str]) -> np.ndarray:
        cumsum = lengths_to_offsets(words.each(pc.is_in(clean_vocab, pa.array(cues))))
        return (
            cumsum[np.minimum(positions + CUE_WINDOW + 1, doc_ends)]
            > cumsum[np.maximum(positions - CUE_WINDOW, doc_starts)]
        )

    score = IN_QUOTES_SCORE * _is_in_quotes(words, positions, doc_starts, doc_ends)
    score += REPORTED_SCORE * has_nearby_cue(
        REPORTING_WORDS
    ) + SECOND_PERSON_SCORE * has_nearby_cue(SECOND_PERSON_WORDS)
    return np.clip(score, 0, 1)


def _is_in_quotes(
    words: Words, positions: np.ndarray, doc_starts: np.ndarray, doc_ends: np.ndarray
) -> np.ndarray:
    """Check whether each word is inside the most recently opened quotation.

    Both quotation marks must be in the same document and within ``QUOTE_WINDOW`` words of it.
    """

    def find_matches(pattern: str) -> np.ndarray:
        return np.flatnonzero(
            words.each(pc.match_substring_regex(words.vocabulary, pattern))
        )

    openings = np.append(-1, find_matches(OPENING_QUOTE_PATTERN))
    closings = np.append(find_matches(CLOSING_QUOTE_PATTERN), len(words.codes))
    quote_starts = openings[np.searchsorted(openings, positions, "right") - 1]
    quote_ends = closings[np.searchsorted(closings, quote_starts)]
    is_open = (quote_starts >= np.maximum(positions - QUOTE_WINDOW, doc_starts)) & (
        quote_ends >= positions
    )
    return is_open & (quote_ends < np.minimum(positions + QUOTE_WINDOW + 1, doc_ends))
