"""Lexicon-based toxicity scoring using Aho-Corasick matching on normalized text."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from potsync.llm.boosting import sigmoid
from potsync.llm.folding import normalize_words
from potsync.llm.frames import TextBlocks, with_text_columns

# Baseline log-odds for a text with no matches.
CLEAN_LOG_ODDS = -4.0
# Matches get full weight up to this word count, then decay with the square root of the length.
FULL_WEIGHT_WORDS = 100

# Common English insults. One severe term makes a short text toxic; mild terms must accumulate.
SEVERE_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "fuck*",
    "go to hell",
    "idiot*",
    "imbecile*",
    "kill yourself",
    "moron*",
    "piece of shit",
    "scumbag*",
)
MILD_TERMS = (
    "clown",
    "creep",
    "disgusting",
    "dumb",
    "fool",
    "freak",
    "garbage",
    "hate you",
    "jerk",
    "loser",
    "pathetic",
    "scum",
    "shut up",
    "stupid",
    "trash",
    "ugly",
    "worthless",
)
# Allowlist of harmless phrases that contain one of the terms above.
ALLOWED_PHRASES = (
    "april fool",
    "bastard file",
    "class clown",
    "clown fish",
    "creep rate",
    "freak accident",
    "garbage bag*",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "scope creep",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can*",
    "ugly duckling",
)


@dataclass(frozen=True)
class Lexicon:
    """Term weights (log-odds added per match) and exception phrases that suppress matches.

    Both match whole words. A trailing ``*`` is a wildcard for the rest of the last word.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()


DEFAULT_LEXICON = Lexicon(
    dict.fromkeys(SEVERE_TERMS, 5.0) | dict.fromkeys(MILD_TERMS, 2.5), ALLOWED_PHRASES
)


def normalize_term(term: str) -> str:
    """Normalize a lexicon entry the same way as input text, keeping any trailing wildcard."""
    return " ".join(normalize_words(term)) + "*" * term.endswith("*")


class LexiconMatcher:
    """Matches all terms and exception phrases in a single pass over a text."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term_id, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            normalized = normalize_term(term)
            if normalized.strip("*"):
                pattern = f" {normalized} ".removesuffix("* ")
                self._automaton.add_word(
                    pattern, (term_id, len(pattern), len(pattern.rstrip()))
                )
        self._automaton.make_automaton()

    def exposure(self, text: bytes) -> dict[int, float]:
        """Return length-normalized match counts by term ID, ignoring matches inside exceptions."""
        words = normalize_words(text.decode(errors="replace"))
        hits = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        matches = sorted(
            (
                end - pattern_len,
                term_id is not None,
                end - pattern_len + match_len,
                term_id,
            )
            for end, (term_id, pattern_len, match_len) in hits
        )
        counts, exception_end = Counter(), -1
        for _, is_term, match_end, term_id in matches:
            if not is_term:
                exception_end = max(exception_end, match_end)
            elif match_end > exception_end:
                counts[term_id] += 1
        length_norm = math.sqrt(max(len(words) / FULL_WEIGHT_WORDS, 1))
        return {term_id: count / length_norm for term_id, count in counts.items()}


def score_toxicity(docs: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and a sorted array of matched ``toxic_terms``.

    Texts with no matches, including null and empty ones, score about 0.02. If several lexicon
    entries normalize to the same string, the last one takes precedence.
    """
    lexicon_data = (
        list(lexicon.weights),
        list(lexicon.weights.values()),
        lexicon.exceptions,
    )
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon_data)

    def score_batches(batches: TextBlocks):
        terms, weights, exceptions = broadcast_lexicon.value
        matcher = LexiconMatcher(terms, exceptions)
        for texts in batches:
            term_freqs = list(map(matcher.exposure, texts))
            raw_scores = [
                sum(weights[t] * freq for t, freq in tf.items()) for tf in term_freqs
            ]
            matched_terms = [
                sorted(terms[term_id] for term_id in tf) for tf in term_freqs
            ]
            yield [sigmoid(CLEAN_LOG_ODDS + np.array(raw_scores)), matched_terms]

    return with_text_columns(
        docs, "toxicity double, toxic_terms array<string>", score_batches
    )
