"""Column expressions for tokenization, part-of-speech (POS) tags and n-gram extraction on review text."""

import re
import string
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

PUNCTUATION = string.punctuation
MIN_WORD_LENGTH = 2
WORDS, WORDS_AND_PAIRS = (1, 1), (1, 2)

# Coarse POS tags by the first letter of a Penn Treebank tag; all other tags default to noun.
DEFAULT_TAG = "NN"
NOUN = "n"
COARSE_POS_TAGS = ("a", "n", "r", "v")
POS_BY_TAG_INITIAL = {"J": "a", "V": "v", "R": "r"}

# WordNet's suffix rules for regular inflections by POS, as (inflected suffix, lemma suffix).
SUFFIX_RULES = {
    "n": (
        ("s", ""),
        ("ses", "s"),
        ("ves", "f"),
        ("xes", "x"),
        ("zes", "z"),
        ("ches", "ch"),
        ("shes", "sh"),
        ("men", "man"),
        ("ies", "y"),
    ),
    "v": (
        ("s", ""),
        ("ies", "y"),
        ("es", "e"),
        ("es", ""),
        ("ed", "e"),
        ("ed", ""),
        ("ing", "e"),
        ("ing", ""),
    ),
    "a": (("er", ""), ("est", ""), ("er", "e"), ("est", "e")),
    "r": (),
}

# Punctuation that always forms a separate token, English contraction suffixes, and fused contractions
# that are split after their third letter.
TREEBANK_PUNCTUATION = ',:;@#$%&?!*()[]{}<>"«»“”‘’„'
CONTRACTION_SUFFIXES = ("n't", "'s", "'m", "'d", "'ll", "'re", "'ve")
FUSED_CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")


def combine_title_text(title: Column, text: Column) -> Column:
    """Concatenate the title and body with a space, treating nulls as empty strings."""
    return F.concat(
        F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(text, F.lit(""))
    )


def tokenize(text: Column) -> Column:
    """Lowercase the text, split on spaces only, and strip ASCII punctuation from both ends of each token."""
    return F.transform(
        F.split(F.lower(text), " "), lambda token: F.btrim(token, F.lit(PUNCTUATION))
    )


def drop_numeric_tokens(tokens: Column) -> Column:
    """Drop tokens that contain a Unicode decimal digit."""
    return F.filter(tokens, lambda token: ~token.rlike(r"\p{Nd}"))


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words, preserving the order and duplicates of the remaining tokens."""
    return (
        F.filter(tokens, lambda token: ~token.isin(*sorted(stop_words)))
        if stop_words
        else tokens
    )


def drop_short_tokens(tokens: Column, min_length: int) -> Column:
    """Drop tokens shorter than `min_length` code points."""
    return F.filter(tokens, lambda token: F.length(token) >= min_length)


def content_tokens(text: Column, stop_words: Collection[str]) -> Column:
    """Tokenize the text, dropping empty tokens, stop words and tokens that contain digits."""
    return drop_numeric_tokens(
        drop_short_tokens(remove_stop_words(tokenize(text), stop_words), 1)
    )


def treebank_tokenize(text: Column) -> Column:
    """Tokenize lowercase text in Treebank style, splitting off punctuation and the parts of contractions.

    Punctuation means `TREEBANK_PUNCTUATION`, ellipses, double hyphens and word-final periods. For example,
    `can't,really` gives `ca`, `n't`, `,` and `really`, while `well-made`, `and/or` and `a.m` are not split.
    """
    substitutions = {
        r"\p{IsWhite_Space}": " ",
        rf"[{re.escape(TREEBANK_PUNCTUATION)}]|\.\.+|--|\.(?![^ ])": " $0 ",
        rf"(?:{'|'.join(CONTRACTION_SUFFIXES)})(?![^ ])": " $0",
        rf"(?<![^ ])(?=(?:{'|'.join(FUSED_CONTRACTIONS)})(?![^ ]))...": "$0 ",
    }
    for pattern, replacement in substitutions.items():
        text = F.regexp_replace(text, pattern, replacement)
    return F.array_remove(F.split(text, " "), "")


def coarse_pos(tag: Column) -> Column:
    """Map a Penn Treebank tag to a coarse POS: `a` (adjective), `v` (verb), `r` (adverb) or `n` (noun)."""
    cases = [
        F.when(tag.startswith(initial), pos)
        for initial, pos in POS_BY_TAG_INITIAL.items()
    ]
    return F.coalesce(*cases, F.lit(NOUN))


def lemma_candidates(token: Column, pos: Column) -> Column:
    """Return a candidate lemma for each suffix rule that matches the token and its POS."""
    length = F.length(token)
    candidates = [
        F.when(
            (pos == rule_pos) & token.endswith(suffix),
            F.concat(F.left(token, length - len(suffix)), F.lit(lemma_suffix)),
        )
        for rule_pos, rules in SUFFIX_RULES.items()
        for suffix, lemma_suffix in rules
    ]
    return F.array_compact(F.array(*candidates))


def word_count(text: Column) -> Column:
    """Count words as the number of spaces plus one, so an empty string counts as 1."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))) + 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def _ngrams(words: Column, n: int) -> Column:
    if n == 1:
        return words
    return F.transform(
        F.slice(words, n, F.size(words)),
        lambda last_word, start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(n - 1)), last_word
        ),
    )


def extract_terms(
    text: Column,
    stop_words: Collection[str],
    ngram_range: tuple[int, int] = WORDS_AND_PAIRS,
    word_pattern: str = r"\S+",
) -> Column:
    """Extract word n-grams from cleaned text after removing stop words, keeping duplicates."""
    words = remove_stop_words(
        F.regexp_extract_all(text, F.lit(word_pattern), 0), stop_words
    )
    min_n, max_n = ngram_range
    return _let(
        words,
        lambda tokens: F.concat(*(_ngrams(tokens, n) for n in range(min_n, max_n + 1))),
    )
