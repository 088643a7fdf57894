"""Batch text cleaning, with one dictionary lookup per distinct raw token."""

import re
from collections.abc import Callable, Collection, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.functions.text import (
    DEFAULT_TAG,
    MIN_WORD_LENGTH,
    NOUN,
    POS_BY_TAG_INITIAL,
    PUNCTUATION,
    SUFFIX_RULES,
)
from starsift.kernels.arrays import slice_by_bytes

# Bytes of text tokenized at a time. Tokenizing uses many times the input size in memory.
MAX_SLICE_BYTES = 2 << 20

_DIGIT_PATTERN = re.compile(r"\d")


def content_token(stop_words: Collection[str], piece: str) -> str | None:
    """Lowercase a raw token and strip its punctuation. Return None if it is empty, is a stop word or has a digit."""
    token = piece.lower().strip(PUNCTUATION)
    return (
        token
        if token and token not in stop_words and not _DIGIT_PATTERN.search(token)
        else None
    )


def clean_piece(
    stop_words: Collection[str],
    tags: Mapping[str, str],
    lemmas: Collection[tuple[str, str]],
    exceptions: Mapping[tuple[str, str], Sequence[str]],
    piece: str,
) -> str | None:
    """Normalize a raw token with `content_token` and lemmatize it. Return None if it is filtered out."""
    token = content_token(stop_words, piece)
    if token is None:
        return None
    pos = POS_BY_TAG_INITIAL.get(tags.get(token, DEFAULT_TAG)[:1], NOUN)
    forms = exceptions.get((token, pos)) or [
        token.removesuffix(suffix) + replacement
        for suffix, replacement in SUFFIX_RULES[pos]
        if token.endswith(suffix)
    ]
    candidates = [
        (len(form), form) for form in (token, *forms) if (form, pos) in lemmas
    ]
    lemma = min(candidates)[1] if candidates else token
    return lemma if len(lemma) >= MIN_WORD_LENGTH else None


def map_tokens(texts: pa.Array, transform: Callable[[str], str | None]) -> pa.Array:
    """Replace or drop each text's space-separated tokens, calling `transform` once per distinct token in a slice."""
    return pa.concat_arrays(
        [
            _map_slice_tokens(text_slice, transform)
            for text_slice in slice_by_bytes(texts, MAX_SLICE_BYTES)
        ]
    )


def _map_slice_tokens(
    texts: pa.Array, transform: Callable[[str], str | None]
) -> pa.Array:
    token_lists = pc.split_pattern(texts.cast(pa.string()), " ")
    encoded = token_lists.flatten().dictionary_encode()
    mapped_tokens = pa.array(
        [transform(token) for token in encoded.dictionary.to_pylist()], pa.string()
    ).take(encoded.indices)
    valid_cumsum = np.concatenate(
        [[0], np.cumsum(mapped_tokens.is_valid().to_numpy(zero_copy_only=False))]
    )
    offsets = pa.array(valid_cumsum[token_lists.offsets.to_numpy()], pa.int32())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, mapped_tokens.drop_null()), " "
    )
