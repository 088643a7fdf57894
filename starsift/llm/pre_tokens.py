"""Batch pre-tokenization: split texts into the segments that byte-pair encoding processes independently."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from starsift.llm.batches import from_byte_buffer, to_byte_buffer

# The split pattern used by most 50,000-token byte-level vocabularies, and the contractions it splits off.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
# Arrow treats these four ASCII separators as whitespace, but Unicode does not.
_SEPARATORS = ["\x1c", "\x1d", "\x1e", "\x1f"]


def _classify_chars(chars: pa.Array) -> np.ndarray:
    is_whitespace = pc.and_not(
        pc.utf8_is_space(chars), pc.is_in(chars, pa.array(_SEPARATORS))
    )
    masks = (pc.utf8_is_alpha(chars), pc.utf8_is_numeric(chars), is_whitespace)
    return np.select(
        [np.asarray(mask) for mask in masks], [_LETTER, _NUMBER, _BLANK], _OTHER
    ).astype(np.uint8)


_ASCII_CHAR_CLASSES = (
    _classify_chars(pa.array(map(chr, range(128))))
    .tobytes()
    .ljust(256, bytes([_OTHER]))
)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each UTF-8 byte, the class of the character it belongs to."""
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    offsets = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    classes[non_ascii] = _classify_chars(
        from_byte_buffer(data[non_ascii], offsets).cast(pa.string())
    ).repeat(np.diff(offsets))
    return classes


def _match_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each `SPLIT_PATTERN` match, followed by the end offset of the last match."""
    classes = _classify_bytes(data)
    is_text_start = np.zeros(len(data) + 3, bool)
    is_text_start[text_offsets] = True
    is_match_start = is_text_start.copy()
    is_match_start[1 : len(data)] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before non-whitespace; if it is a space, it prefixes the next match.
    run_ends = 1 + np.flatnonzero(
        (classes[:-1] == _BLANK)
        & (classes[1:] != _BLANK)
        & ~is_text_start[1 : len(data)]
    )
    last_whitespace = run_ends - 1
    is_match_start[run_ends] = data[last_whitespace] != ord(" ")
    while (is_continuation := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation
    is_match_start[last_whitespace] = True

    # A contraction only matches if its apostrophe is already at the start of a match.
    padded = np.pad(data, (0, 2))
    apostrophes = np.flatnonzero((data == ord("'")) & is_match_start[: len(data)])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for i in range(1, len(contraction)):
            matches = matches[
                (padded[matches + i] == contraction[i]) & ~is_text_start[matches + i]
            ]
        is_match_start[matches + 1], is_match_start[matches + len(contraction)] = (
            False,
            True,
        )
    return np.flatnonzero(is_match_start)


def pre_tokenize(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return the matches of `pattern` in each text as bytes. The default pattern uses a vectorized fast path."""
    if pattern != SPLIT_PATTERN:
        matches = [
            [match[0] for match in regex.finditer(pattern, text)]
            for text in texts.to_pylist()
        ]
        return pa.array(matches, pa.list_(pa.binary()))
    data, offsets = to_byte_buffer(texts)
    starts = _match_starts(data, offsets)
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32),
        from_byte_buffer(data, starts),
    )
