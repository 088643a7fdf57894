"""Byte-level BPE encoding and decoding from a rank file, with a fast path for whole tokens.

Texts are split into pre-tokens. Those already in the vocabulary are looked up with a minimal perfect hash.
The rest are merged using a linked list of their bytes and a min-heap of adjacent pairs ordered by rank, so a
pre-token of n bytes takes O(n log n) time even when it is very long. The ids match those that the `tiktoken`
library produces for ordinary text.

Encoding and decoding each run as a single map stage: the vocabulary is broadcast, and there is no shuffle. Ids
are packed into binary values, four little-endian bytes each.
"""

import base64
import re
from collections.abc import Callable, Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import (
    from_byte_buffer,
    map_texts,
    lookup_indices,
    to_byte_buffer,
    broadcast_model,
    iter_slices,
)
from starsift.llm.perfect_hash import PerfectHash
from starsift.llm.pre_tokens import SPLIT_PATTERN, pre_tokenize
from starsift.llm.tokens import ID_TYPE, tokenizer_path

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Size limit in bytes for each worker's cache of merged pre-tokens and their ids.
REMEMBERED_BYTES = 48 << 20


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one pre-token by merging the lowest-ranked adjacent pair, leftmost first, until no pair has a rank."""
    size, get_rank = len(piece), ranks.get
    # Each node is identified by its start offset. A node merged into its predecessor points to 0.
    next_pos = [*range(1, size + 1), 0]
    prev_pos = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if not middle or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
        if end < size and (rank := get_rank(piece[start : next_pos[end]])) is not None:
            heappush(heap, (rank, start, next_pos[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(next_pos) if end]


class Vocabulary:
    """A BPE vocabulary in which each token's rank is also its id. All 256 single bytes must be tokens.

    `specials` maps special tokens, such as an end-of-text marker, to their own ids. Merges never produce them.
    """

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        specials: Mapping[str, int] | None = None,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold each of the 256 bytes")
        id_to_token = {rank: token for token, rank in ranks.items()}
        if len(id_to_token) < len(ranks):
            raise ValueError("no two tokens may share a rank")
        self.pattern = pattern
        self.specials = dict(specials or {})
        all_tokens = id_to_token | {
            idx: name.encode()
            for name, idx in self.specials.items()
            if name and idx >= 0
        }
        if len(all_tokens) < len(id_to_token) + len(self.specials):
            raise ValueError(
                "each special token needs a name, and an id from 0 up that no other token has"
            )
        self.tokens = pa.array(
            [all_tokens.get(idx) for idx in range(max(all_tokens) + 1)], pa.binary()
        )
        self._ids = np.array(
            [idx for idx, token in id_to_token.items() if token], ID_TYPE
        )
        self._whole = PerfectHash(self.tokens.take(self._ids))
        self._merged = self._merged_ids = pa.array([], pa.binary())

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return dict(zip(self.tokens.take(self._ids).to_pylist(), self._ids.tolist()))

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Return the ids of distinct out-of-vocabulary pre-tokens, caching the results on each worker."""
        if self._merged.nbytes + self._merged_ids.nbytes > REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent pre-tokens tend to be seen first.
            older_half = slice(len(self._merged) // 2)
            self._merged, self._merged_ids = (
                self._merged[older_half],
                self._merged_ids[older_half],
            )
        indices = lookup_indices(self._merged, pieces)
        cache_misses = pieces.filter(indices < 0)
        indices[indices < 0] = len(self._merged) + np.arange(len(cache_misses))
        merged = [
            merge_bytes(piece, self._ranks)
            for piece in cache_misses.to_numpy(zero_copy_only=False)
        ]
        offsets = np.cumsum([0, *map(len, merged)]) * ID_TYPE.itemsize
        new_ids = from_byte_buffer(
            np.fromiter(chain.from_iterable(merged), ID_TYPE), offsets
        )
        self._merged = pa.concat_arrays([self._merged, cache_misses])
        self._merged_ids = pa.concat_arrays([self._merged_ids, new_ids])
        return self._merged_ids.take(indices)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids, treating special token strings as ordinary text."""
        pre_tokens = pre_tokenize(texts, self.pattern)
        pieces = pre_tokens.flatten().dictionary_encode()
        indices = self._whole.find(pieces.dictionary)
        direct_ids = from_byte_buffer(
            self._ids[indices], np.arange(len(indices) + 1) * ID_TYPE.itemsize
        )
        piece_ids = pc.replace_with_mask(
            direct_ids, indices < 0, self._merge(pieces.dictionary.filter(indices < 0))
        )
        ids, offsets = to_byte_buffer(piece_ids.take(pieces.indices))
        return from_byte_buffer(ids, offsets[pre_tokens.offsets.to_numpy()])

    def encode_with_specials(self, texts: pa.Array) -> pa.Array:
        """Encode each text, mapping special token strings to their ids by leftmost-longest match."""
        if not self.specials:
            return self.encode(texts)
        names = sorted(self.specials, key=len, reverse=True)
        special_regex = re.compile(f"({'|'.join(map(re.escape, names))})")
        segments = pa.array(
            [special_regex.split(text) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )
        id_lookup = pa.array(
            [np.array(self.specials[name], ID_TYPE).tobytes() for name in names]
        )
        special_ids = id_lookup.take(pc.index_in(segments.flatten(), pa.array(names)))
        ordinary_ids = self.encode(
            pc.if_else(special_ids.is_null(), segments.flatten(), "")
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                segments.offsets, pc.coalesce(special_ids, ordinary_ids)
            ),
            b"",
        )


def read_vocabulary(
    rank_file: str | None = None,
    pattern: str = SPLIT_PATTERN,
    specials: Mapping[str, int] | None = None,
) -> Vocabulary:
    """Load a file with one base64 token and rank per line. Defaults to `DEFAULT_RANK_FILE` in TOKENIZER_DIR."""
    lines = filter(
        None,
        Path(rank_file or tokenizer_path(DEFAULT_RANK_FILE)).read_bytes().splitlines(),
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return Vocabulary(ranks, pattern, specials)


def _decode_batch(encoded: pa.Array, tokens: pa.Array) -> pa.Array:
    """Decode each packed id sequence to bytes, or to null if it is malformed or has an id missing from `tokens`."""
    is_aligned = pc.equal(
        pc.bit_wise_and(pc.binary_length(encoded), ID_TYPE.itemsize - 1), 0
    ).fill_null(False)
    data, offsets = to_byte_buffer(pc.if_else(is_aligned, encoded, b""))
    ids = data.view(ID_TYPE)
    offsets = offsets // ID_TYPE.itemsize
    token_bytes = tokens.take(pa.array(ids, mask=ids >= len(tokens)))
    unknown_indices = (
        pc.indices_nonzero(token_bytes.is_null()).to_numpy().astype(np.int64)
    )
    text, starts = to_byte_buffer(token_bytes)
    is_valid = pc.and_(
        is_aligned, np.diff(np.searchsorted(unknown_indices, offsets)) == 0
    )
    return pc.if_else(is_valid, from_byte_buffer(text, starts[offsets]), None)


def _character_offsets(encoded: pa.Array, tokens: pa.Array) -> pa.Array:
    """Return the code point offset of each token's first byte, or null for values that `_decode_batch` rejects."""
    decoded = _decode_batch(encoded, tokens)
    data, offsets = to_byte_buffer(pc.if_else(decoded.is_valid(), encoded, b""))
    text, starts = to_byte_buffer(tokens.take(data.view(ID_TYPE)))
    cum_chars = np.cumulative_sum(
        text >> 6 != 0b10, dtype=np.int32, include_initial=True
    )
    row_offsets = (offsets // ID_TYPE.itemsize).astype(np.int32)
    char_offsets = (
        cum_chars[starts[:-1] + 1]
        - 1
        - cum_chars[starts[row_offsets[:-1]]].repeat(np.diff(row_offsets))
    )
    return pa.ListArray.from_arrays(
        row_offsets, np.maximum(char_offsets, 0), mask=decoded.is_null()
    )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, allow_specials: bool = False
) -> DataFrame:
    """Tokenize `text` and add `ids` and `n_tokens`, replacing any existing columns with those names.

    Null or empty text produces no ids, and long text is never truncated. Invalid UTF-8 is replaced with U+FFFD.
    Duplicate rows are preserved, and empty input gives empty output. Special token strings map to their ids only
    when `allow_specials` is set, which prevents crawled text from injecting them.
    """
    vocab_bc = broadcast_model(docs.sparkSession, vocabulary)

    def encode(texts: pa.Array) -> pa.Array:
        return (
            vocab_bc.value.encode_with_specials(texts)
            if allow_specials
            else vocab_bc.value.encode(texts)
        )

    ids = map_texts(encode, "binary", F.make_valid_utf8("text"))
    return docs.withColumn("ids", ids).withColumn(
        "n_tokens", F.expr(f"length(ids) DIV {ID_TYPE.itemsize}")
    )


def _map_ids(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    batch_fn: Callable[[pa.Array, pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Build a column by applying `batch_fn` to slices of `ids` and the broadcast vocabulary tokens."""
    tokens_bc = broadcast_model(encoded.sparkSession, vocabulary.tokens)

    @F.arrow_udf(result_type)
    def map_slices(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(ids[chunk], tokens_bc.value)
                for chunk in iter_slices(ids.fill_null(b""))
            ]
        )

    return map_slices("ids")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a binary `decoded` column, replacing any existing column with that name.

    The result is binary because a truncated sequence may end mid-character. Empty `ids` decode to empty bytes.
    A null value, an invalid byte length or an out-of-vocabulary id gives null. Duplicate rows are preserved, and
    empty input gives empty output.
    """
    return encoded.withColumn(
        "decoded", _map_ids(encoded, vocabulary, _decode_batch, "binary")
    )


def add_token_offsets(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_starts`, the code point offset in the decoded text of each token in `ids`.

    Use this to map text spans to tokens. A token that starts mid-character gets that character's offset.
    Edge cases are handled as in `decode_ids`, and any existing column with the same name is replaced.
    """
    return encoded.withColumn(
        "token_starts", _map_ids(encoded, vocabulary, _character_offsets, "array<int>")
    )
