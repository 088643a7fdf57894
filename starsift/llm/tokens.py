"""Encode texts as token ids using a tokenizer file from the `tokenizers` library.

Token ids are packed into binary values, four little-endian bytes each, so Spark can transfer and store them
without per-element processing.
"""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starsift.errors import ConfigurationError
from starsift.llm.batches import (
    from_byte_buffer,
    lookup_indices,
    to_byte_buffer,
    broadcast_model,
)

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Bytes of text per encoding batch, and bytes of words in each worker's word-to-ids cache.
ENCODE_BATCH_BYTES = 4 << 20
REMEMBERED_BYTES = 24 << 20


def _is_byte_level_bpe(config: dict) -> bool:
    """Return whether this is plain byte-level BPE, where no token crosses an offset from `_find_word_boundaries`."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets where the byte-level pre-tokenizer always splits, regardless of context.

    These are where ASCII whitespace follows a visible character, and where an ASCII non-letter follows a letter.
    """
    is_space = (data == 0x20) | (data - np.uint8(0x09) < 5)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] | is_letter[:-1] & ~is_letter[
        1:
    ] & (data[1:] < 0x80)
    # Non-ASCII whitespace has lead byte C2 or E1 to E3, so never split after a character with one of these.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= data[:-2] - np.uint8(0xE1) >= 3
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Caching encoder that produces the same ids as tokenizing each full text without adding special tokens.

    Most words in a corpus are repeats, so with byte-level BPE each word is tokenized once per worker and cached.
    Other tokenizers, and texts that contain an added token, fall back to full-text tokenization.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._by_word = _is_byte_level_bpe(config)
        self._added = "|".join(
            rf"\Q{token['content']}\E" for token in config["added_tokens"]
        )
        self._forget()

    def _forget(self) -> None:
        self._words = self._word_ids = pa.array([], pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark runs one task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _learn(self, words: pa.Array, batch_size: int = 256) -> None:
        """Tokenize new words in batches and cache them, using token byte lengths to split the ids by word."""
        word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(word_strings), batch_size):
            batch = [word_strings[start : start + batch_size]]
            ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, ID_TYPE)
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), to_byte_buffer(words)[1], side="right"
        )
        self._words = pa.concat_arrays([self._words, words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, from_byte_buffer(ids, token_offsets * ID_TYPE.itemsize)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each word, tokenizing any cache misses. `words` must be distinct."""
        if self._words.nbytes > REMEMBERED_BYTES:
            self._forget()
        cache_indices = lookup_indices(self._words, words)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return self._word_ids.take(cache_indices)

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = pc.dictionary_encode(from_byte_buffer(data, boundaries))
        ids, id_offsets = to_byte_buffer(
            self._look_up(words.dictionary).take(words.indices)
        )
        encoded = from_byte_buffer(
            ids, id_offsets[np.searchsorted(boundaries, offsets)]
        )
        if (
            self._added
            and (
                has_added_token := pc.match_substring_regex(texts, self._added)
            ).true_count
        ):
            return pc.replace_with_mask(
                encoded,
                has_added_token,
                self._encode_whole(texts.filter(has_added_token)),
            )
        return encoded

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts`, each terminated by `end_id`, and the token count per text."""
        data, offsets = to_byte_buffer(
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        offsets = offsets // ID_TYPE.itemsize
        return np.insert(data.view(ID_TYPE), offsets[1:], end_id), np.diff(offsets) + 1


def tokenizer_path(name: str) -> str:
    """Return the path of file `name` in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError("name a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast:
    """Broadcast an `Encoder` so that executors do not need a copy of the tokenizer file.

    Defaults to `byte_bpe_50k.json` in the directory set by the TOKENIZER_DIR environment variable.
    """
    return broadcast_model(
        spark,
        Encoder(
            Path(tokenizer_file or tokenizer_path(DEFAULT_TOKENIZER)).read_text(
                encoding="utf-8"
            )
        ),
    )
