"""Tests that word-by-word encoding produces the same token IDs as tokenizing the full text."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.errors import ConfigurationError
from starsift.llm import tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids, generate_text

WHITESPACE_CHARS = [
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
] + ["\N{MONGOLIAN VOWEL SEPARATOR}"]
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *" " * 12,
    *"\n\naZsé×漢😀19.,'<|@[`{\x00\x7f",
    "'s",
    "'ll",
    "n't",
    "word",
    "<|endoftext|>",
]


def load_encoder(tokenizer_name):
    return tokens.Encoder(
        Path(os.environ["TOKENIZER_DIR"], tokenizer_name).read_text(encoding="utf-8")
    )


@pytest.fixture(scope="module")
def encoder():
    return load_encoder(tokens.DEFAULT_TOKENIZER)


def assert_encoding_matches_reference(
    encoder, texts, tokenizer_name=tokens.DEFAULT_TOKENIZER
):
    ids, lengths = encoder.encode(pa.array(["before", *texts, "after"])[1:-1], 7)
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == [
        reference_token_ids(text, 7, tokenizer_name) for text in texts
    ]


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(encoder, texts):
    assert_encoding_matches_reference(encoder, texts)


def test_word_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    for seed in range(8):
        assert_encoding_matches_reference(
            encoder, [generate_text(seed), generate_text(seed, lang="ru")]
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_texts_match_reference_across_tokenizers(name):
    assert_encoding_matches_reference(load_encoder(name), EDGE_CASE_TEXTS[1:], name)


def test_missing_tokenizer_config_raises(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError):
        tokens.broadcast_encoder(spark)
