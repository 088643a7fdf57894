"""Test byte-level BPE against tiktoken, and its components against reference implementations."""

import base64
import hashlib
import subprocess
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from starsift.llm import byte_bpe, jobs
from starsift.llm.byte_bpe import (
    Vocabulary,
    decode_ids,
    encode_texts,
    add_token_offsets,
    read_vocabulary,
)
from starsift.llm.perfect_hash import PerfectHash
from starsift.llm.pre_tokens import SPLIT_PATTERN, pre_tokenize
from starsift.llm.tokens import tokenizer_path
from starsift.session import BATCH_BYTES
from tests.helpers import assert_rows_equal, get_physical_plan, rows
from tests.llm.corpus import (
    write_data_dir,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
SPECIAL_TOKENS = {"<|end|>": 50_256, "<é>": 50_300}
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.text("''  \n\tstrevmldS1.é½\xa0 \x1c\x85漢😀", max_size=14),
    min_size=1,
    max_size=4,
)


@cache
def ranks():
    lines = Path(tokenizer_path(byte_bpe.DEFAULT_RANK_FILE)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@cache
def vocabulary():
    return read_vocabulary()


def make_tiktoken_encoding(mergeable_ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=mergeable_ranks, special_tokens={}
    )


@cache
def usual_library():
    return make_tiktoken_encoding(ranks())


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def assert_same_ids(vocab, reference, texts):
    assert vocab.encode(pa.array(texts)).to_pylist() == [
        packed(reference.encode_ordinary(text)) for text in texts
    ]


def test_job_digests_match_tiktoken_for_sample_and_edge_case_rows(
    spark, small_dir, tmp_path
):
    data = [
        *read_sample_rows(small_dir),
        *make_edge_case_rows(),
        (-1, "<|endoftext|>"),
        (-2, "ab" * 50_000 + " " * 9000 + "=" * 9001),
    ]
    expected = []
    for doc_id, text, *_ in data:
        ids = usual_library().encode_ordinary(text or "")
        digests = (
            hashlib.sha256(payload).hexdigest()
            for payload in (packed(ids), (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    result_df = jobs.byte_pair_round_trip(spark, write_data_dir(tmp_path, data))
    assert result_df.dtypes[1:] == [
        ("n_tokens", "bigint"),
        ("ids_sha256", "string"),
        ("decoded_sha256", "string"),
    ]
    assert_rows_equal(result_df, expected)


def test_job_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    def measure_batch_sizes(docs_df, _vocabulary):
        batch_size_udf = F.arrow_udf(
            lambda texts: pa.repeat(texts.nbytes, len(texts)), "bigint"
        )
        return docs_df.coalesce(1).withColumns(
            {"n_tokens": batch_size_udf("text"), "ids": F.lit(b"")}
        )

    monkeypatch.setattr(byte_bpe, "encode_texts", measure_batch_sizes)
    data = [(doc_id, "a" * (BATCH_BYTES // 16)) for doc_id in range(48)]
    session = spark.newSession()
    session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    sizes_df = jobs.byte_pair_round_trip(session, write_data_dir(tmp_path, data))
    assert max(size for (size,) in rows(sizes_df, "n_tokens")) < 2 * BATCH_BYTES


@settings(max_examples=1000, deadline=None)
@given(EDGE_CASE_TEXTS_STRATEGY)
def test_pre_tokenize_matches_split_pattern(texts):
    matches = [
        [match.encode() for match in regex.findall(SPLIT_PATTERN, text)]
        for text in texts
    ]
    assert pre_tokenize(pa.array(texts)).to_pylist() == matches


@pytest.mark.parametrize(
    ("kind", "example"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_unicode_character_classes_match_tiktoken(kind, example):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    is_single_pre_token = (
        pre_tokenize(pa.array([example + character for character in characters]))
        .value_lengths()
        .to_numpy()
        == 1
    )
    expected = bytes(
        make_tiktoken_encoding(BYTE_RANKS, kind).encode_ordinary("".join(characters))
    ).decode()
    assert (
        "".join(pa.array(characters).filter(is_single_pre_token).to_pylist())
        == expected
    )


@settings(max_examples=200, deadline=None)
@given(EDGE_CASE_TEXTS_STRATEGY | st.lists(st.text(), min_size=1, max_size=3))
def test_token_ids_match_tiktoken_for_arbitrary_text(texts):
    assert_same_ids(vocabulary(), usual_library(), texts)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=30), min_size=1),
)
def test_merge_ties_and_unreachable_tokens_match_tiktoken(tokens, texts):
    synthetic_ranks = {
        **BYTE_RANKS,
        **{token.encode(): 300 + 2 * n for n, token in enumerate(tokens)},
    }
    assert_same_ids(
        Vocabulary(synthetic_ranks), make_tiktoken_encoding(synthetic_ranks), texts
    )


def test_token_ids_match_tiktoken_with_custom_pattern_and_small_cache(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", 500)
    pattern = r"[^\r\n\p{L}\p{N}]?\p{L}+|\p{N}{1,3}|(\s)+|."
    vocab = Vocabulary(ranks(), pattern)
    reference = make_tiktoken_encoding(ranks(), pattern)
    for seed in (1, 2, 1, 3):
        assert_same_ids(vocab, reference, [generate_text(seed), "", "(12345678)\r\n"])


def test_perfect_hash_is_minimal_and_rejects_unknown_and_duplicate_keys():
    keys = pa.array(list(ranks()))
    perfect_hash = PerfectHash(keys)
    assert (
        sorted(perfect_hash.slots(keys))
        == perfect_hash.find(keys).tolist()
        == list(range(len(keys)))
    )
    unknown_keys = [b"", b"x" * 1000, *(key + b"\xff\x00" for key in ranks())]
    assert set(perfect_hash.find(pa.array(unknown_keys))) == {-1}
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash(pa.array([b"a", b"a"]))


def test_merges_only_out_of_vocabulary_pre_tokens_and_caches_results(monkeypatch):
    merge_calls = []
    original_merge = byte_bpe.merge_bytes
    monkeypatch.setattr(
        byte_bpe,
        "merge_bytes",
        lambda pre_token, token_ranks: merge_calls.append(pre_token)
        or original_merge(pre_token, token_ranks),
    )
    vocab = Vocabulary({**BYTE_RANKS, b" the": 256})
    for _ in range(2):
        vocab.encode(pa.array([" the cat the cat."]))
    assert merge_calls == [b" cat"]


def test_pickled_vocabulary_works_without_starsift_installed():
    script = "import pickle, pyarrow, sys; sys.modules['starsift'] = None; "
    script += (
        "pickle.load(sys.stdin.buffer).encode(pyarrow.array(['some unheardof words']))"
    )
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(vocabulary()),
        check=True,
    )


def test_vocabulary_rejects_invalid_ranks():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="share a rank"):
        Vocabulary({**BYTE_RANKS, b"ab": 0})


def test_decodes_invalid_ids_to_null_and_partial_characters_to_raw_bytes(spark):
    values = [
        packed([97, 300]),
        None,
        b"",
        packed([97, 299]),
        packed([2**32 - 1]),
        b"abc",
        packed([0xC3]),
    ]
    ids_df = spark.createDataFrame(
        pa.table({"n": range(len(values)), "ids": values})
    ).coalesce(1)
    decoded = [
        value
        for _, value in rows(
            decode_ids(ids_df, Vocabulary({**BYTE_RANKS, b"bc": 300})), "n", "decoded"
        )
    ]
    assert decoded == [b"abc", None, b"", None, None, None, b"\xc3"]


def test_round_trip_handles_column_conflicts_invalid_utf8_and_empty_input_without_shuffle(
    spark, capsys
):
    # The synthetic text is deliberately invalid UTF-8.
    docs_df = add_conflicting_columns(
        spark.sql("SELECT string(X'61FF62') AS text"), "ids", "n_tokens", "decoded"
    )
    result_df = decode_ids(encode_texts(docs_df, vocabulary()), vocabulary())
    assert rows(result_df, "decoded", "`a.b`") == [("a�b".encode(), "mine")]
    assert "Exchange" not in get_physical_plan(result_df, capsys)
    assert (
        decode_ids(
            encode_texts(documents(spark, []), vocabulary()), vocabulary()
        ).collect()
        == []
    )


def test_special_tokens_are_encoded_only_when_allowed_and_round_trip(spark):
    vocab = Vocabulary(ranks(), specials=SPECIAL_TOKENS)
    reference = tiktoken.Encoding(
        "marked",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks(),
        special_tokens=SPECIAL_TOKENS,
    )
    special_token_texts = [
        "<|end|>",
        "a  <|end|><|end|>'s <é> b<|end|",
        "<<é>>\n<|end|>" * 5000,
    ]
    data = [*enumerate(special_token_texts), *make_edge_case_rows()]
    for allowed in (set(), set(SPECIAL_TOKENS)):
        result_df = decode_ids(
            encode_texts(documents(spark, data), vocab, allow_specials=bool(allowed)),
            vocab,
        )
        texts = [text or "" for _, text, *_ in data]
        ids = [
            packed(
                reference.encode(text, allowed_special=allowed, disallowed_special=())
            )
            for text in texts
        ]
        assert sorted(rows(result_df, "ids", "decoded")) == sorted(
            zip(ids, map(str.encode, texts))
        )


def test_special_tokens_use_longest_match_and_reject_invalid_definitions():
    vocab = Vocabulary(BYTE_RANKS, specials={"<a": 300, "<a>": 301})
    assert vocab.encode_with_specials(pa.array(["<a><a<", ""])).to_pylist() == [
        packed([301, 300, ord("<")]),
        b"",
    ]
    for specials in ({"<a>": 7}, {"<a>": 300, "<b>": 300}, {"": 300}, {"<a>": -1}):
        with pytest.raises(ValueError, match="special"):
            Vocabulary(BYTE_RANKS, specials=specials)


def test_token_offsets_match_tiktoken(spark):
    data = [(1, "漢字 𝒳😀 naïve"), *make_edge_case_rows()]
    encoded_df = encode_texts(
        add_conflicting_columns(documents(spark, data), "token_starts"), vocabulary()
    )
    offsets_df = add_token_offsets(encoded_df, vocabulary())
    expected = [
        usual_library().decode_with_offsets(
            usual_library().encode_ordinary(row[1] or "")
        )[1]
        for row in data
    ]
    assert sorted(row.token_starts for row in offsets_df.collect()) == sorted(expected)
    assert add_token_offsets(encoded_df.limit(0), vocabulary()).collect() == []


def test_token_offsets_are_null_for_invalid_ids(spark):
    values = [None, b"", b"odd", packed([97, 999]), packed([0xA9, 0xC3, 0xA9, 97])]
    ids_df = spark.createDataFrame(
        enumerate(values), "doc_id bigint, ids binary"
    ).coalesce(1)
    offset_rows = (
        add_token_offsets(ids_df, Vocabulary(BYTE_RANKS)).orderBy("doc_id").collect()
    )
    assert [row.token_starts for row in offset_rows] == [
        None,
        [],
        None,
        None,
        [0, 0, 0, 1],
    ]
