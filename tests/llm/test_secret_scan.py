"""Tests for secret detection in plaintext and nested encodings. All credentials are synthetic."""

import base64
import bz2
import gzip
import hashlib
import io
import lzma
import random
import re
import textwrap
import zipfile
import zlib
from unittest import mock
from urllib.parse import quote, quote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import decoding, jobs
from starsift.llm.secret_scan import find_secrets, redact_secrets, scan_text
from tests.helpers import assert_rows_equal, rows
from tests.llm.corpus import (
    write_data_dir,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)

SECRET = "password=Tr0ub4dor.3"
ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"


def b64(raw: bytes) -> str:
    return base64.b64encode(raw).decode()


def zip_text(text: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in {
            "readme": "nothing here",
            "settings/app.ini": text,
        }.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "minimal url": lambda text: quote(text, safe=""),
    "escapes": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "entities": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "full width": lambda text: "".join(
        chr(ord(c) + 0xFEE0) if "!" <= c <= "~" else c for c in text
    ),
    "base64": lambda text: b64(text.encode()),
    "url-safe base64": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "folded base64": lambda text: base64.encodebytes(f"{'.' * 49} {text}".encode())
    .decode()
    .strip(),
    "utf-16": lambda text: b64(text.encode("utf-16")),
    "big-endian utf-32": lambda text: b64(text.encode("utf-32-be")),
    "gzip": lambda text: b64(gzip.compress(text.encode(), mtime=0)),
    "zlib": lambda text: b64(zlib.compress(text.encode())),
    "deflate": lambda text: b64(zlib.compress(text.encode(), wbits=-15)),
    "zip": lambda text: b64(zip_text(text)),
    "bzip2": lambda text: b64(bz2.compress(text.encode())),
    "xz": lambda text: b64(lzma.compress(text.encode(), preset=0)),
}


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 32
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def test_plaintext_findings_match_reference_patterns(spark, medium_dir, tmp_path):
    edge_case_texts = [
        f"😀 é API_KEY\" : '{'ab12' * 8}' {ACCESS_KEY_ID} {ACCESS_KEY_ID[:15]} {'f' * 31}",
        "token=secret: long-enough-value and toKen=1234567 and to\N{KELVIN SIGN}en=12345678",
        f"{generate_text(1, 400_000)} {SECRET}",
        f"{b64(SECRET.encode())} secret={ACCESS_KEY_ID}%41",
    ]
    docs = [
        *read_sample_rows(medium_dir),
        *make_edge_case_rows(),
        *enumerate(edge_case_texts, 5000),
    ]
    result = jobs.secret_findings(spark, write_data_dir(tmp_path, docs)).collect()

    def summarize_spans(spans):
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()

    assert_rows_equal(
        [row[:5] for row in result],
        [(doc[0], *summarize_spans(reference_spans(doc[1] or ""))) for doc in docs],
    )
    spans_by_doc_id = {row.doc_id: row.spans for row in result}
    assert all(
        spans_by_doc_id[doc[0]] == ",".join(reference_spans(doc[1] or ""))
        for doc in docs[:-1]
    )
    assert (
        spans_by_doc_id[5003]
        == "assign:0:28,assign:29:56,assign:29:59,access:36:56,access:36:59"
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(sorted(ENCODERS)), max_size=4))
def test_nested_encodings_are_decoded_and_mapped_to_source_offsets(encodings):
    encoded = SECRET
    for encoding in encodings:
        encoded = ENCODERS[encoding](encoded)
    spans = [
        (start, end)
        for kind, start, end, _ in scan_text(f"é 😀 {encoded} after")
        if kind == "assign"
    ]
    assert (4, 4 + len(encoded)) in spans
    assert all(4 <= start < end <= 4 + len(encoded) for start, end in spans)


@pytest.mark.parametrize(
    ("before", "hidden", "after", "encodings"),
    [
        ("a%20b%C3%A9 ", "pass%77ord%3D12345678", "%20c", ["url"]),
        ("body=%7B%22", quote_plus('password": "12345678'), "%22%7D", ["url"]),
        ("q=my+", quote_plus("token = 12345678"), "", ["url"]),
        ("run ", b64(SECRET.encode("utf-16-le")), "", ["base64", "unicode"]),
        ("", "to\N{ZERO WIDTH SPACE}ken=12345678", "", ["unicode"]),
        ('{\\"', 'secret\\": \\"12345678', '\\"}', ["unicode"]),
        ("example.", f"org/v1/{b64(SECRET.encode())}", "", ["base64"]),
        ("z=", quote(zlib.compress(SECRET.encode())), "&y", ["url", "zlib"]),
        ("", ENCODERS["url"](ENCODERS["gzip"](SECRET)), "", ["url", "base64", "gzip"]),
    ],
)
def test_span_covers_encoded_secret_and_lists_encodings(
    before, hidden, after, encodings
):
    assert scan_text(before + hidden + after) == [
        ("assign", len(before), len(before + hidden), encodings)
    ]


KEY_BODY = base64.encodebytes(random.Random(0).randbytes(120)).decode()
SECRET_FORMAT_CASES = [
    (
        "private_key",
        "",
        f"-----BEGIN PRIVATE KEY-----\n{KEY_BODY}-----END PRIVATE KEY-----",
        " more",
    ),
    (
        "private_key",
        "",
        f"-----BEGIN EC PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n\n{KEY_BODY[:100]}",
        " cut short",
    ),
    ("service_token", "use ", "ghp_" + "MadeUp" * 6, " here"),
    (
        "web_token",
        "Bearer ",
        f"""{b64(b'{"alg":"HS256"}')}.{b64(b'{"sub":"maybe"}')}.{"MadeUp" * 4}""",
        ".",
    ),
    ("url_password", "postgres://", "ann:made-up!", "@db.example.org:5432/shop"),
]


@pytest.mark.parametrize(("kind", "before", "secret", "after"), SECRET_FORMAT_CASES)
@pytest.mark.parametrize("escape", [str, quote, ENCODERS["entities"]])
def test_detects_known_credential_formats_in_plain_and_escaped_text(
    kind, before, secret, after, escape
):
    spans = [span[:3] for span in scan_text(escape(before + secret + after))]
    assert spans == [(kind, len(escape(before)), len(escape(before + secret)))]


def test_known_formats_are_listed_but_not_counted_and_near_misses_are_ignored(
    spark, tmp_path
):
    clean_text = "npm_config_cache, http://example.org:808080/a@b, -----BEGIN PRIVATE KEY----- opens a key file"
    docs = enumerate(
        [*("".join(parts) for _, *parts in SECRET_FORMAT_CASES), clean_text]
    )
    result = (
        jobs.secret_findings(spark, write_data_dir(tmp_path, docs))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.spans.split(":")[0] for row in result] == [
        *(kind for kind, *_ in SECRET_FORMAT_CASES),
        "",
    ]
    assert {row[1:5] for row in result} == {(0, 0, 0, hashlib.sha256().hexdigest())}


def test_nesting_depth_is_unlimited_and_each_occurrence_is_reported():
    encoded = SECRET
    for _ in range(200):
        encoded = quote(encoded)
    # The repeatedly escaped percent sign also matches the hex pattern, so exclude those spans.
    assert [span for span in scan_text(encoded) if span[0] != "hex"] == [
        ("assign", 0, len(encoded), ["url"] * 200)
    ]
    assert [span[1] for span in scan_text(f"{b64(SECRET.encode())} " * 3)] == [
        0,
        29,
        58,
    ]


def test_escape_chains_do_not_duplicate_long_text_across_layers():
    escaped_equals_signs = (
        "%" + "25" * 5000 + "3D",
        "&" + "amp;" * 3000 + "#61;",
        "\\" + "x5c" * 99 + "x3d",
    )
    encoded_secrets = [SECRET.replace("=", sign) for sign in escaped_equals_signs]
    text = " ".join([*encoded_secrets, generate_text(1, 5000)])
    assert (
        sum(
            layer.text.endswith(text[-100:])
            for layer in decoding.decode_layers(text, 0)
        )
        == 1
    )
    findings = [
        (text[start:end], encodings)
        for kind, start, end, encodings in scan_text(text)
        if kind == "assign"
    ]
    assert findings == list(
        zip(encoded_secrets, [["url"] * 5001, ["unicode"] * 3001, ["unicode"] * 100])
    )


def test_plaintext_around_alternating_escapes_is_scanned_once():
    equals_sign = "="
    for level in range(300):
        equals_sign = (
            ENCODERS["url" if level % 2 else "entities"](equals_sign[0])
            + equals_sign[1:]
        )
    prefix = f"{generate_text(1, 50_000)} "
    encoded = SECRET.replace("=", equals_sign)
    text = f"{prefix}{encoded} {generate_text(2, 50_000)}"
    assert sum(len(layer.text) for layer in decoding.decode_layers(text, 0)) < 2 * len(
        text
    )
    assert scan_text(text) == [
        ("assign", len(prefix), len(prefix + encoded), ["url", "unicode"] * 150)
    ]


TEXT_FRAGMENTS = [
    "a few plain words",
    "token",
    "abcdefghij",
    "%3D",
    "&#58;",
    "%26#61;",
    "%20",
    "pass%77ord",
    "слово",
    "",
    "12",
]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=20, max_size=60))
def test_skipping_plaintext_regions_does_not_change_spans(fragments):
    text = " ".join(fragments)
    with mock.patch.object(
        decoding, "_stretches", lambda full_text, _pattern: [(0, len(full_text))]
    ):
        expected = [span[:3] for span in scan_text(text)]
    assert [span[:3] for span in scan_text(text)] == expected


def test_decoding_terminates_on_cycles(monkeypatch):
    def reverse_layer(layer):
        yield decoding.Layer(layer.text[::-1], layer, lambda start, end: (start, end))

    monkeypatch.setattr(decoding, "_inner_layers", reverse_layer)
    assert [layer.text for layer in decoding.decode_layers("abc", 0)] == ["abc", "cba"]


def test_stream_exceeding_decompression_limit_is_reported_as_opaque():
    gzip_bomb = ENCODERS["gzip"](" " * 100_000 + SECRET)
    assert [span[:3] for span in scan_text(gzip_bomb, max_inflated=1000)] == [
        ("opaque", 0, len(gzip_bomb))
    ]
    assert [span[:3] for span in scan_text(gzip_bomb)] == [
        ("assign", 0, len(gzip_bomb))
    ]


@pytest.mark.parametrize("compress", [gzip.compress, zlib.compress, lzma.compress])
@pytest.mark.parametrize("n_words", [0, 5000])
def test_scans_recoverable_prefix_of_corrupted_stream(compress, n_words):
    # The last byte is corrupted on purpose.
    stream = compress(f"{generate_text(1, n_words)} {SECRET}".encode())
    for corrupted in map(b64, (stream[:-1] + bytes([stream[-1] ^ 1]), stream[:-3])):
        assert [span[:3] for span in scan_text(corrupted)] == [
            ("assign", 0, len(corrupted))
        ]


def test_concatenated_streams_map_to_separate_spans():
    clean_stream, secret_stream = (
        ENCODERS["url"]("é") + quote(gzip.compress(text.encode(), mtime=0))
        for text in ("hello", SECRET)
    )
    start = 5000 * len(clean_stream)
    expected = (
        "assign",
        start + len(ENCODERS["url"]("é")),
        start + len(secret_stream),
        ["url", "gzip"],
    )
    assert scan_text(clean_stream * 5000 + secret_stream + clean_stream) == [expected]


@pytest.mark.parametrize(("link", "length"), [("26#37;", 170_000), ("%3", 20_000)])
def test_long_nested_escape_chain_has_bounded_layer_count(link, length):
    text = SECRET.replace("=", f"%{link * length}3D")
    layers = list(decoding.decode_layers(text))
    assert len(layers) == decoding.MAX_SEPARATE_LAYERS + 2
    assert (layers[-1].text, layers[-1].locate(0, len(SECRET))) == (
        SECRET,
        (0, len(text)),
    )


def test_scans_both_ends_of_stream_larger_than_one_window():
    stream = ENCODERS["gzip"](f"{ACCESS_KEY_ID} {'.' * (34 << 20)} {SECRET}")
    assert [span[:3] for span in scan_text(stream)] == [
        ("assign", 0, len(stream)),
        ("access", 0, len(stream)),
    ]


@pytest.mark.parametrize("compression", ["gzip", "deflate", "bzip2", "xz"])
def test_window_boundaries_preserve_secrets_and_clean_stream_has_no_findings(
    monkeypatch, compression
):
    monkeypatch.setattr(decoding, "WINDOW_BYTES", 3000)
    monkeypatch.setattr(decoding, "OVERLAP_BYTES", 40)
    secrets = [f"token={number:08}" for number in range(5000)]
    windows = [
        layer.text
        for layer in decoding.decode_layers(ENCODERS[compression](" ".join(secrets)))
    ]
    assert set(secrets) <= {word for window in windows for word in window.split()}
    assert (
        scan_text(ENCODERS[compression](generate_text(1, 9000)), max_inflated=0) == []
    )


def test_scans_content_within_decompression_limit():
    gzip_bomb = ENCODERS["gzip"](SECRET + " " * 100_000)
    assert [span[0] for span in scan_text(gzip_bomb, max_inflated=1000)] == [
        "assign",
        "opaque",
    ]


@pytest.mark.parametrize(
    ("width", "fold"),
    [(4, "\n"), (10, "\r\n"), (40, "\n    "), (64, "\n\t"), (100, "\n  ")],
)
def test_detects_secret_in_line_wrapped_base64_at_any_width_and_indent(width, fold):
    encoded = b64(f"{'.' * (width * 3 // 4 - 6)} {SECRET}".encode())
    wrapped = fold.join(textwrap.wrap(encoded, width))
    assert ("assign", 9, 9 + len(wrapped), ["base64"]) in scan_text(
        f"key: |\n  {wrapped} # more"
    )
    assert re.search(decoding.ANY_ENCODING_PATTERN, wrapped)


def test_patterns_have_no_match_length_limit():
    web_token = f"eyJ{'MadeUp' * 200}.eyJ{'MadeUp' * 4}.{'MadeUp' * 4}"
    form_encoded = f"token{'+' * 99}%3D{'+' * 99}12345678"
    assert scan_text(web_token) == [("web_token", 0, len(web_token), [])]
    assert scan_text(form_encoded) == [("assign", 0, len(form_encoded), ["url"])]
    assert scan_text(f"{'eyJ' * 50_000} {'+' * 150_000}") == []


def test_random_bytes_produce_no_false_positives():
    rng = random.Random(0)
    assert (
        scan_text(
            " ".join(b64(rng.randbytes(size)) for size in (*range(12, 400), 100_000))
        )
        == []
    )


def test_redaction_removes_secrets_and_preserves_other_content(spark):
    doc_with_secrets = (
        1,
        f"a token = {'ab12' * 10} b {ENCODERS['gzip'](ACCESS_KEY_ID)} c",
        None,
        None,
    )
    docs_df = add_conflicting_columns(
        documents(spark, [doc_with_secrets, *make_edge_case_rows()]), "secrets"
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_rows_equal(
        redacted_df.select(docs_df.columns[:4]),
        [(1, "a [REDACTED] b [REDACTED] c", None, None), *make_edge_case_rows()],
    )
    assert rows(find_secrets(redacted_df).select("secrets").distinct()) == [([],)]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_secrets(documents(spark, [])).count()
        == redact_secrets(documents(spark, [])).count()
        == 0
    )
