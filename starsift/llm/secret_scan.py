"""Detect and redact credentials, including those nested in multiple layers of encoding.

Each text is decoded by the worklist algorithm in `decoding`, every layer is scanned with the same rules, and
matches are mapped back to offsets in the original text. This runs as a single map stage with no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import map_texts
from starsift.llm.decoding import ANY_ENCODING_PATTERN, Span, decode_layers

# Decompression bomb guard: maximum decompressed bytes across all streams in one text, or 0 for no limit.
MAX_DECOMPRESSED_BYTES = 1 << 30
# Kind reported for a stream that exceeds the limit. The remainder is not scanned, so it is treated as a secret.
OPAQUE = "opaque"


@dataclass(frozen=True)
class Rule:
    """Detection rule for leftmost, non-overlapping `pattern` matches whose `group` has at least `min_length` characters.

    The pattern must be valid in both Python and RE2, and must not match across four words of ordinary prose.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    reported_group: int = 0

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the span of `reported_group` for each qualifying match."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span(self.reported_group)
            for match in matches
            if len(match[self.group]) >= self.min_length
        )


# Published access token formats for code hosts, package registries, and chat, payment and cloud services.
_SERVICE_TOKENS = (
    r"gh[pousr]_[A-Za-z0-9]{36,}",
    r"github_pat_\w{82,}",
    r"glpat-[\w-]{20,}",
    r"npm_[A-Za-z0-9]{36,}",
    r"pypi-AgE[\w-]{50,}",
    r"xox[abprs]-[0-9][\w-]{19,}",
    r"[rs]k_live_[A-Za-z0-9]{20,}",
    r"AIza[\w-]{35,}",
)
# Matches the BEGIN line, any header lines, the body, and the END line unless the key is truncated.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:\r?\n[A-Za-z-]{1,20}:(?: \S+){1,4}){0,4}"
    r"(?:\s*[A-Za-z0-9+/=]{16,})+"
    r"(?:[A-Za-z0-9+/=\s]{0,80}-----END [A-Z ]{1,40}-----)?"
)

# General rules come first, followed by format-specific rules.
RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        1,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("service_token", "|".join(_SERVICE_TOKENS)),
    # Also match a bare JWT header, so that a long one is not rescanned from every byte offset.
    Rule("web_token", r"eyJ[\w-]{8,}(\.eyJ[\w-]{8,}\.[\w-]{16,}|)", 1, 1),
    Rule("url_password", r"://([\w.%+-]*:([^\s/@]+))@", 6, 2, reported_group=1),
)
GENERAL_KINDS = ("assign", "access", "hex")
KINDS = (*(rule.kind for rule in RULES), OPAQUE)

_PREFILTER_PATTERN = "|".join([*(rule.pattern for rule in RULES), ANY_ENCODING_PATTERN])
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, encodings: array<string>>>"
)
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "encodings": pa.list_(pa.string()),
        }
    )
)


def scan_text(
    text: str, max_inflated: int = MAX_DECOMPRESSED_BYTES
) -> list[tuple[str, int, int, list[str]]]:
    """Return the secret spans in a single text. See `find_secrets` for the format."""
    encodings_by_span = {}
    for layer in decode_layers(text, max_inflated):
        if layer.text is None:
            spans = [(OPAQUE, (0, 1))]
        else:
            spans = [
                (rule.kind, span) for rule in RULES for span in rule.spans(layer.text)
            ]
        for kind, span in spans:
            if (source_span := (kind, *layer.locate(*span))) not in encodings_by_span:
                encodings_by_span[source_span] = layer.encodings(*span)
    sorted_spans = sorted(
        encodings_by_span, key=lambda span: (span[1], KINDS.index(span[0]), span[2])
    )
    return [(*span, encodings_by_span[span]) for span in sorted_spans]


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Replace texts that match no rule or decoder pattern with None, in one linear pass."""
    matches = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        texts[row].as_py() if matched else None for row, matched in enumerate(matches)
    ]


def find_secrets(
    docs: DataFrame, max_inflated: int = MAX_DECOMPRESSED_BYTES
) -> DataFrame:
    """Scan each `text` in full and add `secrets`: (kind, start, end, encodings) spans sorted by start, then kind.

    Offsets are in code points of the original text, and `end` is exclusive. `encodings` lists the decoded layers,
    outermost first, and is empty for a plaintext secret. For a URL- or Unicode-escaped secret, the span covers
    only its own characters; for one in base64, UTF-16 or a compressed stream, it covers the whole encoded run.

    Null and empty texts have no spans. All rows are preserved, including duplicates, and empty input gives empty
    output. Other columns are preserved, but an existing `secrets` column is overwritten.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                scan_text(text, max_inflated) if text else []
                for text in _prefilter_texts(texts)
            ],
            _ARROW_SPANS_TYPE,
        )

    return docs.withColumn("secrets", map_texts(scan_batch, _SPANS_SCHEMA, "text"))


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    max_inflated: int = MAX_DECOMPRESSED_BYTES,
) -> DataFrame:
    """Replace the spans that `find_secrets` detects in `text` with `placeholder`, merging overlapping spans.

    Null and empty texts are unchanged, and texts are scanned in full regardless of length. All rows are preserved,
    including duplicates, as are all columns regardless of name. Empty input gives empty output.
    """

    def redact(text: str) -> str | None:
        segments, cursor = [], 0
        for _, start, end, _ in scan_text(text, max_inflated):
            if start >= cursor:
                segments += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*segments, text[cursor:]]) if segments else None

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and redact(text) for text in _prefilter_texts(texts)], pa.string()
        )

    return docs.withColumn(
        "text", F.coalesce(map_texts(redact_batch, "string", "text"), "text")
    )
