"""Decode the nested encoding layers of a text and map decoded spans back to their source offsets."""

import base64
import bz2
import hashlib
import html
import json
import lzma
import math
import re
import unicodedata
import zlib
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import islice
from operator import itemgetter
from urllib.parse import unquote_to_bytes

Span = tuple[int, int]

# A plus sign next to an escaped `:` or `=` is a form-encoded space.
_PERCENT_ESCAPE = r"(?:(?<!\+)\+++)?%3[adAD]\+*|%[c-fC-F][0-9a-fA-F](?:%[89abAB][0-9a-fA-F]){1,3}|%[0-9a-fA-F]{2}"
# Backslash escapes, HTML character references, full-width ASCII, and zero-width characters.
_UNICODE_ESCAPE = (
    r"""\\u[0-9a-fA-F]{4}|\\U000[0-9a-fA-F]{5}|\\u\{[0-9a-fA-F]{1,5}\}|\\x[0-9a-fA-F]{2}|\\["'/\\nrt]"""
    r"|&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&[a-z]{2,8};"
    "|[\N{FULLWIDTH EXCLAMATION MARK}-\N{FULLWIDTH TILDE}\N{SOFT HYPHEN}"
    "\N{ZERO WIDTH SPACE}-\N{ZERO WIDTH JOINER}\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}]"
)
# Standard or URL-safe base64, either on one line or line-wrapped as in email, key files and YAML.
_DIGIT, _FOLD = "[A-Za-z0-9+/_-]", r"\r?\n[ \t]*"
_BASE64_PADDING = rf"(?:=?{_FOLD}==?(?!\S)|={{0,2}})"
_BASE64_LINES = rf"(?<!{_DIGIT})(?:{_DIGIT}++(?:{_FOLD}{_DIGIT}++)++|{_DIGIT}{{16,}}){_BASE64_PADDING}"
_MIN_BASE64_LENGTH = 16
# Uses only syntax supported by both Python and RE2, so it can prefilter whole batches.
ANY_ENCODING_PATTERN = (
    f"%[0-9a-fA-F]{{2}}|{_UNICODE_ESCAPE}|(?:{_DIGIT}(?:{_FOLD})?){{16}}"
)

# Size and overlap of the sliding windows used to read a compressed stream.
WINDOW_BYTES, OVERLAP_BYTES = 32 << 20, 1 << 20
# After this many consecutive escape layers, all remaining escapes are decoded in a single pass.
MAX_SEPARATE_LAYERS = 8

# No decoder changes a short word without ASCII uppercase letters, and no secret spans four such words.
_PLAIN_WORD = r"[^\W\d_A-Z\N{FULLWIDTH EXCLAMATION MARK}-\N{FULLWIDTH TILDE}]{1,15}+ "
_PROSE_PATTERN = re.compile(
    f" (?:{_PLAIN_WORD}){{2}}((?:{_PLAIN_WORD}(?=(?:{_PLAIN_WORD}){{2}}))++)"
)

_MAX_ESCAPE_LENGTH = 10
_CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
# Magic bytes and decompressor factory per format. The zip pattern captures the sizes of two header fields to skip.
_COMPRESSION_FORMATS = {
    "gzip": (rb"\x1f\x8b\x08", lambda: zlib.decompressobj(31)),
    "zlib": (rb"\x78[\x01\x5e\x9c\xda]", lambda: zlib.decompressobj()),
    "zip": (
        rb"(?s)PK\x03\x04.{4}\x08\x00.{16}(..)(..)",
        lambda: zlib.decompressobj(-15),
    ),
    "deflate": (rb"\A", lambda: zlib.decompressobj(-15)),
    "bzip2": (rb"BZh[1-9]", lambda: bz2.BZ2Decompressor()),
    "xz": (rb"\xfd7zXZ\x00", lambda: lzma.LZMADecompressor(memlimit=128 << 20)),
}
# Input and output byte limits per decompress call. Deflate cannot reach the output limit from an input this small.
_FEED_BYTES, _PIECE_BYTES = 1024, 2 << 20
# Random data that happens to look like a stream header rarely decodes for this many bytes.
_MIN_CORRUPT_STREAM_BYTES = 20


@dataclass(frozen=True)
class Layer:
    """One decoded view of all or part of a text. `text` is None if decompressing it would exceed the budget.

    `to_outer` maps a span to its offsets in the `outer` layer, and `undone` lists the encodings between the two.
    `n_escaped` is the number of consecutive escape layers ending with this one.
    """

    text: str | None
    outer: "Layer | None" = None
    to_outer: Callable[[int, int], Span] | None = None
    undone: Callable[[int, int], list[str]] | None = None
    n_escaped: int = 0

    def locate(self, start: int, end: int) -> Span:
        """Map a span of this layer back to its span in the original text."""
        layer = self
        while layer.outer:
            (start, end), layer = layer.to_outer(start, end), layer.outer
        return start, end

    def encodings(self, start: int, end: int) -> list[str]:
        """Return the encodings that were decoded to reach a span of this layer, outermost first."""
        names, layer = [], self
        while layer.outer:
            names += reversed(layer.undone(start, end))
            (start, end), layer = layer.to_outer(start, end), layer.outer
        return names[::-1]


def _as_text(raw: bytes) -> str:
    """Decode UTF-8, preserving invalid bytes as surrogates so that `_as_bytes` can restore them."""
    return raw.decode("utf-8", "surrogateescape")


def _as_bytes(text: str) -> bytes:
    return text.encode("utf-8", "surrogateescape")


def _decode_percent_escape(escape: str) -> str:
    return _as_text(unquote_to_bytes(escape.replace("+", " ")))


def _decode_unicode_escape(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[0] != "\\":
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    if len(escape) == 2:
        return _CONTROL_ESCAPES.get(escape[1], escape[1])
    return chr(int(escape[2:].strip("{}"), 16)).encode("utf-8", "replace").decode()


def _scan_escape_chain(
    escape: re.Match, decode: Callable[[str], str]
) -> tuple[int, int]:
    """Return the end offset and depth of a repeatedly escaped escape character, as in `%252525` or `&amp;amp;`.

    Crawled text contains chains hundreds of levels deep, whose intermediate layers differ only in chain length.
    """
    escape_char = escape[0][0]
    end = escape.end()
    depth = 1
    while match := escape.re.match(
        escape_char + escape.string[end : end + _MAX_ESCAPE_LENGTH]
    ):
        if escape_char in match[0][1:] or decode(match[0]) != escape_char:
            break
        end, depth = end + len(match[0]) - 1, depth + 1
    return end, depth


def _stretches(text: str, pattern: str) -> Iterator[Span]:
    """Split on runs of plain prose and yield the spans that contain an escape. Each can be decoded independently."""
    escape_regex, start = re.compile(pattern), 0
    while escape := escape_regex.search(text, start):
        for prose in _PROSE_PATTERN.finditer(text, start):
            if prose.start(1) > escape.start():
                yield start, prose.start(1)
                start = prose.end(1)
                break
            start = prose.end(1)
        else:
            yield start, len(text)
            return


def _unescape_span(
    layer: Layer, span: Span, encoding: str, pattern: str, decode: Callable[[str], str]
) -> Iterator[Layer]:
    """Yield a layer for `span` with its escapes decoded inline, so a partly escaped secret can be matched whole."""
    pieces, starts, sources, depths = [], [], [], []
    (span_start, span_end), length = span, 0
    cursor = span_start
    for match in re.compile(pattern).finditer(layer.text, span_start, span_end):
        decoded = decode(match[0])
        if decoded != match[0]:
            pieces += [layer.text[cursor : match.start()], decoded]
            starts.append(length + match.start() - cursor)
            cursor, depth = (
                _scan_escape_chain(match, decode)
                if decoded == match[0][0]
                else (match.end(), 1)
            )
            length = starts[-1] + len(decoded)
            sources.append((match.start(), cursor, length))
            depths.append(depth)

    def locate(position: int) -> Span:
        idx = bisect_right(starts, position)
        escape_start, escape_end, decoded_end = (
            sources[idx - 1] if idx else (span_start, span_start, 0)
        )
        source_pos = escape_end + position - decoded_end
        return (
            (escape_start, escape_end)
            if position < decoded_end
            else (source_pos, source_pos + 1)
        )

    def get_encodings(start: int, end: int) -> list[str]:
        return [encoding] * max(
            depths[bisect_left(starts, start) : bisect_left(starts, end)], default=1
        )

    if pieces:
        text = "".join([*pieces, layer.text[cursor:span_end]])
        yield Layer(
            text,
            layer,
            lambda start, end: (locate(start)[0], locate(end - 1)[1]),
            get_encodings,
            layer.n_escaped + 1,
        )


_ESCAPE_DECODERS = {
    "url": (_PERCENT_ESCAPE, _decode_percent_escape),
    "unicode": (_UNICODE_ESCAPE, _decode_unicode_escape),
}
_ANY_ESCAPE = "|".join(
    f"(?P<{encoding}>{pattern})" for encoding, (pattern, _) in _ESCAPE_DECODERS.items()
)


def _unescape_fully(layer: Layer) -> Iterator[Layer]:
    """Decode all escapes in a single pass, including those produced by decoding other escapes.

    If each escape only reveals the next, one layer per step would take quadratic time. Instead, characters are pushed
    onto a stack, and any escape at the top is popped, decoded and fed back as input. Each character tracks its source
    span and its decoding history, a linked list of (depth, latest encoding, previous history).
    """
    suffix_regex = re.compile(rf"(?:{_ANY_ESCAPE})\Z")
    stack = []
    origins = []
    for position, input_char in enumerate(layer.text):
        pending = [(input_char, (position, position + 1, (0, "", None)))]
        while pending:
            char, origin = pending.pop()
            stack.append(char)
            origins.append(origin)
            escape = suffix_regex.search("".join(stack[-_MAX_ESCAPE_LENGTH:]))
            if (
                escape
                and (decoded := _ESCAPE_DECODERS[escape.lastgroup][1](escape[0]))
                != escape[0]
            ):
                consumed = origins[-len(escape[0]) :]
                del stack[-len(consumed) :], origins[-len(consumed) :]
                prev_history = _longest_history(consumed)
                origin = (
                    consumed[0][0],
                    consumed[-1][1],
                    (prev_history[0] + 1, escape.lastgroup, prev_history),
                )
                pending += [(char, origin) for char in reversed(decoded)]

    def get_encodings(start: int, end: int) -> list[str]:
        names = []
        history = _longest_history(origins[start:end])
        while history[0]:
            _, name, history = history
            names.append(name)
        return names[::-1]

    if (text := "".join(stack)) != layer.text:
        yield Layer(
            text,
            layer,
            lambda start, end: (origins[start][0], origins[end - 1][1]),
            get_encodings,
        )


def _longest_history(origins: list[tuple]) -> tuple:
    return max((history for _, _, history in origins), key=itemgetter(0))


def _make_child_layer(
    layer: Layer, encoding: str, span: Span, text: str | None
) -> Layer:
    """Create a child layer in which every span maps back to the entire encoded `span`."""
    return Layer(
        text, layer, lambda _start, _end: span, lambda _start, _end: [encoding]
    )


def _is_word(candidate: str) -> bool:
    return candidate.isalpha() and (candidate[1:].islower() or candidate.isupper())


def _find_base64_spans(text: str) -> Iterator[Span]:
    """Yield candidate base64 spans: single lines, or lines wrapped at any fixed width with any indentation.

    The first and last lines of a wrapped run may be shorter. If the last line looks like a word, the span is
    yielded both with and without it.
    """
    for block in re.finditer(_BASE64_LINES, text):
        line_groups = [[]]
        for line in re.compile(r"\S+").finditer(text, *block.span()):
            prev_widths = [len(prev_line[0]) for prev_line in line_groups[-1][-2:]]
            width = len(line[0])
            if len(prev_widths) == 1:
                is_continuation = prev_widths[0] == width or not _is_word(
                    line_groups[-1][0][0]
                )
            else:
                is_continuation = (
                    not prev_widths or prev_widths[0] <= prev_widths[1] >= width
                )
            if not is_continuation:
                line_groups.append([])
            line_groups[-1].append(line)
        for lines in line_groups:
            if len(lines) > 1 and _is_word(lines[-1][0]):
                yield lines[0].start(), lines[-2].end()
            yield lines[0].start(), lines[-1].end()


def _decode_base64_layers(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 span at all four alignments, since it may be prefixed with a path or a name."""
    for start, end in _find_base64_spans(layer.text):
        payload = "".join(layer.text[start:end].split()).rstrip("=")
        if len(payload) < _MIN_BASE64_LENGTH or _is_word(payload):
            continue
        for shift in range(4):
            aligned = payload[shift : len(payload) - ((len(payload) - shift) % 4 == 1)]
            yield _make_child_layer(
                layer,
                "base64",
                (start, end),
                _as_text(base64.urlsafe_b64decode(aligned + "==")),
            )


def _decode_wide_char_layers(layer: Layer) -> Iterator[Layer]:
    """Reinterpret a decoded layer as UTF-16 or UTF-32 if a BOM or null bytes at its start indicate that encoding."""
    codec = json.detect_encoding(_as_bytes(layer.text[:4]))
    if not codec.startswith("utf-8"):
        yield _make_child_layer(
            layer,
            "unicode",
            (0, len(layer.text)),
            _as_bytes(layer.text).decode(codec, "replace"),
        )


def _decompress_windows(
    data: memoryview, decompressor: Callable, size: int
) -> Iterator[tuple[bytes, int | None, bool]]:
    """Decompress in overlapping windows, yielding (content, input bytes read, EOF reached) for each.

    Only the final window reports the byte count and EOF status. A decompressor discards the output of a failing
    call, so on error it is restarted and the corrupt chunk is fed one byte at a time.
    """
    stream = decompressor()
    n_read = 0
    n_decompressed = 0
    window = bytearray()
    n_emitted = 0
    error_offset = len(data)
    while not stream.eof and (
        not (needs_input := getattr(stream, "needs_input", True)) or n_read < len(data)
    ):
        if len(window) > size:
            yield bytes(window), None, False
            del window[:-OVERLAP_BYTES]
        chunk = data[
            n_read : n_read
            + needs_input * (_FEED_BYTES if n_read < error_offset else 1)
        ]
        try:
            output = stream.decompress(chunk, _PIECE_BYTES)
        except (zlib.error, lzma.LZMAError, OSError):
            if n_read < error_offset:
                stream, n_read, n_decompressed, error_offset = (
                    decompressor(),
                    0,
                    0,
                    n_read,
                )
                continue
            if n_read < _MIN_CORRUPT_STREAM_BYTES:
                return
            break
        window += output[n_emitted - n_decompressed :]
        n_read = n_read + len(chunk)
        n_decompressed = n_decompressed + len(output)
        n_emitted = max(n_emitted, n_decompressed)
    yield bytes(window), n_read - len(stream.unused_data), stream.eof


class _StreamDecompressor:
    """Decompresses the streams in one text's layers, up to a total of `budget` output bytes."""

    def __init__(self, budget: float):
        self.budget = budget

    def layers(self, layer: Layer) -> Iterator[Layer]:
        """Yield a layer per window of each compressed stream in a decoded layer, even if truncated or corrupt.

        Raw deflate has no magic bytes, so it is accepted only if it fills a window or spans the whole layer.
        """
        raw = _as_bytes(layer.text)
        for encoding, (pattern, decompressor) in _COMPRESSION_FORMATS.items():
            offset = start = 0
            for header in re.finditer(pattern, raw):
                offset, start = header.start(), start + len(
                    _as_text(raw[offset : header.start()])
                )
                field_sizes = [
                    int.from_bytes(size, "little") for size in header.groups()
                ]
                data_start = header.end() + sum(field_sizes) if field_sizes else offset
                is_stream = bool(header[0])
                size = min(WINDOW_BYTES, max(self.budget, len(raw)))
                for content, n_read, at_eof in _decompress_windows(
                    memoryview(raw)[data_start:], decompressor, size
                ):
                    is_stream = (
                        is_stream or n_read is None or (at_eof and n_read == len(raw))
                    )
                    if not (is_stream and content):
                        break
                    length = (
                        len(layer.text)
                        if n_read is None
                        else len(_as_text(raw[offset : data_start + n_read]))
                    )
                    span = (start, min(start + length, len(layer.text)))
                    n_allowed = min(len(content), self.budget)
                    self.budget -= n_allowed
                    yield _make_child_layer(
                        layer, encoding, span, _as_text(content[:n_allowed])
                    )
                    if n_allowed < len(content):
                        yield _make_child_layer(
                            layer, encoding, (start, len(layer.text)), None
                        )
                        return


def _inner_layers(layer: Layer) -> Iterator[Layer]:
    if layer.n_escaped < MAX_SEPARATE_LAYERS:
        for encoding, (pattern, decode) in _ESCAPE_DECODERS.items():
            for span in _stretches(layer.text, pattern):
                yield from _unescape_span(layer, span, encoding, pattern, decode)
    else:
        yield from _unescape_fully(layer)
    yield from _decode_base64_layers(layer)
    if layer.outer:
        yield from _decode_wide_char_layers(layer)


def _identity(layer: Layer) -> tuple[bytes, Span]:
    return hashlib.blake2b(_as_bytes(layer.text)).digest(), layer.locate(
        0, len(layer.text)
    )


def decode_layers(text: str, max_inflated: int = 0) -> Iterator[Layer]:
    """Yield the original text and every nested layer, until no decoder produces anything new.

    Layers are deduplicated by content and source span, which breaks cycles and merges equivalent decoding orders.
    Only decompression can grow a layer, so the next window is decompressed only once the worklist is empty.
    A nonzero `max_inflated` caps the total decompressed bytes; any excess is reported as a layer with `text=None`.
    """
    worklist = deque([Layer(text)])
    streams = []
    decompressor = _StreamDecompressor(max_inflated or math.inf)
    seen = {_identity(worklist[0])}
    while worklist or streams:
        if worklist:
            yield (layer := worklist.popleft())
            children = _inner_layers(layer)
            streams += [decompressor.layers(layer)] if layer.outer else []
        elif not (children := list(islice(streams[-1], 1))):
            streams.pop()
        for child in children:
            if child.text is None:
                yield child
            elif child.text and (dedup_key := _identity(child)) not in seen:
                seen.add(dedup_key)
                worklist.append(replace(child, outer=replace(child.outer, text="")))
