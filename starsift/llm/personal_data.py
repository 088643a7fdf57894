"""PII detection using only built-in Spark functions, in a single map stage.

A regular expression finds candidate spans, a validator such as the Luhn or mod-97 checksum checks them, and
context words before or after a span raise or lower its score. Patterns are possessive and do not retry inside
a failed run of characters, so they take linear time and constant stack depth on texts of any length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_CONFIDENCE = 0.5
# Context window around a span, in characters, and the score boost and penalty for context words within it.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.3, 0.3

_OCTET = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by doubling, since appending elements one by one takes quadratic time."""

    def scan_step(acc: Column, level: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: F.when(i >= step, combine(acc[i - step], x)).otherwise(x)
        )

    return _let(
        values,
        lambda v: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(v) + 1).cast("int")), v, scan_step
        ),
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether a string of digits has a valid Luhn check digit."""

    def luhn_term(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0)
    return (
        F.aggregate(
            F.transform(reversed_digits, luhn_term),
            F.lit(0),
            lambda acc, value: acc + value,
        )
        % 10
        == 0
    )


def passes_mod97(iban: Column) -> Column:
    """Return whether an uppercase alphanumeric IBAN has valid ISO 7064 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _is_card_number(value: Column) -> Column:
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), passes_luhn(value)
    ).otherwise(False)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    `hint` is a character class used as a prefilter: texts without it cannot match. `supporting` and `doubting`
    are context words that raise and lower the score. If `certain` is set, validated spans are reported
    regardless of their score.
    """

    kind: str
    hint: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting: str
    doubting: str
    certain: bool = True


_NON_PII_CONTEXT_WORDS = "order|invoice|tracking|serial|isbn|sku|part"

# Country codes by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}
_IBAN_PATTERN = "|".join(
    f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
)

RECOGNIZERS = (
    Recognizer(
        kind="email",
        hint="@",
        pattern=r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=lambda value: F.lit(True),
        score=0.7,
        supporting="e-?mail|mailto|contact|write|reach",
        doubting="example|sample|placeholder",
    ),
    Recognizer(
        kind="ip",
        hint="[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        confirm=lambda value: value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
        score=0.6,
        supporting="ip|address|host|server|client|login",
        doubting="version|release|build|section",
    ),
    Recognizer(
        kind="card",
        hint="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        confirm=_is_card_number,
        score=0.6,
        supporting="card|credit|debit|visa|mastercard|amex|cvv|expires",
        doubting=_NON_PII_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="phone",
        hint="[+]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=lambda value: F.length(_extract_digits(value)).between(9, 15),
        score=0.6,
        supporting="phone|telephone|tel|mobile|cell|fax|call",
        doubting=_NON_PII_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="iban",
        hint="[0-9]",
        pattern=rf"\b(?=[A-Z]{{2}}[0-9])(?:{_IBAN_PATTERN})\b",
        confirm=passes_mod97,
        score=0.8,
        supporting="iban|account|bank|transfer|bic",
        doubting="example|sample",
        certain=False,
    ),
    Recognizer(
        kind="ssn",
        hint="[0-9]",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        confirm=lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        score=0.4,
        supporting="ssn|social security|taxpayer",
        doubting=_NON_PII_CONTEXT_WORDS,
        certain=False,
    ),
    Recognizer(
        kind="local_phone",
        hint="[0-9]",
        pattern=r"(?=[(0-9])(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        confirm=lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
        score=0.4,
        supporting="phone|telephone|tel|mobile|cell|fax|call",
        doubting=_NON_PII_CONTEXT_WORDS,
        certain=False,
    ),
)


def _context_score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    def adjust_score(context: Column) -> Column:
        has_positive, has_negative = (
            context.rlike(rf"(?i)\b(?:{words})\b").cast("int")
            for words in (recognizer.supporting, recognizer.doubting)
        )
        return F.round(
            F.least(
                recognizer.score + SUPPORT * has_positive - DOUBT * has_negative,
                F.lit(1.0),
            ),
            2,
        )

    return _let(
        F.concat_ws(
            " ",
            F.right(before, F.lit(CONTEXT_BEFORE)),
            F.left(after, F.lit(CONTEXT_AFTER)),
        ),
        adjust_score,
    )


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's spans as (start, rank, end, kind, score), or null if nothing matches.

    Offsets are cumulative sums of the lengths of the matches and the gaps between them.
    """

    def build_spans(values: Column, gaps: Column, ends: Column) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            span = F.struct(
                (ends[i] - F.length(value)).alias("start"),
                F.lit(rank).alias("rank"),
                ends[i].alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _context_score(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )
            return F.when(recognizer.confirm(value), span)

        return F.array_compact(F.transform(values, build_span))

    def locate_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return _let(
            _prefix_scan(lengths, add), lambda ends: build_spans(values, gaps, ends)
        )

    def matches_to_spans(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            _let(
                F.split(text, recognizer.pattern),
                lambda gaps: locate_matches(values, gaps),
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.when(text.rlike(recognizer.hint), _let(matches, matches_to_spans))


def personal_data_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_CONFIDENCE,
) -> Column:
    """Return the PII spans (kind, start, end, score) in the full text, sorted by start, then `recognizers` order.

    Offsets are in code points, with an exclusive end. Matches of each kind are leftmost and non-overlapping,
    and a match that fails validation is dropped without retrying its substrings. Spans of different kinds may
    overlap. A span's context stops at adjacent matches of the same kind. A null or empty text has no spans.
    """
    certain_kinds = [
        recognizer.kind for recognizer in recognizers if recognizer.certain
    ]
    spans = F.flatten(
        F.array_compact(
            F.array(
                *(
                    _find_spans(text, recognizer, rank)
                    for rank, recognizer in enumerate(recognizers)
                )
            )
        )
    )
    accepted = F.sort_array(
        F.filter(
            spans,
            lambda span: span["kind"].isin(certain_kinds)
            | (span["score"] >= min_score),
        )
    )
    fields = ("kind", "start", "end", "score")
    return F.transform(
        accepted, lambda span: F.struct(*(span[field].alias(field) for field in fields))
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Add a `personal_data` column containing the `personal_data_spans` of `text`.

    All rows are preserved, including duplicates and rows with nulls, and empty input gives an empty result.
    Other columns are unchanged, but an existing `personal_data` column is replaced.
    """
    spans = personal_data_spans(F.col("text"), recognizers, min_score)
    # Emit the spans through a generator so they are computed once, however many downstream columns use them.
    return docs.withColumn("personal_data", F.explode(F.array(spans)))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`. Overlapping spans merge into the first.

    If `spans` is null or empty, the text is returned unchanged, even if null or empty. Long texts are not truncated.
    """

    def build_masked_text(chars: Column, max_ends: Column) -> Column:
        def render_gap_and_mask(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            gap = F.transform(
                F.sequence(prev_end, span["start"] - 1),
                lambda position: chars[position],
            )
            gap_text = F.when(
                span["start"] > prev_end, F.array_join(gap, "")
            ).otherwise("")
            return F.when(
                span["start"] >= prev_end,
                F.concat(gap_text, F.lit("["), F.upper(span["kind"]), F.lit("]")),
            )

        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_mask), ""),
            F.substr(text, F.array_max(max_ends) + 1),
        )

    masked = _let(
        F.regexp_extract_all(text, F.lit("(?s)."), 0),
        lambda chars: _let(
            _prefix_scan(spans["end"], F.greatest),
            lambda max_ends: build_masked_text(chars, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)
