"""Tests for PII detection and masking, with Python regexes as the reference. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from starsift.llm import jobs
from starsift.llm.personal_data import find_personal_data, mask_spans
from tests.helpers import assert_rows_equal, get_physical_plan, rows
from tests.llm.corpus import (
    write_data_dir,
    documents,
    make_edge_case_rows,
    read_sample_rows,
    add_conflicting_columns,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_report(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return (
        *(sum(span[2] == kind for span in spans) for kind in REFERENCE_DETECTORS),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def detect_pii_spans(spark, *texts):
    pii_rows = (
        find_personal_data(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (span.kind, row.text[span.start : span.end], span.score)
            for span in row.personal_data
        ]
        for row in pii_rows
    ]


def test_core_pii_types_match_reference_detectors(spark, medium_dir, tmp_path):
    numbers = ["1", "25", "256", "007", "0000000000255", "4111 1111"]
    fragments = [*"..@@+- ()_a😀é\n", *numbers, "a@b.c", "1.2.", "+49 30", "٣"]
    random_texts = [
        "".join(random.Random(n).choices(fragments, k=60)) for n in range(1500)
    ]
    adjacent_matches = ["a@b.c_d@e.f+g@h.i", "1.2.3.4.5.6.7.8"]
    docs = [
        *read_sample_rows(medium_dir),
        *make_edge_case_rows(),
        *enumerate([*random_texts, *adjacent_matches], 5000),
    ]
    result = jobs.personal_data_findings(
        spark, write_data_dir(tmp_path, docs)
    ).collect()
    assert_rows_equal(
        [row[:6] for row in result],
        [(doc[0], *reference_report(doc[1])) for doc in docs],
    )
    assert all(sum(row[column] for row in result) > 50 for column in range(1, 5))


def test_pathological_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    n = 300_000
    texts = [
        "7" * n,
        "7 " * n,
        f"{'a' * n} @",
        f"a@b{'.c' * n}",
        f"+1{' ' * n}",
        "é 10.0.0.1 " * 40_000,
    ]
    assert [len(spans) for spans in detect_pii_spans(spark, *texts)] == [
        0,
        0,
        0,
        1,
        0,
        40_000,
    ]


def test_iban_and_card_matches_require_valid_checksums(spark):
    iban = "GB82 WEST 1234 5698 7654 32"
    card = "4111-1111-1111-1111"
    assert detect_pii_spans(
        spark,
        f"{iban} EUR",
        "NO9386011117947",
        iban.replace("82", "83"),
        card,
        f"{card[:-1]}2",
    ) == [
        [("iban", iban, 0.8)],
        [("iban", "NO9386011117947", 0.8)],
        [],
        [("card", card, 0.6)],
        [],
    ]


def test_context_words_filter_weak_matches_and_only_rescore_strong_matches(spark):
    expected_by_text = {
        "My SSN is 123-45-6789": [("ssn", "123-45-6789", 0.7)],
        "just 123-45-6789": [],
        f"SSN {'x' * 50} 123-45-6789": [],
        "SSN 666-45-6789": [],
        "(212) 555-0100 (mobile)": [("local_phone", "(212) 555-0100", 0.7)],
        "call about order 212-555-0100": [],
        "server 10.1.2.3": [("ip", "10.1.2.3", 0.9)],
        "version 10.1.2.3": [("ip", "10.1.2.3", 0.3)],
    }
    assert detect_pii_spans(spark, *expected_by_text) == list(expected_by_text.values())


def test_masking_replaces_only_detected_spans(spark):
    texts = [
        "😀 a@b.org\nand 4111111111111111@1.2.3.4, +49 30 1234567",
        "1.2.3.4 x",
        "clean",
        "",
        None,
    ]
    pii_df = find_personal_data(
        add_conflicting_columns(
            documents(spark, enumerate(texts)), "personal_data", "kind", "start"
        )
    )
    masked_df = pii_df.select(
        "doc_id", mask_spans(F.col("text"), F.col("personal_data"))
    )
    assert rows(masked_df) == list(
        enumerate(["😀 [EMAIL]\nand [EMAIL], [PHONE]", "[IP] x", "clean", "", None])
    )


def test_masks_all_spans_in_long_text(spark):
    filler = "plain words " * 2000
    pii_df = find_personal_data(documents(spark, [(1, f"{filler}a@b.org " * 40)]))
    assert rows(pii_df.select(mask_spans(F.col("text"), F.col("personal_data")))) == [
        (f"{filler}[EMAIL] " * 40,)
    ]


def test_job_has_no_python_udf_or_shuffle_and_handles_empty_input(
    spark, tmp_path, capsys
):
    result = jobs.personal_data_findings(spark, write_data_dir(tmp_path, []))
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(result, capsys)
    )
    assert result.count() == 0
