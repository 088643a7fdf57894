"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

SYLLABLES = {
    "en": "th the ing er an re on at en nd ti es or ed st wh ly ble",
    "de": "sch ein ung ich der und ge keit ver zu pf tz ä ö ü ß heit au",
    "es": "ción que ll ñ ar os as do ja ía rr ue co mente ó ga ta ie",
    "ru": "ов ст но на ен то ра ко ни ли ый ая ще чи жи ть пр де",
}
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def generate_text(seed: int, n_words: int = 80, lang: str = "en") -> str:
    """Generate random words from the syllables of `lang`."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "ÉCOLE école \N{NO-BREAK SPACE} a\N{NO-BREAK SPACE}b \N{EM SPACE}\x1c\x85 𝒳 😀 漢字 \x00 end",
    "12345 ... !!!",
    generate_text(-1, 60_000),
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def _to_arrow_table(rows) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(spark, rows):
    """Create a DataFrame of (doc_id, text, lang, source), filling omitted fields with null."""
    return spark.createDataFrame(_to_arrow_table(rows))


def write_data_dir(path, rows) -> str:
    """Write `rows` to `documents.parquet` under `path` and return the directory path."""
    pq.write_table(_to_arrow_table(rows), path / "documents.parquet")
    return str(path)


def read_sample_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=SCHEMA.names)
    return list(zip(*table.to_pydict().values()))


def make_edge_case_rows(first_id: int = 1_000_000) -> list[tuple]:
    """Return rows for `EDGE_CASE_TEXTS`, plus a duplicate row, a duplicate id with different text, and a null id."""
    rows = [(first_id + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (first_id - 1, generate_text(-2), "en", "odd")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id - 1, generate_text(-3), "en", "odd"),
        (None, generate_text(-4), "en", "odd"),
    ]


def add_conflicting_columns(df, *names: str):
    """Add columns whose names collide with an operator's output or temporary columns, plus one with a dotted name."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b")))


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    text: str | None, end_id: int, name: str = "byte_bpe_50k.json"
) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]
