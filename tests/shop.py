"""Test data for a small shop. All names, reviews and malformed files are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)
CSV_HEADER = (
    "id,name,reviews_username,reviews_rating,reviews_title,reviews_text,user_sentiment"
)
STOP_WORDS = [
    "a",
    "an",
    "and",
    "i",
    "is",
    "it",
    "not",
    "the",
    "this",
    "was",
    "be",
    "do",
]
POS_TAGS = [
    ("loved", "VBD"),
    ("smelling", "VBG"),
    ("bought", "VBD"),
    ("boxes", "NNS"),
    ("cheaper", "JJR"),
]
POS_TAGS += [
    ("really", "RB"),
    ("were", "VBD"),
    ("oxen", "NNS"),
    ("axes", "NNS"),
    ("might", "MD"),
]
LEMMAS = [
    ("love", "v"),
    ("smell", "v"),
    ("buy", "v"),
    ("box", "n"),
    ("cheap", "a"),
    ("be", "v"),
    ("box", "n"),
]
LEMMAS += [("ax", "n"), ("axe", "n"), ("x", "n")]
LEMMA_EXCEPTIONS = [
    ("bought", "v", "buy"),
    ("were", "v", "be"),
    ("oxen", "n", "ox"),
    ("bought", "v", "buy"),
]

POSITIVE_WORDS = ["great", "loved", "sturdy", "cheaper", "lovely"]
NEGATIVE_WORDS = ["awful", "smelling", "broke", "leaks", "refund"]
NEUTRAL_WORDS = [
    "soap",
    "boxes",
    "lid",
    "bought",
    "really",
    "were",
    "the",
    "axes",
    "oxen",
    "might",
    "kettle",
    "cable",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "it is the",
    "!!! ... 123 ４x ٣",
    "good.\nvalue\tfor money \r\n the\nend",
    "“nice” CAFÉ well-made <b>bold</b> 😀 xs",
    "NA",
    'say "hi", then \\ leave',
    " ".join(f"w{chr(97 + n % 26)}{chr(97 + n // 26)} awful" for n in range(400)),
]

_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_REVIEW_FIELDS = dict(
    item_id=_TEXT,
    item_name=_TEXT,
    user_id=_TEXT,
    rating=pa.int32(),
    title=_TEXT,
    text=_TEXT,
    sentiment=_TEXT,
)
_TIMESTAMP_FIELDS = dict(reviewed_at=_INSTANT, loaded_at=_INSTANT)
TABLE_SCHEMAS = {
    "reviews": dict(
        review_id=pa.int64(),
        **_REVIEW_FIELDS,
        brand=_TEXT,
        category=_TEXT,
        **_TIMESTAMP_FIELDS,
    ),
    "review_files": dict(file_id=pa.int64(), file_name=_TEXT, content=_TEXT),
    "review_changes": dict(
        change_id=pa.int64(),
        review_id=pa.int64(),
        op=_TEXT,
        changed_at=_INSTANT,
        **_REVIEW_FIELDS,
    ),
    "rec_requests": dict(request_id=pa.int64(), user_id=_TEXT, requested_at=_INSTANT),
    "stop_words": dict(word=_TEXT),
    "word_tags": dict(token=_TEXT, tag=_TEXT),
    "word_lemmas": dict(lemma=_TEXT, pos=_TEXT),
    "word_exceptions": dict(token=_TEXT, pos=_TEXT, lemma=_TEXT),
    "saved_models": dict(model_id=pa.int64(), model_name=_TEXT, intercept=pa.float64()),
    "model_terms": dict(
        model_id=pa.int64(), term=_TEXT, idf=pa.float64(), coef=pa.float64()
    ),
}


def at(**offset) -> datetime:
    return START_TIME + timedelta(**offset)


def make_review(review_id: int, **overrides) -> dict:
    defaults = dict(
        item_id="p0",
        item_name="Soap",
        user_id="ann",
        rating=5,
        title="Great",
        text="",
        sentiment="Positive",
    )
    return {
        "review_id": review_id,
        **defaults,
        "reviewed_at": START_TIME,
        "loaded_at": START_TIME,
        **overrides,
    }


def make_change(
    change_id: int, review_id: int, op: str, minute: int, **overrides
) -> dict:
    payload = {} if op == "delete" else make_review(review_id, **overrides)
    return {
        **payload,
        "change_id": change_id,
        "review_id": review_id,
        "op": op,
        "changed_at": at(minutes=minute),
    }


def reviews() -> list[dict]:
    """Generate skewed reviews (one item and one user each have about a third), plus edge cases and duplicates."""
    rng, rows = random.Random(7), []
    for review_id in range(1, 301):
        item = 0 if rng.random() < 1 / 3 else rng.randrange(1, 30)
        is_positive = rng.random() < (0.9 if item % 3 else 0.6)
        words = rng.choices(
            POSITIVE_WORDS if is_positive else NEGATIVE_WORDS, k=2
        ) + rng.choices(NEUTRAL_WORDS, k=rng.randrange(6))
        fields = dict(
            item_id=f"p{item}",
            item_name=rng.choice([f"Product {item}"] * 8 + [f"product {item} ", None]),
            user_id="guest" if rng.random() < 1 / 3 else f"u{rng.randrange(45)}",
            rating=rng.choice([4, 5, 5] if is_positive else [1, 2, 3]),
            title=rng.choice([None, "", words[0].title() + "!"]),
            text=" ".join(rng.sample(words, len(words))) + ".",
            sentiment="Positive" if is_positive else "Negative",
            reviewed_at=at(hours=17 * review_id),
            loaded_at=at(hours=17 * review_id + rng.choice([1, 1, 900])),
        )
        rows.append(make_review(review_id, **fields))
    edge_cases = [
        *(
            dict(
                title=None, text=text, sentiment="Negative", user_id="u1", item_id="p2"
            )
            for text in EDGE_CASE_TEXTS
        ),
        *(
            dict(user_id=user_id, item_id="p1")
            for user_id in (None, "", "Ann", "ann ", "p1", "é", "😀", "～")
        ),
        *(
            dict(rating=rating, user_id="u2", item_id="p3")
            for rating in (None, 0, -1, 10)
        ),
        *(
            dict(sentiment=value)
            for value in (None, "", "positive", "Positive ", "Neutral")
        ),
        *[dict(user_id="hermit", item_id="island", item_name=None)] * 4,
        dict(item_id="unlabelled", sentiment=None),
        dict(reviewed_at=None),
        dict(reviewed_at=at(days=7, microseconds=-1)),
        dict(reviewed_at=at(days=7)),
        dict(reviewed_at=at(microseconds=-1)),
    ]
    rows += [make_review(1000 + i, **fields) for i, fields in enumerate(edge_cases)]
    return rows + [{**row, "review_id": -row["review_id"]} for row in rows[:12]]


def review_files() -> list[tuple]:
    def to_csv_line(row: dict) -> str:
        return ",".join(
            "NA" if row[name] is None else str(row[name]) for name in _REVIEW_FIELDS
        )

    bulk_csv = "\n".join([CSV_HEADER, *map(to_csv_line, reviews()[:150])])
    edge_case_lines = [
        'p1,"Soap, large",ann,5.0,"say ""hi""","two\r\nlines \\",Positive',
        "",
        'p1,"NA", ann ,,null,None,',
        'p1,"NA", ann ,,null,None,',
        "p2,Lid,bob,4,short",
        "p2,Lid,bob,4,a,b,Positive,long",
        ",Lid,bob,five,a,b,Positive",
        'p2,Lid,bob,"4,5",a,b,Positive',
        "p2,Lid,bob,6,a,b,Positive",
    ]
    reordered_csv = (
        ",".join(["brand", *reversed(CSV_HEADER.split(","))])
        + "\nAcme,Negative,it broke,Awful,1,cat,Lid,p2\n"
    )
    return [
        (1, "bulk.csv", bulk_csv),
        (2, "awkward: ü/..csv", "\r\n".join([CSV_HEADER, *edge_case_lines, ""])),
        (3, "reordered.csv", reordered_csv),
        (4, "reordered.csv", reordered_csv),
        (5, "renamed.csv", reordered_csv),
        (
            6,
            "unlabelled.csv",
            CSV_HEADER.removesuffix(",user_sentiment") + "\np1,Soap,ann,5,a,b\n",
        ),
        (7, "empty.csv", ""),
        (8, "_header.csv", CSV_HEADER + "\n"),
    ]


def review_changes() -> list[dict]:
    """Build CDC events: updates, reassignments, deletes, a reinsert, a timestamp tie, invalid rows and duplicates."""
    rows = [
        make_change(
            1,
            1,
            "update",
            5,
            item_id="p5",
            user_id="u3",
            text="awful leaks",
            title=None,
        ),
        make_change(2, 2, "delete", 9),
        make_change(3, 2, "update", 3, text="too late"),
        make_change(4, 3, "delete", 1),
        make_change(5, 3, "insert", 2, item_id="new", text="brand new words"),
        make_change(7, 4, "update", 4, rating=1),
        make_change(6, 4, "update", 4, rating=2),
        make_change(8, 5, "update", 1, sentiment=None),
        make_change(9, 6, "upsert", 1),
        make_change(10, 7, "update", 1, item_id=None),
        make_change(11, 9000, "update", 1, user_id="u4", item_id="p7"),
        make_change(12, 9001, "delete", 1),
    ]
    ids_to_delete = [
        row["review_id"] for row in reviews() if row["item_id"] in ("island", "p9")
    ]
    rows += [
        make_change(100 + i, review_id, "delete", 20)
        for i, review_id in enumerate(ids_to_delete)
    ]
    return rows + rows[:10:2]


def rec_requests() -> list[tuple]:
    user_ids = (
        [f"u{i}" for i in range(12)]
        + ["guest"] * 9
        + ["ann", "U1", " u1", "", None, "hermit", "nobody"]
    )
    rows = [(i, user_id, at(hours=170 * i)) for i, user_id in enumerate(user_ids)]
    rows += [
        (50, "ann", START_TIME),
        (51, "ann", at(microseconds=-1)),
        (52, "ann", at(days=-7, microseconds=-1)),
    ]
    return rows + rows[::5]


def model_terms() -> list[tuple]:
    live_coefs = {
        "great": 2.0,
        "love": 1.5,
        "sturdy": 1.0,
        "awful": -2.5,
        "smell": -1.0,
        "broke": -2.0,
        "awful leaks": -3.0,
    }
    rows = [(7, term, 1.0 + len(term) / 4, coef) for term, coef in live_coefs.items()]
    return rows + [
        (7, "soap", 0.0, -5.0),
        (3, "refund", 2.0, -1.0),
        (3, "lid", 1.5, -0.7),
    ]


def make_tables() -> dict[str, list]:
    return {
        "reviews": reviews(),
        "review_files": review_files(),
        "review_changes": review_changes(),
        "rec_requests": rec_requests(),
        "stop_words": [(word,) for word in [*STOP_WORDS, "the", "SOAP"]],
        "word_tags": POS_TAGS,
        "word_lemmas": LEMMAS,
        "word_exceptions": LEMMA_EXCEPTIONS,
        "saved_models": [(1, "constant", -0.5), (7, "live", 0.3), (3, "weak", 0.1)],
        "model_terms": model_terms(),
    }


def write_table(path: Path, table_name: str, rows: list) -> None:
    """Write rows (tuples or dicts) to a single Parquet file using the schema of `table_name`."""
    records = [
        row if isinstance(row, dict) else dict(zip(TABLE_SCHEMAS[table_name], row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[table_name])), path
    )


def write(output_dir: Path, **overrides: list) -> str:
    """Write all test tables to `output_dir`, applying any table overrides, and return the directory path."""
    for table_name, rows in {**make_tables(), **overrides}.items():
        write_table(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)
