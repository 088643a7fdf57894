"""Tests for the HMM part-of-speech tagger, checked against brute-force enumeration of tag sequences."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from starsift.models import tagger
from starsift.models.tagger import Tagger, fit_tagger, get_candidate_lemmas
from starsift.operators import terms
from starsift.operators.lemmas import Lexicon
from starsift.plans.text import review_tokens, tag_reviews_in_context
from starsift.sources.tables import create_local_df
from starsift.sources.workspace import Workspace
from tests.helpers import assert_rows_equal, rows

TEXTS = [
    "green tea",
    "green soap",
    "green leaves",
    "often went",
    "often smells",
    "often leaves",
    "tea x\ty tea",
    "",
]
TEXTS += [
    "green tea often went",
    "green tea",
    "soap often leaves green leaves",
    "often went b",
]
LEMMAS_BY_TOKEN = {
    "green": {"a": "green"},
    "often": {"r": "often"},
    "tea": {"n": "tea"},
    "soap": {"n": "soap", "v": "soap"},
    "went": {"v": "go"},
    "smells": {"v": "smell"},
    "leaves": {"n": "leaf", "v": "leave"},
    "x\ty": dict.fromkeys("anrv", "x\ty"),
    "b": dict.fromkeys("anrv", "b"),
}


@pytest.fixture(scope="module")
def lexicon(spark):
    lemmas = [
        ("tea", "n"),
        ("tea", "n"),
        ("soap", "v"),
        ("go", "v"),
        ("smell", "v"),
        ("leaf", "n"),
        ("leave", "v"),
    ]
    return Lexicon(
        create_local_df(
            spark,
            [("green", "JJ"), ("often", "RB"), ("soap", "MD")],
            "token string, tag string",
        ),
        create_local_df(spark, lemmas, "lemma string, pos string"),
        create_local_df(
            spark, [("went", "v", "go")] * 2, "token string, pos string, lemma string"
        ),
    )


def make_tokens_df(spark, texts):
    return create_local_df(
        spark, list(enumerate(texts)), "review_id bigint, tokens string"
    )


def enumerate_tag_sequences(model, text):
    """Yield (probability, tags, transition and emission keys) for each valid tag sequence of the text."""
    tokens = text.split(" ")
    for tags in product(*(LEMMAS_BY_TOKEN[token] for token in tokens)):
        path_keys = [
            (("move", prev_tag), tag) for prev_tag, tag in pairwise(("start", *tags))
        ]
        path_keys += [(("emit", tag), token) for tag, token in zip(tags, tokens)]
        yield np.prod([model[key] for key in path_keys]), tags, path_keys


def brute_force_fit(passes):
    def normalise(counts):
        totals = {
            state: sum(
                n for (other_state, _), n in counts.items() if other_state == state
            )
            for state, _ in counts
        }
        return {key: n / totals[key[0]] for key, n in counts.items() if totals[key[0]]}

    param_keys = [
        (("move", prev_tag), tag) for prev_tag in ("start", *"anrv") for tag in "anrv"
    ]
    param_keys += [
        (("emit", tag), token)
        for token, lemmas_by_tag in LEMMAS_BY_TOKEN.items()
        for tag in lemmas_by_tag
    ]
    model = normalise(dict.fromkeys(param_keys, 1))
    for _ in range(passes):
        counts = Counter(dict.fromkeys(param_keys, 0))
        for paths in (
            list(enumerate_tag_sequences(model, text)) for text in TEXTS if text
        ):
            for probability, _, path_keys in paths:
                for key in path_keys:
                    counts[key] += probability / sum(path[0] for path in paths)
        model |= normalise(counts)
    return model


@pytest.mark.parametrize(("passes", "limit"), [(10, 1 << 20), (2, 60)])
def test_training_and_tagging_match_brute_force(
    spark, lexicon, tmp_path, monkeypatch, passes, limit
):
    monkeypatch.setattr(tagger, "BLOCK_BYTES", limit)
    monkeypatch.setattr(terms, "MAX_BROADCAST_BYTES", limit)
    model, expected = brute_force_fit(passes), []
    for review_id, text in enumerate(TEXTS):
        probability, tags, _ = (
            max(enumerate_tag_sequences(model, text)) if text else (1.0, (), ())
        )
        lemmas = [
            LEMMAS_BY_TOKEN[token][tag]
            for token, tag in zip(text.split(" "), tags)
            if token != "b"
        ]
        expected.append(
            (review_id, " ".join(tags), " ".join(lemmas), np.log(probability))
        )

    reviews_df = make_tokens_df(spark, TEXTS)
    candidates_df = get_candidate_lemmas(reviews_df, lexicon)
    actual = rows(
        fit_tagger(reviews_df, candidates_df, passes)
        .save(Workspace(spark, tmp_path))
        .tag(reviews_df, candidates_df)
    )
    assert_rows_equal(actual, expected, tolerance=1e-9)
    assert (actual[2][1:3], actual[5][1:3]) == (
        ("a n", "green leaf"),
        ("r v", "often leave"),
    )


def test_emissions_match_relative_token_frequencies_after_one_pass(spark, lexicon):
    reviews_df = make_tokens_df(
        spark, ["green tea", "often went", "often smells", "often went"]
    )
    emissions_df = fit_tagger(
        reviews_df, get_candidate_lemmas(reviews_df, lexicon), passes=1
    ).emissions
    assert_rows_equal(
        emissions_df.filter("v > 0").select("token", "v"),
        [("smells", 1 / 3), ("went", 2 / 3)],
    )


def test_tagger_handles_unseen_tokens_unseen_transitions_and_long_reviews(
    spark, lexicon
):
    emissions_df = create_local_df(
        spark,
        [("green", 1.0, 0.0, 0.0, 0.0)],
        "token string, a double, n double, r double, v double",
    )
    adjective_noun_tagger = Tagger(np.eye(4)[[0, 1, 0, 0, 0]], emissions_df)
    reviews_df = make_tokens_df(
        spark, ["green unheard", "went", " ".join(["green leaves"] * 3000)]
    )
    actual = rows(
        adjective_noun_tagger.tag(reviews_df, get_candidate_lemmas(reviews_df, lexicon))
    )
    assert [tags for _, tags, _, _ in actual] == ["a n", "v", " ".join(["a n"] * 3000)]
    assert actual[2][3] == pytest.approx(3000 * np.log(tagger.UNSEEN_TOKEN_PROB))


def test_job_tags_every_token_and_saved_tagger_reproduces_output(
    spark, odd_dir, tmp_path
):
    tagged_rows = rows(tag_reviews_in_context(spark, odd_dir, str(tmp_path)))
    tag_counts = [
        (review_id, len(tags.split())) for review_id, tags, _, _ in tagged_rows
    ]
    assert tag_counts == rows(review_tokens(spark, odd_dir), "review_id", "n_tokens")
    assert_rows_equal(
        tag_reviews_in_context(spark, odd_dir, tagger_dir=str(tmp_path)), tagged_rows
    )
