"""Test the forward algorithm against brute-force segmentation, and language identification on unseen text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tallyhouse.llm.piece_lattice import COUNT_SCALE, Lattice, PieceTrie
from tests.llm.samples import EDGE_CASE_ROWS, documents, shuffles_text
from tests.rows import collect_by_key, values

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "the ing tion er an",
    "bb": "sch ein ung über er",
    "cc": "ка ло ми ну ст",
}


def generate_language_text(language, seed, num_words=12):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(60)
    ]
    edge_cases = [
        (*row, language) for row in EDGE_CASE_ROWS[:4] for language in ("aa", None)
    ]
    return fit_language_model(
        documents(spark, rows + edge_cases, ", lang string"),
        examples_per_language=30,
        passes=2,
    )


def enumerate_segmentations(word, vocab):
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[:size] in vocab:
            yield from (
                [vocab.index(word[:size]), *rest]
                for rest in enumerate_segmentations(word[size:], vocab)
            )


def test_likelihoods_and_expected_counts_match_brute_force():
    pieces = PieceTrie(
        [b" a", b"ab", b"aba", b"ba", b" abab", b"aa", b"a b", b"Ab", "é".encode()]
    )
    probs = np.random.default_rng(1).uniform(0.01, 0.3, (2, len(pieces)))
    words = [b"ababa", b"a", b"aaaaaaa", "béb".encode()]
    word_counts = np.array([2, 1, 1, 3])
    lattice = Lattice(pieces, pa.array(words))
    expected = np.zeros(len(pieces))
    for word, count, actual in zip(
        words, word_counts, lattice.log_likelihoods(np.log(probs)).T, strict=True
    ):
        segmentations = list(enumerate_segmentations(b" " + word, pieces.spellings))
        likelihoods = sum(
            probs[:, segmentation].prod(axis=1) for segmentation in segmentations
        )
        assert actual == pytest.approx(np.log(likelihoods))
        for segmentation in segmentations:
            np.add.at(
                expected,
                segmentation,
                count * math.prod(probs[0, segmentation]) / likelihoods[0],
            )
    assert lattice.expected_counts(
        np.log(probs[0]), word_counts
    ) / COUNT_SCALE == pytest.approx(expected, abs=1e-3)


def test_predicts_language_of_unseen_text_regardless_of_label(spark, model):
    expected = dict(enumerate([*SYLLABLES] * 20, 100))
    rows = [
        (seed, generate_language_text(language, seed).upper() + "!!", "cc")
        for seed, language in expected.items()
    ]
    assert (
        collect_by_key(
            identify_languages(documents(spark, rows, ", lang string"), model),
            "doc_id",
            "lang_pred",
        )
        == expected
    )


def test_scores_long_texts_in_full_and_handles_edge_cases(spark, model):
    long_texts = [
        (
            1,
            generate_language_text("aa", 1, 3000)
            + generate_language_text("bb", 2, 30_000),
        ),
        (2, "ing" * 100_000),
    ]
    predictions = identify_languages(
        documents(spark, EDGE_CASE_ROWS + long_texts), model
    ).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS + long_texts
    )
    assert {
        row.doc_id: row.score for row in predictions if row.lang_pred == "und"
    } == dict.fromkeys(range(901, 905), 0)
    assert {
        row.doc_id: row.lang_pred for row in predictions if row.doc_id in (1, 2)
    } == {1: "bb", 2: "aa"}
    assert all(0 <= row.score <= 1 for row in predictions)


def test_filter_drops_non_alphabetic_and_unknown_script_text(spark, model):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS[:4], (1, generate_language_text("aa", 500)), (2, "言語")],
    )
    assert values(filter_by_language(docs, model)) == values(docs.filter("doc_id = 1"))
    assert not shuffles_text(filter_by_language(docs, model))


def test_untrained_model_predicts_undetermined_and_keeps_alphabetic_text(spark):
    untrained = fit_language_model(documents(spark, [], ", lang string"))
    docs = documents(spark, [(1, "word"), (2, "1")])
    assert values(identify_languages(docs, untrained), "lang_pred", "score") == {
        ("und", 0): 2
    }
    assert values(filter_by_language(docs, untrained), "doc_id") == {1: 1}
