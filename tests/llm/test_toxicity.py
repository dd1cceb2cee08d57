"""Test minimum-cost decoding and that obfuscated insults score like plain ones. The insults are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.character_model import (
    NUM_CONTEXTS,
    STEPS_PER_NAT,
    BYTE_TO_SYMBOL,
    SYMBOLS,
    count_ngrams,
    compute_smoothed_costs,
)
from tallyhouse.llm.deobfuscation import get_candidate_decodings, deobfuscate_words
from tallyhouse.llm.toxicity import (
    fit_toxicity_model,
    deobfuscate_texts,
    score_toxicity,
)
from tallyhouse.sources.inputs import create_small_dataframe
from tests.llm.samples import EDGE_CASE_ROWS, documents
from tests.rows import collect_by_key, values

NON_TOXIC_WORDS = "the weather is good and you are a kind person who will see all letters in our little café soon".split()
TOXIC_WORDS = ["idiot", "loser", "worthless"]


def generate_comment(seed, *extra_words):
    rng = random.Random(seed)
    return " ".join(
        [
            *rng.choices(NON_TOXIC_WORDS, k=8),
            *extra_words,
            *rng.choices(NON_TOXIC_WORDS, k=8),
        ]
    )


CORPUS = [
    (seed, generate_comment(seed, *TOXIC_WORDS[seed % 9 : seed % 9 + 1]))
    for seed in range(300)
]


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def costs():
    return compute_smoothed_costs(
        *count_ngrams(pa.array([text for _, text in CORPUS + EDGE_CASE_ROWS]))
    )


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [
        *((seed, int(seed % 9 < len(TOXIC_WORDS))) for seed, _ in CORPUS),
        (901, 0),
        (902, None),
        (None, 1),
        (5000, 1),
    ]
    return fit_toxicity_model(
        documents(spark, CORPUS + EDGE_CASE_ROWS),
        labels(spark, label_rows),
        max_examples=250,
    )


@pytest.mark.parametrize(
    ("written", "restored"),
    [
        ("You are a 1D10T!!!", "you are a idiot"),
        ("w0rthl3$$ l.o.s.e.r", "worthless loser"),
        ("the i d i o t, who", "the idiot who"),
        ("looooserrrr iddiot l*ser", "loser idiot loser"),
        ("lo\N{ZERO WIDTH SPACE}ser “ｉｄｉｏｔ”", "loser idiot"),
        ("the 1 d 1 0 7 and l-0-5-3-r", "the idiot and loser"),
        ("the loser's w'o'r't'h'l'e's's idiot’s", "the loser s worthless idiot s"),
        ("y o u   l o s e r   i  d  i  o  t", "you loser idiot"),
        ("loser/idiot i. d. i. o. t.", "loser idiot idiot"),
        ("caféééé c.a.f.é", "café café"),
        ("Good, little café: 2024 kind-person$$$", "good little café kind person"),
    ],
)
def test_decodes_obfuscated_words_and_preserves_plain_words(costs, written, restored):
    assert deobfuscate_words(pa.array([written, None, "1"]), costs).to_pylist() == [
        restored.split(),
        [],
        [],
    ]


@pytest.mark.parametrize("token", ["1d1ot", "l0-s3r", "a1l", "q*1z", "w*6!", "$0_n"])
def test_decoding_finds_minimum_cost_lattice_path(costs, token):
    min_costs = {}
    for path in product(
        *(get_candidate_decodings(character, 0).items() for character in token)
    ):
        decoded_text = "".join(decoding for decoding, _ in path)
        context = 0
        cost = sum(round(penalty * STEPS_PER_NAT) for _, penalty in path)
        for symbol in BYTE_TO_SYMBOL[list(f"{decoded_text} ".encode())].tolist():
            cost += int(costs[context * SYMBOLS + symbol])
            context = (context * SYMBOLS + symbol) % NUM_CONTEXTS if symbol else 0
        min_costs[tuple(decoded_text.split())] = min(
            cost, min_costs.get(tuple(decoded_text.split()), cost)
        )
    assert min_costs[
        tuple(deobfuscate_words(pa.array([token]), costs)[0].as_py())
    ] == min(min_costs.values())


def test_character_model_is_normalised_and_fitted_on_all_texts(costs, model):
    assert np.array_equal(model.character_costs, costs)
    probability_sums = np.exp(costs.reshape(-1, SYMBOLS)[1::97] / -STEPS_PER_NAT).sum(
        axis=1
    )
    assert np.abs(probability_sums - 1).max() < 0.07


def test_plain_and_obfuscated_insults_score_high_anywhere_in_unseen_texts(spark, model):
    toxic_texts = [
        generate_comment(1000, insult)
        for insult in (*TOXIC_WORDS, "1d!0t", "L O S E R", "wooorthlesssss")
    ]
    toxic_texts.append(generate_comment(1) * 20_000 + " loser")
    non_toxic_texts = [generate_comment(seed) for seed in range(1000, 1030)] + [
        generate_comment(1) * 20_000
    ]
    scores = collect_by_key(
        score_toxicity(
            documents(spark, enumerate(toxic_texts + non_toxic_texts)), model
        ),
        "doc_id",
        "score",
    )
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == set(
        range(len(toxic_texts))
    )


def test_edge_case_rows_score_low_and_are_deobfuscated(spark, model):
    scores = score_toxicity(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert Counter(row.doc_id for row in scores if 0 <= row.score < 0.1) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    deobfuscated_df = deobfuscate_texts(
        documents(spark, EDGE_CASE_ROWS[:6]), model.character_costs
    )
    assert values(deobfuscated_df, "restored") == {"": 4, "twice": 2}


def test_model_fitted_on_empty_input_scores_zero(spark):
    untrained_model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    assert values(
        score_toxicity(documents(spark, [(1, "l0ser")]), untrained_model), "score"
    ) == {0: 1}
