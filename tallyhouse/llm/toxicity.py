"""Toxicity scoring that is robust to leetspeak, inserted spaces and repeated letters.

Texts are first deobfuscated by noisy-channel decoding under a character model of the whole corpus. The decoded words
are then scored by a noisy-OR: each learned term makes a text toxic with its own probability. Unlike averaging, this
does not dilute a toxic term in a long text, and a word that merely co-occurs with toxic terms gets no weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.character_model import fit_character_costs
from tallyhouse.llm.corpus import annotate
from tallyhouse.llm.deobfuscation import deobfuscate_words
from tallyhouse.llm.tasks import share
from tallyhouse.sources.inputs import create_small_dataframe
from tallyhouse.sources.scratch import MeasuredFrame, measure

# Minimum G statistic for a candidate term: the chi-squared critical value at p = 0.001.
_MIN_CHI_SQUARED = 10.83
# Pseudo-count of non-toxic examples added to every term, which drives redundant weights to zero.
_REGULARISATION = 0.25
_EM_ITERATIONS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model: a text is non-toxic with probability ``exp(-base_weight - sum of distinct term weights)``."""

    character_costs: np.ndarray
    terms: list[str]
    weights: np.ndarray
    base_weight: float

    def score(self, texts: pa.Array) -> np.ndarray:
        words = deobfuscate_words(texts, self.character_costs)
        term_ids = pc.index_in(words.flatten(), pa.array(self.terms, pa.string()))
        matches = np.unique(
            [
                words.value_parent_indices().filter(term_ids.is_valid()),
                term_ids.drop_null(),
            ],
            axis=1,
        )
        return -np.expm1(
            -self.base_weight
            - np.bincount(matches[0], self.weights[matches[1]], len(texts))
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_terms: int = 2000,
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and learn at most ``max_terms`` terms from the labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values, including null, are ignored. At most
    ``max_examples`` labels are sampled by id hash, and the examples are deduplicated. If there are no toxic
    examples, every score is 0.
    """
    character_costs = fit_character_costs(docs)
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    sample = F.broadcast(
        measure(
            valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_examples)
        ).rows
    )
    decoded = deobfuscate_texts(
        docs.select("doc_id", "text").join(sample, "doc_id", "left_semi"),
        character_costs,
    )
    words = F.array_distinct(F.split("restored", " ")).alias("words")
    deduplicated = (
        decoded.join(sample, "doc_id")
        .drop("doc_id")
        .withColumnRenamed("text_hash", "example")
        .distinct()
    )
    examples = measure(
        deduplicated.select("example", "toxic", words), toxic=F.sum("toxic")
    )
    if not examples.figures["toxic"]:
        return ToxicityModel(character_costs, [], np.zeros(0), 0.0)

    occurrences = examples.rows.select(
        "example", "toxic", F.explode("words").alias("word")
    )
    term_counts = _select_toxic_terms(occurrences, examples, max_terms)
    term_ids = create_small_dataframe(
        docs.sparkSession, enumerate(term_counts), "term bigint, word string"
    )
    toxic_matches = (
        occurrences.filter(F.col("toxic") == 1)
        .join(F.broadcast(term_ids), "word")
        .select("example", "term")
        .toArrow()
    )
    weights, base_weight = _fit_noisy_or(
        toxic_matches, np.array(list(term_counts.values())), examples
    )
    return ToxicityModel(character_costs, list(term_counts), weights, base_weight)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a full-text ``score`` (0 to 1) for every row, including duplicates.

    Null and empty texts get the same score as any text with no matching terms: the base toxicity rate. Length alone
    does not affect the score. Null ids are preserved, extra columns are ignored, and empty input returns no rows.
    """
    shared_model = share(docs.sparkSession, model)
    return annotate(
        docs, lambda texts: [shared_model.value.score(texts)], "score double"
    )


def deobfuscate_texts(docs: DataFrame, character_costs: np.ndarray) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``restored`` (space-joined decoded words, empty for null) for every row."""
    shared_costs = share(docs.sparkSession, character_costs)
    return annotate(
        docs,
        lambda texts: [
            pc.binary_join(deobfuscate_words(texts, shared_costs.value), " ")
        ],
        "restored string",
    )


def _select_toxic_terms(
    occurrences: DataFrame, examples: MeasuredFrame, max_terms: int
) -> dict[str, int]:
    """Return the words most significantly overrepresented in toxic examples, with their document frequencies."""
    total_count = examples.count
    toxic_count = examples.figures["toxic"]
    counts = (
        occurrences.filter(F.col("word") != "")
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("k"))
    )
    n, k = F.col("n"), F.col("k")

    def log_likelihood(hits: Column, trials: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / trials)).otherwise(0)
            for count in (hits, trials - hits)
        )

    split_log_likelihood = log_likelihood(k, n) + log_likelihood(
        toxic_count - k, total_count - n
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(F.lit(toxic_count), F.lit(total_count))
    )
    significant = counts.filter(
        (k / n > toxic_count / total_count) & (g_statistic >= _MIN_CHI_SQUARED)
    )
    return {
        row.word: row.n
        for row in significant.orderBy(g_statistic.desc(), "word").take(max_terms)
    }


def _fit_noisy_or(
    toxic_matches: pa.Table, term_counts: np.ndarray, examples: MeasuredFrame
) -> tuple[np.ndarray, float]:
    """Fit weights by EM, attributing each toxic example to its terms and the base rate in proportion to weight."""
    ordered = toxic_matches.sort_by([("example", "ascending"), ("term", "ascending")])
    example_ids = np.unique(ordered["example"].to_numpy(), return_inverse=True)[1]
    term_ids = ordered["term"].to_numpy()
    weights = np.ones(len(term_counts))
    base_weight = 0.1
    for _ in range(_EM_ITERATIONS):
        inverse_probs = -1 / np.expm1(
            -base_weight
            - np.bincount(example_ids, weights[term_ids], examples.figures["toxic"])
        )
        weights *= np.bincount(term_ids, inverse_probs[example_ids], len(weights)) / (
            term_counts + _REGULARISATION
        )
        base_weight *= inverse_probs.sum() / (examples.count + _REGULARISATION)
    return weights, float(base_weight)
