"""Language identification with unigram models, marginalised over segmentations.

Each language is modelled as a distribution over the pieces of a fixed public vocabulary. The likelihood of a text is
summed over all its segmentations, so no language is scored on another's segmentation. The probabilities are fitted by
expectation-maximisation (Kudo, ACL 2018); each iteration is a Spark job over the distinct words of the training data.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import annotate, filter_by_text, sanitise_utf8_text
from tallyhouse.llm.piece_lattice import Lattice, PieceTrie
from tallyhouse.llm.tasks import Columns, map_chunks, map_each_chunk, share
from tallyhouse.llm.vocabularies import read_ranks
from tallyhouse.llm.words import LETTERS, Words
from tallyhouse.sources.inputs import create_small_dataframe
from tallyhouse.sources.scratch import spill

UNDETERMINED = "und"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Limits the size of the model, which stores one value per language and piece.
MAX_LANGUAGES = 500

# Longer runs of letters are split into several words to limit the number of lattice layers.
_MAX_WORD_BYTES = 256
_LATTICE_CELLS = 8_000_000

# Smoothing weights for the distribution pooled across languages and for the uniform distribution.
_POOLED_SHARE, _EVEN_SHARE = 0.009, 0.001


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has one row per language and one column per piece.

    ``known_initials`` holds the lead bytes of the letters seen in training, and is used to recognise their scripts.
    """

    languages: tuple[str, ...]
    pieces: PieceTrie
    log_probabilities: np.ndarray
    known_initials: tuple[int, ...] = ()

    def log_likelihoods(self, words: Words) -> np.ndarray:
        """Return a log-likelihood matrix with one row per text and one column per language."""
        encoded = words.strings().dictionary_encode()
        lattice = Lattice(self.pieces, encoded.dictionary)
        word_indices = encoded.indices.to_numpy()
        batch_size = max(_LATTICE_CELLS // max(lattice.nodes, 1), 1)
        totals = np.zeros((len(words.counts), len(self.languages)))
        has_words = words.counts > 0
        for start in range(0, len(self.languages), batch_size):
            batch_scores = lattice.log_likelihoods(
                self.log_probabilities[start : start + batch_size]
            )
            for lang_id, word_scores in enumerate(batch_scores, start):
                totals[has_words, lang_id] = np.add.reduceat(
                    word_scores.take(word_indices), words.bounds[:-1][has_words]
                )
        return totals

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's most likely language and its score.

        The score is the posterior probability multiplied by the fraction of words in a known script.
        """
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        words = _split_words(texts)
        likelihoods = self.log_likelihoods(words)
        posterior = 1 / np.exp(
            likelihoods - likelihoods.max(axis=1, keepdims=True)
        ).sum(axis=1)
        is_unknown_script = ~np.isin(
            np.frombuffer(words.data, np.uint8)[words.starts], self.known_initials
        )
        coverage = 1 - np.bincount(
            words.owners[is_unknown_script], minlength=len(texts)
        ) / np.maximum(words.counts, 1)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        predictions = pa.array(self.languages).take(likelihoods.argmax(axis=1))
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, posterior * coverage, 0.0),
        ]


def fit_language_model(
    examples: DataFrame,
    vocabulary: str = MULTILINGUAL_VOCABULARY,
    examples_per_language: int = 2000,
    passes: int = 3,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of ``examples``, ignoring rows where either is null.

    Languages with more than ``examples_per_language`` rows are downsampled to roughly that many by hashing ``doc_id``.
    An empty input produces a model with no languages.
    """
    labelled = examples.select(
        "doc_id", sanitise_utf8_text(), F.col("lang").cast("string")
    ).filter(F.col("lang").isNotNull())
    lang_counts = sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
    rates = [
        (lang, lang_id, examples_per_language / num_rows)
        for lang_id, (lang, num_rows) in enumerate(lang_counts)
    ]
    rate_table = create_small_dataframe(
        examples.sparkSession, rates, "lang string, language int, rate double"
    )
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    sample = (
        labelled.join(F.broadcast(rate_table), "lang")
        .filter(hash_fraction < F.col("rate"))
        .select("language", "text")
    )
    partial_counts = map_each_chunk(
        sample, _count_words, "language int, word binary, uses bigint"
    )
    word_counts = spill(
        partial_counts.groupBy("language", "word").agg(F.sum("uses").alias("uses"))
    ).rows

    pieces = PieceTrie(read_ranks(vocabulary))
    uniform_log_probs = np.full((len(lang_counts), len(pieces)), -np.log(len(pieces)))
    model = LanguageModel(
        tuple(lang for lang, _ in lang_counts), pieces, uniform_log_probs
    )
    for _ in range(passes if lang_counts else 0):
        counts = _compute_expected_counts(word_counts, model)
        model = replace(
            model,
            log_probabilities=_smoothed_log_probabilities(counts),
            known_initials=_find_initial_bytes(pieces, counts),
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang_pred`` and ``score`` (0 to 1) for every row, based on its full text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Duplicate rows and null ids are scored like any others, extra columns
    are ignored, and an empty input produces no rows.
    """
    shared_model = share(docs.sparkSession, model)
    return annotate(
        docs,
        lambda texts: shared_model.value.predict(texts),
        "lang_pred string, score double",
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents identified as one of the model's languages with at least ``min_score``, preserving all columns.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    shared_model = share(docs.sparkSession, model)

    def is_identified(texts: pa.Array) -> np.ndarray:
        languages, scores = map(np.asarray, shared_model.value.predict(texts))
        return (languages != UNDETERMINED) & (scores >= min_score)

    return filter_by_text(docs, is_identified)


def _split_words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), LETTERS).cut(_MAX_WORD_BYTES)


def _count_words(chunk: pa.RecordBatch) -> Columns:
    words = _split_words(chunk["text"])
    occurrences = pa.table(
        {"language": chunk["language"].take(words.owners), "word": words.strings()}
    )
    counts = occurrences.group_by(["language", "word"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return [counts[name].combine_chunks() for name in ("language", "word", "count_all")]


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageModel
) -> np.ndarray:
    shared_model = share(word_counts.sparkSession, model)

    def run_e_step(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_model = shared_model.value
        counts = np.zeros(local_model.log_probabilities.shape, np.int64)
        for chunk in chunks:
            for lang_id in chunk["language"].unique().to_pylist():
                lang_rows = chunk.filter(pc.equal(chunk["language"], lang_id))
                lattice = Lattice(local_model.pieces, lang_rows["word"])
                log_probs = local_model.log_probabilities[lang_id]
                counts[lang_id] += lattice.expected_counts(
                    log_probs, lang_rows["uses"].to_numpy()
                )
        yield [np.flatnonzero(counts), counts[counts != 0]]

    totals = (
        map_chunks(word_counts, run_e_step, "cell bigint, uses bigint")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros(model.log_probabilities.shape)
    counts.put(*(column.to_numpy() for column in totals.columns))
    return counts


def _find_initial_bytes(pieces: PieceTrie, counts: np.ndarray) -> tuple[int, ...]:
    """Return the bytes seen in training, for use in recognising scripts.

    Seeing any of a-z marks them all as known, just as the lead byte of any other letter covers nearby code points.
    """
    seen = set(b"".join(compress(pieces.spellings, counts.any(axis=0))))
    latin = set(string.ascii_lowercase.encode())
    return tuple(sorted(seen | latin if seen & latin else seen))


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    per_language = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    pooled = per_language.mean(axis=0)
    uniform = 1 / counts.shape[1]
    return np.log(
        (1 - _POOLED_SHARE - _EVEN_SHARE) * per_language
        + _POOLED_SHARE * pooled
        + _EVEN_SHARE * uniform
    )
