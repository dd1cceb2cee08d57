"""A character 5-gram model of the words in a corpus, with Witten-Bell smoothing.

The alphabet consists of a-z, one symbol shared by all bytes of non-ASCII letters, and a word boundary symbol that also
pads the context at the start of a word. The model size is therefore independent of the size of the training corpus.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import runs
from tallyhouse.llm.corpus import sanitise_utf8_text
from tallyhouse.llm.tasks import Columns, map_chunks
from tallyhouse.llm.words import LETTERS, Words

ORDER, SYMBOLS = 5, 28
BOUNDARY, OTHER_LETTER = 0, SYMBOLS - 1
NUM_CONTEXTS = SYMBOLS ** (ORDER - 1)

# Costs are negative log probabilities, quantised to this many steps per nat so that each fits in a byte.
STEPS_PER_NAT = 8

BYTE_TO_SYMBOL = np.array(
    [
        OTHER_LETTER if byte > 0x7F else string.ascii_lowercase.find(chr(byte)) + 1
        for byte in range(256)
    ],
    np.uint8,
)


def fit_character_costs(docs: DataFrame) -> np.ndarray:
    """Fit the model on all texts and return its cost table, indexed by ``context * SYMBOLS + symbol``."""
    partition_counts = map_chunks(
        docs.select(sanitise_utf8_text()), _count_partition, "gram int, uses bigint"
    )
    totals = partition_counts.groupBy("gram").sum("uses").toArrow()
    return compute_smoothed_costs(*(column.to_numpy() for column in totals.columns))


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in the words of ``texts``, encoded in base ``SYMBOLS``, and their counts."""
    symbols = np.frombuffer(
        bytes(ORDER)
        + Words.of(texts, LETTERS).data.translate(BYTE_TO_SYMBOL.tobytes()),
        np.uint8,
    )
    ngrams = symbols[ORDER:].astype(np.int32)
    in_word = True
    for lag in range(1, ORDER):
        prev_symbols = symbols[ORDER - lag : -lag] * in_word
        ngrams += prev_symbols * np.int32(SYMBOLS**lag)
        in_word = prev_symbols != BOUNDARY
    return np.unique(ngrams[ngrams != 0], return_counts=True)


def compute_smoothed_costs(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute Witten-Bell costs: contexts with more distinct successors give more weight to the next lower order."""
    probs = np.full((1, SYMBOLS), 1 / SYMBOLS, np.float32)
    for order in range(1, ORDER):
        contexts, context_probs = _interpolate(ngrams % SYMBOLS**order, counts, probs)
        probs = np.tile(probs, (SYMBOLS ** (order - 1) // len(probs), 1))
        probs[contexts] = context_probs
    contexts, context_probs = _interpolate(ngrams, counts, probs)
    costs = np.tile(_probabilities_to_costs(probs), (SYMBOLS, 1))
    costs[contexts] = _probabilities_to_costs(context_probs)
    costs[BOUNDARY, BOUNDARY] = 0
    return costs.ravel()


def _interpolate(
    ngrams: np.ndarray, counts: np.ndarray, backoff_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    contexts, rows = np.unique(ngrams // SYMBOLS, return_inverse=True)
    weights = np.bincount(
        rows * SYMBOLS + ngrams % SYMBOLS, counts, len(contexts) * SYMBOLS
    )
    weights = weights.astype(np.float32).reshape(-1, SYMBOLS)
    weights += (
        np.count_nonzero(weights, axis=1, keepdims=True).astype(np.float32)
        * backoff_probs[contexts % len(backoff_probs)]
    )
    return contexts, weights / weights.sum(axis=1, keepdims=True)


def _probabilities_to_costs(probs: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.rint(-STEPS_PER_NAT * np.log(np.maximum(probs, 1e-30))), 255
    ).astype(np.uint8)


def _count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = np.empty((2, 0), np.int64)
    for chunk in chunks:
        combined = np.concatenate([totals, count_ngrams(chunk["text"])], axis=1)
        ngrams, counts = combined[:, np.argsort(combined[0], kind="stable")]
        starts, _ = runs(ngrams)
        totals = np.stack([ngrams[starts], np.add.reduceat(counts, starts)])
    yield totals
