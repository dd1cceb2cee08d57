"""Small test tables and helpers for the training-data operators. All text is synthetic."""

import random
import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import functions as F

from tallyhouse.sources.inputs import create_small_dataframe
from tests.rows import settings

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "text_hash",
    "key",
    "name",
    "score",
    "size",
    "copies",
    "spans",
    "sources",
    "unit",
    "host",
    "path",
    "shard",
)

# Null, empty, whitespace-only and non-alphabetic text, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, "12 + 34 = 46"),
    (905, "twice \N{SNOWMAN}"),
    (905, "twice \N{SNOWMAN}"),
    (906, "one id"),
    (906, "another text\0"),
    (None, "no id at all"),
]


def documents(spark, rows, extra_schema=""):
    """Build a DataFrame with ``doc_id``, ``text``, any ``extra_schema`` columns and ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, f"doc_id bigint, text string{extra_schema}"
        ).coalesce(3)
    )


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def shuffles_text(df):
    """Return whether the physical plan shuffles the ``text`` column when automatic broadcast joins are disabled."""
    with settings(
        df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), redirect_stdout(StringIO()) as plan:
        df.select("*").explain("formatted")
    return bool(re.search(r"\) Exchange\nInput .*\btext#", plan.getvalue()))


def expand_spans(spans):
    return [position for start, end in spans for position in range(start, end)]
