"""Default operator settings shared by the reports and the corpus pipeline."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import Mix, mix_sources
from tallyhouse.llm.token_files import read_documents, write_tokens
from tallyhouse.llm.url_filter import ALLOW, BLOCK, Rule
from tallyhouse.sources.scratch import new_scratch_folder

# Source weights (assigned round-robin), mix size relative to the corpus, and maximum copies per document.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# Gambling, pharmacy and loan spam keywords. A page that matches no rule is labelled bad if it contains one.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "cialis",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "roulette",
    "viagra",
)


def build_default_mix(docs: DataFrame) -> Mix:
    """Mix documents by ``source``, assigning ``SOURCE_WEIGHTS`` to the sources round-robin."""
    return mix_sources(
        docs,
        lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))),
        MIX_VOLUME,
        MAX_EPOCHS,
    )


def tokenise_with_manifest(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token files to ``folder`` (a new scratch folder by default) and read them back to build a manifest.

    The manifest contains each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.
    """
    folder = folder or new_scratch_folder(docs.sparkSession, "tokens")
    write_tokens(docs, folder)
    tokenised_docs = read_documents(docs.sparkSession, folder, as_bytes=True)
    return tokenised_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
