"""Locate and read public tokenizer files. They are read on the driver and sent to the executors."""

from __future__ import annotations

import base64
import os
from pathlib import Path

from tallyhouse.errors import ConfigurationError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def locate(path: str) -> Path:
    """Resolve the path of a tokenizer file. A bare file name is resolved against ``TOKENIZER_DIR``."""
    if os.path.dirname(path):
        return Path(path)
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ConfigurationError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {path}, or pass the file's path"
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], path)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file."""
    lines = (line.rpartition(b" ") for line in locate(path).read_bytes().splitlines())
    return {
        token: int(rank)
        for encoded, _, rank in lines
        if (token := base64.b64decode(encoded))
    }
