"""Detection, masking and tokenisation of card numbers (PANs)."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.errors import ConfigurationError
from tallyhouse.functions.common import ColumnOrName, as_column
from tallyhouse.functions.text import matches

# Patterns for a PAN eligible for enrolment, a digit sequence that may be a PAN, a masked PAN and a card token.
PAN_PATTERN = r"[0-9]{14,19}"
PAN_LIKE_PATTERN = r"[0-9]{13,19}"
MASKED_PAN_PATTERN = r"[0-9]{6}\*{4,9}[0-9]{4}"
TOKEN_PATTERN = r"tok_[0-9a-f]{40}"

REDACTED = "***REDACTED***"

# Matches the seventh of 13 to 19 consecutive digits, or a digit that follows a masked one and is not in the last four.
_DIGIT_TO_MASK_TEMPLATE = r"(?:(?<=(?<!{edge})[0-9]{{6}})(?=[0-9]{{7,13}}(?!{edge}))|\G(?!\A)(?=[0-9]{{5}}))[0-9]"

_SHA256_BLOCK_BYTES = 64


def contains_pan(text: ColumnOrName) -> Column:
    """Check whether the text contains 13 to 19 consecutive digits that are not part of a longer word or number."""
    return F.concat(F.lit(" "), text).rlike(rf"\W{PAN_LIKE_PATTERN}(?!\w)")


def mask_pans(text: ColumnOrName) -> Column:
    """Mask all but the first six and last four digits of every sequence of 13 to 19 digits."""
    return F.regexp_replace(text, _DIGIT_TO_MASK_TEMPLATE.format(edge="[0-9]"), "*")


def mask_standalone_pans(text: ColumnOrName) -> Column:
    """Like :func:`mask_pans`, but only mask sequences detected by :func:`contains_pan`, so ids stay intact."""
    return F.regexp_replace(text, _DIGIT_TO_MASK_TEMPLATE.format(edge=r"\w"), "*")


def redact_unless_masked(pan: ColumnOrName) -> Column:
    """Keep a correctly masked PAN and redact any other value, including null."""
    return F.when(matches(pan, MASKED_PAN_PATTERN), as_column(pan)).otherwise(REDACTED)


def derive_hmac_pads(key: str) -> bytes:
    """Return the concatenated inner and outer padded keys for HMAC-SHA256 (RFC 2104). Protect them like the key."""
    if not key.strip():
        raise ConfigurationError("the tokenisation key must not be blank")
    key_block = key.encode()
    if len(key_block) > _SHA256_BLOCK_BYTES:
        key_block = hashlib.sha256(key_block).digest()
    key_block = key_block.ljust(_SHA256_BLOCK_BYTES, b"\0")
    return bytes(byte ^ pad for pad in (0x36, 0x5C) for byte in key_block)


def tokenise_pan(pan: ColumnOrName, pads: Column) -> Column:
    """Return ``tok_`` plus the first 160 bits of the PAN's HMAC-SHA256, using pads from :func:`derive_hmac_pads`."""
    inner_pad = F.substring(pads, 1, _SHA256_BLOCK_BYTES)
    outer_pad = F.substring(pads, _SHA256_BLOCK_BYTES + 1, _SHA256_BLOCK_BYTES)
    inner_digest = F.unhex(
        F.sha2(F.concat(inner_pad, as_column(pan).cast("binary")), 256)
    )
    return F.concat(
        F.lit("tok_"),
        F.substring(F.sha2(F.concat(outer_pad, inner_digest), 256), 1, 40),
    )
