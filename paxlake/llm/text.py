"""Text encoding, content hashing and word tokenization."""

from __future__ import annotations

import re
from collections.abc import Sequence
from zlib import crc32

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# UTF-8 byte sequences of the Latin-1, general and CJK punctuation blocks.
_UNICODE_PUNCTUATION_PATTERN = re.compile(
    rb"\xc2[\x80-\xbf]|\xe2[\x80\x81][\x80-\xbf]|\xe3\x80[\x80-\xbf]"
)
_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def content_hash(body: Column | str) -> Column:
    """Return a 128-bit hash of ``body`` for use as a join key. Unlike an id, it is never null or ambiguous."""
    return F.unhex(F.substring(F.sha2(body, 256), 1, 32))


def plain_words(body: bytes) -> list[bytes]:
    """Split a text into lowercase words without punctuation, so that reformatted passages still match."""
    lowercased = body.decode(errors="replace").lower().encode()
    return (
        _UNICODE_PUNCTUATION_PATTERN.sub(b" ", lowercased)
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )


def word_codes(words: Sequence[bytes]) -> np.ndarray:
    """Return a nonzero 32-bit hash of each word. Zero is reserved as the sentinel for "no word"."""
    return np.maximum(np.fromiter(map(crc32, words), np.uint32, len(words)), 1)
