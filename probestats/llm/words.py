"""Words of whole texts as lower-case bytes, cut with one table look-up for each byte."""

from __future__ import annotations

import string

LETTERS = string.ascii_letters.encode()
DIGITS = string.digits.encode()


def word_table(kept: bytes) -> bytes:
    """Table for ``bytes.translate`` that keeps ``kept``, lower-cases A to Z and turns every other byte into a space."""
    return bytes(b | 32 if b in kept and 65 <= b <= 90 else b if b in kept else 32 for b in range(256))


#: Bytes that are part of a letter outside ASCII in UTF-8.
BEYOND_ASCII = bytes(range(128, 256))
