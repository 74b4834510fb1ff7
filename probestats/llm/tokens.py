"""Whole-text token ids from a tokenizer file, with repeated words encoded once per worker."""

from __future__ import annotations

import os
import re
from array import array

from probestats.llm.worker import kept

# White space as the tokenizers' split patterns see it (the Unicode White_Space property), and letters and
# punctuation between which every one of their patterns ends a token.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTER = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
_POINT = ".,;:!?#$%&*|"

#: Cuts a text only where no token can cross: byte-level BPE starts a token before the last white space of a run,
#: and a word-end BPE drops white space altogether.
BYTE_LEVEL = (f"[{_SPACE}]+(?=[{_SPACE}][^{_SPACE}])"
              f"|[{_SPACE}]?[{_LETTER}]++(?![^{_SPACE}{_POINT}])|[{_SPACE}]?[{_POINT}]++(?![^{_SPACE}{_LETTER}])"
              f"|[{_SPACE}]?[^{_SPACE}]+|[{_SPACE}]+")
WORD_LEVEL = f"[{_LETTER}]++(?![^\t-\r {_POINT}])|[{_POINT}]++(?![^\t-\r {_LETTER}])|[^\t-\r ]+"


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, equal to encoding each text in one call.

    So a special token written out in a text, such as an end mark, gets its own id. A corpus that must not forge such
    tokens has to escape them first.

    ``pieces`` is a pattern that cuts a text where no token can cross, so each
    distinct piece needs the tokenizer once. At most ``cache_size`` pieces are
    remembered, the first ones seen; others are encoded again when they return.
    """

    def __init__(self, tokenizer_file: str, pieces: str, cache_size: int = 800_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._cut, self._cache_size = re.compile(pieces).findall, cache_size
        self._known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text; a missing text has none."""
        text = text or ""
        if any(token in text for token in self._special):  # they change how the white space before them is cut
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        pieces = self._cut(text)
        known = self._known
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:
            new = [p for p in set(pieces) if p not in known]
        found = {p: array("I", e.ids).tobytes()
                 for p, e in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False))}
        if len(known) + len(found) <= self._cache_size:
            known.update(found)
            return b"".join(map(known.__getitem__, pieces))
        return b"".join([known.get(p) or found.get(p, b"") for p in pieces])


def worker_encoder(tokenizer_file: str, pieces: str, cache_size: int = 800_000) -> TextEncoder:
    """The encoder of this Python worker, kept for its next tasks so that words stay known.

    A task has one core, so the tokenizer starts no threads of its own unless the environment asks for them.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return kept((tokenizer_file, pieces, cache_size), lambda: TextEncoder(tokenizer_file, pieces, cache_size))
