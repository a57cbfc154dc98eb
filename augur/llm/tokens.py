"""Token ids of whole texts, with a cache of words.

Byte-pair merges never cross white space, so the ids of a text are those of its
white-space separated chunks in order. Texts repeat their words, and a
dictionary lookup is far cheaper than merging again.
"""

from __future__ import annotations

import sys
import unicodedata
from array import array

#: Marks that end a word without an apostrophe, which starts contractions.
_MARKS = "!.,;:?*$&#%|"
#: Byte-level alphabets write printable bytes as themselves and the rest as letters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_BYTE_LETTERS = {b: 256 + n for n, b in enumerate(_HIDDEN)}


class WordTokens(dict):
    """Ids of a chunk as packed little-endian 32-bit integers.

    For tokenizers with a byte-level alphabet that drop white space, lower-case
    their input and take a run of letters as one word. The cache is emptied when
    it holds ``limit`` chunks, which changes only the speed.
    """

    def __init__(self, definition: str, limit: int = 150_000):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        tokenizer = Tokenizer.from_str(definition)
        self._encode = tokenizer.encode
        self._merge = tokenizer.model.tokenize
        self._limit = limit

    def __missing__(self, chunk: str) -> bytes:
        stem = chunk.rstrip(_MARKS)
        if stem and stem != chunk and stem[-1].isalpha():
            # A letter followed by a mark is always a boundary between tokens.
            return self[stem] + self[chunk[len(stem):]]
        if chunk.isalpha() and chunk == chunk.lower() and unicodedata.is_normalized("NFC", chunk):
            # Normalizing and splitting would leave such a word as it is.
            spelled = chunk if chunk.isascii() else chunk.encode().decode("latin-1").translate(_BYTE_LETTERS)
            found = pack_ids([token.id for token in self._merge(spelled)])
        else:
            found = pack_ids(self._encode(chunk, add_special_tokens=False).ids)
        if len(chunk) <= 64:
            if len(self) >= self._limit:
                self.clear()
                self[""] = b""
            self[chunk] = found
        return found

    def of(self, text: str | None) -> bytes:
        """Packed ids of a whole text; a null text has none."""
        if not text:
            return b""
        lower = text.lower()
        # Lower-casing first saves most of the distinct chunks. It gives the same
        # ids unless it meets composed characters or the Greek final sigma.
        if lower != text and "Σ" not in text and "<|" not in text \
                and unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lower):
            text = lower
        return b"".join(map(self.__getitem__, text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")))


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()
