"""Token ids of whole texts from a byte-level BPE vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
# Letters, then signs with at most one line break after them, then perhaps letters
# again.  No piece of a byte-level vocabulary crosses from one of them to the next.
LETTERS_AND_SIGNS = re.compile(r"([^\W\d_]+)([^\w\s']+\n?)([^\W\d_]*)")


def default_tokenizer() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in such a vocabulary: printable Latin-1
    characters stand for themselves, the other bytes for the letters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(256 + i) for i, b in enumerate(rest)}


class BesideSpace(Exception):
    """A space with other white space beside it, where a text can't be divided."""


class TextEncoder(dict):
    """Encodes texts one space-separated part at a time and remembers parts it has met.

    A byte-level vocabulary starts a new piece at every single space between two
    words, so a text's ids are those of its parts, each with the space before it.
    Texts with a space beside other white space are encoded whole.  The memory
    holds ``most`` parts at most and starts afresh when it is full.

    As a dictionary it maps a part to its ids as unsigned 32-bit little-endian bytes.
    """

    def __init__(self, path: str, most: int = 500_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.space = self.letters[0x20]
        self.signs: dict[str, bytes] = {}
        self.most = most

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str, space: str = "") -> bytes:
        """The ids of letters only, which are one piece with the space before them."""
        if word.isascii():
            spelled = space + word
        else:
            spelled = space + word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenize(spelled)]).tobytes()

    def _signs(self, signs: str) -> bytes:
        ids = self.signs.get(signs)
        if ids is None:
            ids = self.whole(signs)
            if len(self.signs) < self.most // 10:
                self.signs[signs] = ids
        return ids

    def __missing__(self, part: str) -> bytes:
        if part.isalpha():
            ids = self._letters(part, self.space)
        elif (m := LETTERS_AND_SIGNS.fullmatch(part)) and m[1].isalpha() and (not m[3] or m[3].isalpha()):
            ids = self[m[1]] + self._signs(m[2]) + (self._letters(m[3]) if m[3] else b"")
        elif not part or part[0].isspace() or part[-1].isspace():
            raise BesideSpace
        else:
            ids = self.whole(" " + part)
        if len(self) >= self.most:
            self.clear()
        self[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as unsigned 32-bit little-endian integers; none for null."""
        if not text:
            return b""
        first, *parts = text.split(" ")
        if first[-1:].isspace():
            return self.whole(text)
        try:
            return (self.whole(first) if first else b"") + b"".join(map(self.__getitem__, parts))
        except BesideSpace:
            return self.whole(text)


_ENCODERS: dict[str, TextEncoder] = {}


def encoder_for(path: str) -> TextEncoder:
    """This process's encoder for a vocabulary file, so that its memory outlasts a task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def ids_of(encoded: bytes) -> np.ndarray:
    return np.frombuffer(encoded, dtype="<u4")
