"""Encoding whole texts with a public tokenizer file.

A vocabulary splits a text into pieces that never reach across the gap between
two words, so the ids of a piece seen before are looked up instead of encoded
again.  Ids are handled as little-endian unsigned 32-bit numbers in ``bytes``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer, pre_tokenizers

# How the byte-level vocabulary splits text before merging: words keep the space before them.
SPACED_PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# How the word vocabulary does: white space is dropped and digits stand alone.
WORD_PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+""")
# Characters for which those patterns and lower-casing mean the same in every library.
PLAIN = re.compile(r"[ -~À-ÿ]*\Z")
PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+\Z")
MARKS = tuple(".,;:!?")
CLINGING_SPACE = re.compile(r"\s | \s")
# Pieces a task remembers at most, about 200 bytes each.
REMEMBERED = 200_000


def vocabulary(name: str, folder: str | None = None) -> str:
    """The contents of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names.

    Read where the job is planned and sent along with its tasks, so that
    executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Remembered(dict):
    """Ids by piece; a new piece is encoded when it is first asked for.

    When half of the room is taken, the pieces held become the older ones, and
    those older before are forgotten.  Pieces that keep coming stay.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED // 2:
            self.older = dict(self)
            super().clear()
        ids = self[piece] = self.older.get(piece) or self.encode(piece)
        return ids

    def clear(self) -> None:
        super().clear()
        self.older = {}


class Encoder:
    """Encodes texts as the tokenizer does with ``add_special_tokens=False``.

    The name of a special token in a text becomes that token's id, as is the
    library's default; with ``plain_names`` it is ordinary text.
    """

    def __init__(self, definition: str, plain_names: bool = False):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain_names
        names = [] if plain_names else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, names)) or r"(?!)", re.IGNORECASE)
        # Looking for one character is much faster than for a name; a letter has other forms, so it rules nothing out.
        self.openings = {"" if n[0].isalpha() else n[0] for n in names}
        self.size = self.tokenizer.get_vocab_size()
        self.model = self.tokenizer.model
        self.lowers = self.tokenizer.normalizer is not None
        self.pieces = WORD_PIECES if self.lowers else SPACED_PIECES
        spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        plain = [chr(c) for c in range(0x100) if PLAIN.match(chr(c))]
        self.spelling = {ord(c): spelled.pre_tokenize_str(c)[0][0] for c in plain}
        self.packed = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.line_break = self._ids("\n")
        self.first = Remembered(self._ids)
        self.later = Remembered(lambda word: self._ids(" " + word))

    def _merged(self, spelled: str) -> bytes:
        return b"".join([self.packed[t.id] for t in self.model.tokenize(spelled)])

    def _ids(self, text: str) -> bytes:
        # Most new pieces are ASCII words, with or without the space before them.
        word = text[1:] if text[:1] == " " else text
        if word.isascii() and word.isalpha():
            word = word.lower() if self.lowers else word
            return self._merged(word if len(word) == len(text) else self.spelling[32] + word)
        if text[-1:] in MARKS and PLAIN_WORD.match(text, 0, len(text) - 1):
            word = self.later[text[1:-1]] if text[0] == " " else self.first[text[:-1]]
            return word + self.first[text[-1]]
        if PLAIN_WORD.match(text):
            found = [text.lower() if self.lowers else text]
        elif PLAIN.match(text):
            found = self.pieces.findall(text.lower() if self.lowers else text)
        else:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join([self._merged(p.translate(self.spelling)) for p in found])

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null or empty one."""
        if not text:
            return b""
        if any(c in text for c in self.openings) and self.special.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if self.lowers:
            return b"".join(map(self.first.__getitem__, text.replace("\n", " ").split(" ")))
        lines = text.split("\n")
        # The space is the only printable white space.
        clinging = "  " in text if all(map(str.isprintable, lines)) else CLINGING_SPACE.search(text)
        if clinging or "" in lines or any(x[0].isspace() or x[-1].isspace() for x in lines):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        encoded = []
        for line in lines:
            head, *rest = line.split(" ")
            encoded.append(self.first[head] + b"".join(map(self.later.__getitem__, rest)))
        return self.line_break.join(encoded)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


@contextmanager
def encoder(definition: str) -> Iterator[Encoder]:
    """The Python worker's encoder for a vocabulary, for one task.

    Workers outlive their tasks, so what the encoder has remembered is freed at
    the end, and so is memory that Arrow keeps for later.
    """
    found = _encoder(definition)
    try:
        yield found
    finally:
        found.first.clear()
        found.later.clear()
        pa.default_memory_pool().release_unused()
