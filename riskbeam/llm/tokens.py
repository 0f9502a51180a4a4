"""Encode texts to token ids with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable

import numpy as np
from tokenizers import Tokenizer

#: A worker forgets its words before the next texts once it holds so many, at about 250 bytes each.
REMEMBERED_WORDS = 400_000
#: Letters of plain words: their lower case and composed form are the letters themselves, one by one.
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªµº")
#: ASCII symbols that can follow a plain word; an apostrophe can begin a piece with letters.
SYMBOLS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([{re.escape(SYMBOLS)}]*)")


class _Remembered(dict[str, bytes]):
    """Words with their ids; a word that is looked up for the first time is encoded."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._encode(word)
        return ids


class TextEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    A tokenizer that drops white space encodes each word on its own, so every
    distinct word is encoded once and looked up from then on.  Any other
    tokenizer gets whole texts.  Null and empty texts have no ids.

    Most distinct words are plain letters with a few symbols behind.  If the
    tokenizer is seen to keep such letters in one piece, its model gets them
    directly, which skips most of the work on a new word.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._by_word = not self._encode([" \n "])[0] and self._encode(["on it\nas"])[0] == b"".join(
            self._encode(["on", "it", "as"]))
        self._written = self._plain_letters() if self._by_word else None
        self._tokenizer_model = self._tokenizer.model
        self._known = _Remembered(self._encode_word)

    def _plain_letters(self) -> dict[int, str] | None:
        """How the model's vocabulary writes each letter, or None if plain words are not lower-cased and cut before their symbols."""
        normalizer, cutter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        if normalizer is None or cutter is None:
            return None
        small = LETTERS.lower()
        written = {ord(c): "".join(piece for piece, _ in cutter.pre_tokenize_str(c)) for c in small}
        pieces = [piece for piece, _ in cutter.pre_tokenize_str(small + SYMBOLS)]
        plain = (
            normalizer.normalize_str(LETTERS + SYMBOLS) == small + SYMBOLS
            and len(pieces) == 2
            and pieces[0] == small.translate(written)
            and all(written[ord(c)] == c for c in small if c.isascii())
        )
        return written if plain else None

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encode_word(self, word: str) -> bytes:
        match = PLAIN_WORD.fullmatch(word) if self._written else None
        if not match:
            return self._encode([word])[0]
        stem = match[1].lower()
        pieces = self._tokenizer_model.tokenize(stem if stem.isascii() else stem.translate(self._written))
        ids = struct.pack(f"<{len(pieces)}I", *[piece.id for piece in pieces])
        return ids + self._known[match[2]] if match[2] else ids

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        texts = [t or "" for t in texts]
        if not self._by_word:
            return self._encode(texts)
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        ids_of = self._known.__getitem__
        return [b"".join(map(ids_of, t.replace("\n", " ").split(" "))) for t in texts]


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """One encoder for each tokenizer file and Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A file of the tokenizer folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
