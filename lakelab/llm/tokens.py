"""Fast token ids for whole corpora with a word-splitting BPE tokenizer file.

Such a tokenizer encodes each white-space separated word by itself, so a word's ids can
be kept and used again. Rare words would fill the memory of a task, so words that were
not used again for a while are dropped.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

KEPT_WORDS = 100_000
_SEPARATOR = regex.compile(r"[\x1c-\x1f]")  # white space to Python, letters of a word to the tokenizer
_WORDS = regex.compile(r"\S+")
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_OPEN: dict[str, WordTokenizer] = {}


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, and its byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def word_encoder(path: str) -> tuple[tiktoken.Encoding, list[int]]:
    """A fast encoder of single words from a tokenizer file, and the file's id of each of its ranks.

    The byte 255, which no UTF-8 text holds, stands for the end of a word. Its pairs come
    first, so that a word's last letter carries the end before anything else is merged.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    letters = _byte_letters()
    end = model["end_of_word_suffix"]
    pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
    ranks, ids = {}, []
    for token in [*letters, *(c + end for c in letters), *(a + b for a, b in pairs)]:
        closed = token.endswith(end)
        raw = bytes(letters[c] for c in (token[:-len(end)] if closed else token)) + b"\xff" * closed
        if raw not in ranks:
            ranks[raw] = len(ranks)
            ids.append(model["vocab"][token])
    return tiktoken.Encoding("words", pat_str=".+", mergeable_ranks=ranks, special_tokens={}), ids


class WordTokenizer(dict):
    """Maps a word to the little-endian 16-bit ids that the tokenizer file gives it."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("only vocabularies of at most 65,536 ids are supported")
        encoder, self.ids = word_encoder(path)
        self.merge = encoder._core_bpe.encode_single_piece
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u2").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) > KEPT_WORDS:  # what is not asked for until the next time is dropped then
            self.older = dict(self)
            self.clear()
        if word in self.older:
            ids = self[word] = self.older[word]
            return ids
        if len(self.pieces) > KEPT_WORDS:
            self.pieces.clear()
        if "<|" in word or "İ" in word or "Σ" in word or not unicodedata.is_normalized("NFC", word):
            ids = self._ids(word)
        else:
            ids = b""
            for piece in _PIECES.findall(word.lower()):
                own = self.pieces.get(piece)
                if own is None:
                    ranks = self.merge(piece.encode() + b"\xff")
                    own = self.pieces[piece] = array("H", [self.ids[r] for r in ranks]).tobytes()
                ids += own
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        return b"".join(map(self.__getitem__, _WORDS.findall(text) if _SEPARATOR.search(text) else text.split()))


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process for ``path``, with the words it has met."""
    if path not in _OPEN:
        _OPEN[path] = WordTokenizer(path)
    return _OPEN[path]
