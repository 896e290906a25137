"""Tokenizer files in Spark tasks: the library runs once for each different word, not for each occurrence.

The driver reads the file and broadcasts its bytes, so executors need no copy of it. Each Python
worker keeps the results of words it has met, up to ``CACHE_WORDS`` words of ``CACHE_LETTERS`` characters at most,
so its memory is bounded for texts without spaces, too.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_WORDS = 1_000_000
CACHE_LETTERS = 64
_PUNCTUATION = ".,;:!?"
_loaded: dict = {}


def read_model(path: str) -> bytes:
    """The bytes of a tokenizer file; a plain name is looked up in the folder ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), path), "rb") as file:
        return file.read()


def once(kind: type, model: bytes):
    """The worker's ``kind`` made from ``model``, kept between tasks."""
    key = (kind, hash(model))
    if key not in _loaded:
        _loaded[key] = kind(model)
    return _loaded[key]


class _Known(dict):
    """Results by word; a word not met before is worked out by ``find``."""

    def __init__(self, find, start=()):
        super().__init__(start)
        self.find = find

    def __missing__(self, word):
        found = self.find(word)
        if len(word) <= CACHE_LETTERS:
            self[word] = found
        return found


class WordEncoder:
    """Ids of whole texts for ``tokenizers`` files that ignore letter case and drop white space.

    Such a text's ids are those of its words in a row, so each different word is encoded once.
    """

    def __init__(self, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_buffer(model)
        self.library.no_truncation()
        self.library.no_padding()
        self.merge = self.library.model
        text, words = "Ab.\t b?!\n\x0b\x0c\ra", ["ab", ".", "b", "?!", "a"]
        parts = [[t.id for t in self.merge.tokenize(w)] for w in words]
        if self.library.encode(text, add_special_tokens=False).ids != sum(parts, []):
            raise ValueError("this tokenizer keeps letter case or white space; its texts can't be cut into words")
        self.known = _Known(self._ids)

    def _ids(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():  # letters alone are one piece, which only has to be merged
            return np.array([t.id for t in self.merge.tokenize(word.lower())], "<u4").tobytes()
        core = word.rstrip(_PUNCTUATION)
        if core != word and core[-1:].lower().isalpha():  # a letter and the punctuation after it never merge
            return self.known[core] + self.known[word[len(core):]]
        return np.array(self.library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids end. NULL has none."""
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        texts = pc.fill_null(texts, "")
        # Special strings are matched in their own case only.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        found = list(map(self.known.__getitem__, coded.dictionary.to_pylist()))
        ids = np.frombuffer(b"".join(found), "<u4")
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        word = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(size[word])])
        shift = (np.cumsum(size) - size)[word] - ends[:-1]
        first = words.offsets.to_numpy() - words.offsets[0].as_py()
        return ids[np.repeat(shift, size[word]) + np.arange(ends[-1])], ends[first[1:]]


class PieceCounter:
    """Token counts for ``sentencepiece`` files whose pieces have spaces only in front.

    No merge then crosses from a word to the space after it, so a text's count is the sum over its
    words, each with the spaces before it. ``whole`` holds the vocabulary strings proven to encode
    as one token: words among them count 1 without any merging. Only the other words are merged.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces) or len(self.library.encode(" a  b ")) != 5:
            raise ValueError("pieces span words, or spaces are dropped; texts can't be counted by word")
        words = [p[1:] for p in pieces if p[0] == "▁" and len(p) > 1 and p[1] != "▁"]
        ids = self.library.encode(words, num_threads=1)
        self.whole = {" " + w: 1 for w, found in zip(words, ids, strict=True) if len(found) == 1}
        self.whole[" "] = 1  # one space at the end of a text is a token of its own
        # The library puts the first space in front by itself.
        self.known = _Known(lambda word: len(self.library.encode(word[1:])), self.whole)
        self.words = re.compile(" +[^ ]*").findall

    def count(self, text: str | None) -> int:
        """Tokens of a text; 0 for NULL and empty texts."""
        if not text:
            return 0
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
            self.known.update(self.whole)
        # The library's sign for a space counts as one in a text, too.
        return sum(map(self.known.__getitem__, self.words(" " + text.replace("▁", " "))))
