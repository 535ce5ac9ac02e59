"""Encoding texts with a public tokenizer file, with a memo of words per Python worker.

Most words of a corpus recur, so each worker keeps the ids of the words it has
seen and asks the tokenizer library only for new ones.  This gives the ids of
the whole text as long as no token spans a single space between two other
characters, which holds for tokenizers that split texts into words first.
Texts with other white space beside a space go to the library whole.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Words a worker learns before it lets go of those it has not met since it last did; up to some 50 MB in each half.
MEMO_WORDS = 250_000
#: New words that are encoded as one text.
LINE_WORDS = 64
#: Tokenizers that split texts into words keep these apart from letters.
PUNCTUATION = "!#$%&*,.:;?|"
_SPACE_RUN = re.compile(r"\s\s")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer's definition, read on the driver (a few MB at most) and sent to all executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class Encoder:
    """Token ids as bytes: unsigned 32-bit integers, little-endian."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._memo: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._tails: dict[str, bytes] = {}
        self._letters: set[str] = set()  # all letters met so far
        self._splitting: set[str] = set()  # those that split a word

    def _library(self, texts: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(ids)}I", *ids) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
                for ids in [e.ids]]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words that have letters only, each with a space before it; many are encoded in one text."""
        parts = [[" " + w for w in words[i:i + LINE_WORDS]] for i in range(0, len(words), LINE_WORDS)]
        for part, line in zip(parts, self._tokenizer.encode_batch(["".join(p) for p in parts], add_special_tokens=False)):
            ids = np.array(line.ids, "<u4").tobytes()
            ends = (4 * np.flatnonzero(np.diff(line.word_ids, append=-1)) + 4).tolist()
            if len(ends) == len(part):
                yield from (ids[a:b] for a, b in zip([0, *ends], ends))
            else:  # the tokenizer split a word, so places in the line do not tell whose ids these are
                yield from self._library(part)

    def _meet_letters(self, words: set[str]) -> None:
        """Find new letters that split a word, as those do that become a letter and a mark when text is normalised."""
        new = [c for c in set().union(*words) - self._letters if c.isalpha()]
        found = self._tokenizer.encode_batch([f" a{c}a" for c in new], add_special_tokens=False)
        self._splitting.update(c for c, e in zip(new, found) if len(set(e.word_ids)) > 1)
        self._letters.update(new)

    def _learn(self, words: set[str]) -> None:
        """Remember new words.  Punctuation or a line break after a word starts a new token, so it is looked up apart.

        That does not hold after a mark, so words with letters that split them are encoded whole.
        """
        self._meet_letters(words)
        memo, known, tails = self._memo, self._older.get, self._tails
        ends, plain, other, lines = [], set(), [], set()
        for word in words:
            ids = known(word)
            if ids is not None:
                memo[word] = ids
            elif self._splitting and not self._splitting.isdisjoint(word):
                other.append(word)
            elif word.isalpha():
                plain.add(word)
            elif (base := word.rstrip(PUNCTUATION)).isalpha():
                ends.append((word, base))
                if base not in memo:
                    plain.add(base)
            elif "\n" in word and (base := word[:word.index("\n")]) in memo:
                ends.append((word, base))
                if word[len(base):] not in tails:
                    lines.add(word[len(base):])
            else:
                other.append(word)
        plain, lines = list(plain), list(lines)
        tails.update(zip(lines, self._library(lines)))
        memo.update(zip(plain, self._encode_words(plain)))
        memo.update(zip(other, self._library([" " + word for word in other])))
        for word, base in ends:
            tail = word[len(base):]
            if tail not in tails:
                tails[tail] = self._library([tail])[0]
            memo[word] = memo[base] + tails[tail]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text; a megabyte of text at a time keeps the lists of words short."""
        if len(self._memo) > MEMO_WORDS:
            self._older, self._memo, self._tails = self._memo, {}, {}
        words = [[t] if _SPACE_RUN.search(t) else t.split(" ") for t in texts]
        rest = [w[1:] for w in words]
        self._learn(set().union(*rest).difference(self._memo))
        found = self._memo.__getitem__
        return [first + b"".join(map(found, r)) for first, r in zip(self._library([w[0] for w in words]), rest)]


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """This worker's encoder for a tokenizer definition."""
    return Encoder(definition)
