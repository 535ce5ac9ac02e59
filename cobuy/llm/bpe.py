"""Byte-pair encoding and decoding with the merge rules of a public tokenizer file.

The symbols of a word are the leaves of a segment tree.  A leaf holds the rank
of the merge that joins its symbol with the next one, and an inner node the
lowest rank below it, leftmost first.  The root therefore names the next merge.  A merge
changes three leaves, and each costs a walk up the tree, so a word of n symbols takes
O(n log n) steps however long it is.

Splitting texts into words is left to the tokenizer library.  Words recur, so
each Python worker merges a word once and keeps its ids.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.corpus import read_table
from cobuy.llm.tokens import share_tokenizer, tokenizer_file
from cobuy.llm.words import chunks

#: Words a worker remembers; the memo starts anew beyond them.  Longer words than LONGEST are not remembered.
MEMO_WORDS = 500_000
LONGEST = 100
#: Parts of texts that the library splits into words at once.
LINE_PARTS = 256


def merge_all(symbols: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """The symbols of a word after all merges, lowest rank first and leftmost among equals.

    ``ranks`` gives the rank of the merge of two neighbours, and ``merged`` the symbol that a rank makes.
    """
    count = len(symbols)
    leaves = 1 << (count - 1).bit_length()
    never = len(merged) * leaves
    # A leaf holds rank * leaves + place, so the lowest value is the leftmost of the lowest rank.
    tree = [never] * (2 * leaves)
    for place, pair in enumerate(zip(symbols, symbols[1:])):
        if pair in ranks:
            tree[leaves + place] = ranks[pair] * leaves + place
    for node in range(leaves - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b
    after, before = list(range(1, count + 1)), list(range(-1, count))
    while tree[1] < never:
        rank, left = divmod(tree[1], leaves)
        gone = after[left]
        following, previous = after[gone], before[left]
        symbols[left], symbols[gone] = merged[rank], -1
        after[left], before[following] = following, left
        changed = [(gone, never), (left, never)]
        if following < count and (pair := (symbols[left], symbols[following])) in ranks:
            changed[1] = left, ranks[pair] * leaves + left
        if previous >= 0:
            pair = symbols[previous], symbols[left]
            changed.append((previous, ranks[pair] * leaves + previous if pair in ranks else never))
        for place, value in changed:
            node = leaves + place
            while tree[node] != value:
                tree[node] = value
                if node == 1:
                    break
                other = tree[node ^ 1]
                value = value if value < other else other
                node >>= 1
    return [s for s in symbols if s >= 0]


@lru_cache(maxsize=1)
def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes texts to token ids and decodes ids to text, as the tokenizer's definition says.

    Special tokens inside a text get their own ids, as the library does by default.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        data = json.loads(definition)
        model, special = data["model"], {t["content"]: t["id"] for t in data["added_tokens"]}
        unsupported = [k for k in ("unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges") if model.get(k)]
        if model["type"] != "BPE" or unsupported or any(t["normalized"] for t in data["added_tokens"]):
            raise ValueError("only byte-pair encodings without unknown or normalised special tokens are supported")
        self._vocab: dict[str, int] = model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self._ranks = {(self._vocab[left], self._vocab[right]): rank for rank, (left, right) in enumerate(pairs)}
        self._merged = [self._vocab[left + right] for left, right in pairs]
        self._end = model.get("end_of_word_suffix") or ""
        self._library = Tokenizer.from_str(definition)
        self._special = special
        self._special_text = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        self._tokens = [""] * (1 + max([*self._vocab.values(), *special.values()]))
        for token, number in [*self._vocab.items(), *special.items()]:
            self._tokens[number] = token
        self._byte_level = (data.get("decoder") or {}).get("type") == "ByteLevel"
        if data.get("decoder") and not self._byte_level:
            raise ValueError("only byte-level decoders, or none, are supported")
        # Where spaces leave no token, the parts of a text between them can be encoded apart.
        self._drops_spaces = "".join(piece for piece, _ in self._split(self._normal("a b\nc"))) == "abc"
        self._memo = {"": b""}
        self._pieces: dict[str, bytes] = {}

    def _split(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        """The words of a text without special tokens, each in the letters of the vocabulary, with their places."""
        return self._library.pre_tokenizer.pre_tokenize_str(text)

    def _normal(self, text: str) -> str:
        normalizer = self._library.normalizer
        return normalizer.normalize_str(text) if normalizer else text

    def _merge(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            symbols = [self._vocab[c] for c in [*piece[:-1], piece[-1] + self._end] if c in self._vocab]
            symbols = merge_all(symbols, self._ranks, self._merged) if len(symbols) > 1 else symbols
            ids = struct.pack(f"<{len(symbols)}I", *symbols)
            if len(piece) <= LONGEST:
                self._pieces[piece] = ids
        return ids

    def _encode_one(self, text: str) -> bytes:
        """The ids of a text, or of a part between spaces, that may hold special tokens."""
        ids = []
        for part in self._special_text.split(text) if self._special else [text]:
            if part in self._special:
                ids.append(struct.pack("<I", self._special[part]))
            elif part:
                ids += [self._merge(piece) for piece, _ in self._split(self._normal(part))]
        return b"".join(ids)

    def _learn(self, parts: list[str]) -> dict[str, bytes]:
        """The ids of parts of texts that hold no spaces.  The library splits them together, in one text."""
        line = " ".join(parts)
        if line.split() != parts or self._special and self._special_text.search(line):  # other white space, for one
            return {part: self._encode_one(part) for part in parts}
        normal = self._normal(line)
        ends = np.cumsum([len(part) + 1 for part in normal.split(" ")])
        pieces = self._split(normal)
        owner = np.searchsorted(ends, [start for _, (start, _) in pieces], side="right").tolist()
        found = dict.fromkeys(parts, b"")
        for number, (piece, _) in zip(owner, pieces):
            found[parts[number]] += self._merge(piece)
        return found

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers, little-endian."""
        if len(self._pieces) > MEMO_WORDS:
            self._pieces.clear()
        if not self._drops_spaces:
            return [self._encode_one(text) for text in texts]
        if len(self._memo) > MEMO_WORDS:
            self._memo = {"": b""}
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*parts).difference(self._memo))
        for i in range(0, len(new), LINE_PARTS):
            self._memo.update(self._learn(new[i:i + LINE_PARTS]))
        ids = [b"".join(map(self._memo.__getitem__, p)) for p in parts]
        for part in new:
            if len(part) > LONGEST:
                del self._memo[part]
        return ids

    def decode(self, ids: bytes) -> str:
        """The text of token ids.  Without a decoder in the definition, it is the tokens with spaces between them."""
        tokens = map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())
        if not self._byte_level:
            return " ".join(tokens)
        letters = _byte_letters()
        return b"".join(bytes(map(letters.__getitem__, t)) if letters.keys() >= set(t) else t.encode()
                        for t in tokens).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> BytePairCodec:
    """This worker's codec for a tokenizer definition."""
    return BytePairCodec(definition)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ids and decoded of each text.

    ``ids`` holds the token ids as unsigned 32-bit integers, little-endian, and
    ``decoded`` the text that they decode to, special tokens included.  No tokens are
    added around a text.  A null text counts as empty and has no ids.  Texts are encoded whole, repeated
    rows are all returned, and other columns of ``docs`` are not used.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tool, at = codec(definition.value), 0
            for texts in chunks(batch["_text"]):
                ids = tool.encode(texts)
                yield pd.DataFrame({"_id": batch["_id"].iloc[at:at + len(ids)], "ids": ids,
                                    "decoded": [tool.decode(i) for i in ids]})
                at += len(ids)

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .mapInPandas(encode, f"_id {kind}, ids binary, decoded string").withColumnRenamed("_id", id_col))


def document_token_digests(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token count of every document, with SHA-256 digests of its ids and of the text that they decode to."""
    encoded = encode_texts(read_table(spark, source_dir, "documents"), tokenizer_path or tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
