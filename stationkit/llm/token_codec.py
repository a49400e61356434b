"""Encode texts with a byte-level BPE vocabulary in linear time, and decode them again.

BPE is usually run by merging pairs of symbols until none is left.  Here an Aho-Corasick
automaton finds the longest token that starts at each byte, and the encoder walks from token
to token.  Two tokens may stand side by side only if the merges would never have joined
across the border between them, which a table of pairs remembers.  If no token can follow,
the encoder steps back and tries the next shorter one, and never comes to the same dead
end twice.  The result is the one that the merges give.

Token ids are kept as binary columns of little-endian unsigned 32-bit numbers.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.llm.packing import SIMPLE, SIMPLE_WORDS, WORD_END, WORDS, byte_letters
from stationkit.sources.readings import read_table

#: Entries that the tables of known words and known pairs hold before they start anew.
ROOM = 400_000


class TokenCodec:
    """Encoder and decoder of the byte-level BPE vocabulary in the JSON file at ``path``.

    Bytes are handled as text of the characters U+0000 to U+00FF, one per byte, because the
    automaton takes text.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            doc = json.load(file)
        byte_of = {ord(letter): chr(b) for b, letter in byte_letters().items()}
        vocab = doc["model"]["vocab"]
        ids = {token.translate(byte_of): i for token, i in vocab.items()}
        names = [""] * (max([*vocab.values(), *(t["id"] for t in doc["added_tokens"])]) + 1)
        for name, i in ids.items():
            names[i] = name
        self.size = [len(name) for name in names]
        #: The longest token that a token begins with, other than itself.
        self.shorter = [next((ids[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in ids), None) for t in names]
        #: The merge that makes each token: its rank (-1 for single bytes) and its two parts.
        self.made = [(-1, i, i) for i in range(len(names))]
        self.rank: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(doc["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[vocab[left], vocab[right]] = rank
            self.made[vocab[left + right]] = (rank, vocab[left], vocab[right])
        # Read backwards, the longest match that ends at a byte is the longest token that starts there.
        self.backwards = ahocorasick.Automaton()
        for name, i in ids.items():
            self.backwards.add_word(name[::-1], i)
        self.backwards.make_automaton()
        self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in doc["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        # Decoding: the bytes of all tokens in a row, and where each begins.
        for t in doc["added_tokens"]:
            names[t["id"]] = t["content"].encode().decode("latin-1")
        self.bytes = np.frombuffer("".join(names).encode("latin-1"), np.uint8)
        self.offsets = np.cumsum([0, *map(len, names)])

    def may_meet(self, left: int, right: int) -> bool:
        """Whether the merges leave ``left`` and ``right`` as neighbours.

        Merges are undone from the last one on.  Each state shows the pair that stood at the
        border until then; had its own merge come first, it would have joined them.  Of equal
        merges, the one further left comes first.
        """
        a, b, until = left, right, len(self.rank)
        while True:
            if self.rank.get((a, b), until) < until:
                return False
            (made_a, _, end_a), (made_b, start_b, _) = self.made[a], self.made[b]
            if made_a < 0 and made_b < 0:
                return True
            if made_a > made_b:
                a, until = end_a, made_a
            else:
                b, until = start_b, made_b + 1

    def word_ids(self, word: str) -> list[int]:
        """Token ids of one word, given as a character per byte."""
        end_at = len(word)
        longest: list[int | None] = [None] * end_at
        for last, token in self.backwards.iter(word[::-1]):
            start = end_at - 1 - last
            if longest[start] is None:  # matches that end at one place come longest first
                longest[start] = token
        size, shorter, pairs = self.size, self.shorter, self.pairs
        dead = bytearray(end_at + 1)
        ids: list[int] = []
        at, token = 0, longest[0] if word else None
        while at < end_at:
            while token is not None:
                if not dead[at + size[token]]:
                    if not ids:
                        break
                    pair = (ids[-1], token)
                    fits = pairs.get(pair)
                    if fits is None:
                        if len(pairs) >= ROOM:
                            pairs.clear()
                        fits = pairs[pair] = self.may_meet(*pair)
                    if fits:
                        break
                token = shorter[token]
            if token is None:
                if not ids:
                    raise ValueError("the vocabulary lacks a byte of the text")
                dead[at] = 1
                token = ids.pop()
                at -= size[token]
            else:
                ids.append(token)
                at += size[token]
                token = longest[at] if at < end_at else None
        return ids

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            if len(self.words) >= ROOM:
                self.words.clear()
            ids = self.words[word] = np.array(self.word_ids(word.encode().decode("latin-1")), "<u4").tobytes()
        return ids

    def encode(self, text: str, step: int = 1 << 20) -> bytes:
        """Ids of a text.  Merges never cross a word's border, so words are encoded one by one;
        a long text goes in steps that end with a word."""
        out = []
        for part in self.added_pattern.split(text) if self.added else [text]:
            if part in self.added:
                out.append(self.added[part])
                continue
            words = SIMPLE_WORDS if SIMPLE.fullmatch(part) else WORDS
            a = 0
            while a < len(part):
                cut = WORD_END.search(part, a + step) if len(part) - a > step else None
                b = cut.start() if cut else len(part)
                out.append(b"".join(map(self._word, words.findall(part, a, b))))
                a = b
        return b"".join(out)

    def decode(self, ids: bytes, step: int = 1 << 16) -> str:
        """The text of ids; bytes that aren't UTF-8 become replacement characters."""
        numbers = np.frombuffer(ids, "<u4").astype(np.int64)
        out = []
        for a in range(0, len(numbers), step):
            part = numbers[a : a + step]
            starts = self.offsets[part]
            sizes = self.offsets[part + 1] - starts
            ends = np.cumsum(sizes)
            out.append(self.bytes[np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)].tobytes())
        return b"".join(out).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> TokenCodec:
    return TokenCodec(path)


def encoded(text: Column, tokenizer: str) -> Column:
    """Token ids of a text column as binary; a NULL text is empty.  ``tokenizer`` is the path of
    a byte-level BPE vocabulary that every executor can open."""

    @F.pandas_udf("binary")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: codec(tokenizer).encode(t or ""))

    return run(text)


def decoded(ids: Column, tokenizer: str) -> Column:
    """The text of a column of token ids as :func:`encoded` writes them; NULL is empty."""

    @F.pandas_udf("string")
    def run(values: pd.Series) -> pd.Series:
        return values.map(lambda v: codec(tokenizer).decode(v or b""))

    return run(ids)


def token_round_trips(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text and decode its ids: ``doc_id``, ``n_tokens`` and the SHA-256 of the ids
    and of the decoded text.

    Every row of ``docs`` gives one row, repeated rows and rows without an id included.  NULL
    and empty texts have no tokens and the digests of nothing.
    """
    coded = docs.select("doc_id", encoded(F.col("text"), tokenizer).alias("ids"))
    return coded.select(
        "doc_id",
        F.floor(F.length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), tokenizer).cast("binary"), 256).alias("decoded_sha256"),
    )


def coded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded and decoded with the 50k byte-level BPE vocabulary in the folder
    that the environment variable TOKENIZER_DIR names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_round_trips(read_table(spark, data_dir, "documents"), tokenizer)
