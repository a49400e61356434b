"""Pack tokenised documents into sequences of fixed length by hierarchical best fit.

Every task packs its own share of the pieces best fit decreasing.  Sequences that are
full, or too full for the smallest piece left anywhere, are done.  The others go on as
items of their own to the next round, which has fewer tasks, so what one task could not
fill meets what another could not.  Only the underfull rest travels up this tree.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.session import written
from stationkit.sources.readings import read_table

#: Pieces that one task packs; more pieces take more tasks.
PIECES_PER_TASK = 200_000
#: How many tasks' rests meet in one task of the next round.
FAN_IN = 8

#: The split into words that byte-level BPE vocabularies of this family are made for.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same split for texts of these characters alone, for which the faster ``re`` agrees.
SIMPLE = re.compile(r"[\t-\r -~\u00c0-\u024f]*")
SIMPLE_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
WORD_END = regex.compile(r"(?<=\S)(?=\s)")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself where Latin-1 prints it,
    else the next free one from U+0100 on."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printed)
    return {b: chr(b) for b in printed} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordIds(dict):
    """Token ids of words as little-endian bytes, encoded once and remembered.

    Byte-level BPE never merges across words, so a text's ids are its words' ids in a row.
    When ``room`` words are held, they are set aside, and those that come again are taken back.
    """

    def __init__(self, path: str, room: int = 400_000) -> None:
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = byte_letters()
        self.room = room
        self.aside: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.room:
            self.aside = dict(self)
            self.clear()
        ids = self.aside.get(word)
        if ids is None:
            tokens = self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))
            ids = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        self[word] = ids
        return ids

    def text(self, text: str, step: int = 1 << 20) -> bytes:
        """Ids of a whole text; a long one goes in steps that end where a word ends.  The few
        texts that hold an added token, such as an end mark, are left to the tokenizer itself."""
        if any(t in text for t in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = SIMPLE_WORDS if SIMPLE.fullmatch(text) else WORDS
        out, a = [], 0
        while a < len(text):
            cut = WORD_END.search(text, a + step) if len(text) - a > step else None
            b = cut.start() if cut else len(text)
            out.append(b"".join(map(self.__getitem__, words.findall(text, a, b))))
            a = b
        return b"".join(out)


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and cut what is longer than a sequence.

    A document is its token ids and then ``end_id``; a NULL text is empty.  Longer ones
    are cut so that every piece but the first is full.  Returns one row per piece:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian
    32-bit numbers) and with ``keep_ids`` the ``ids`` themselves.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_ids(tokenizer).text
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = encode(text or "") + end
                total = len(ids) // 4
                starts = [0, *range(total % capacity or capacity, total, capacity)]
                for n, (a, b) in enumerate(zip(starts, [*starts[1:], total])):
                    part = ids[4 * a : 4 * b]
                    row = (doc_id, n, a, b - a, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<i4")) if keep_ids else row)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(cut, schema)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """(bin, offset) of every item and the fill of every bin, best fit in the given order."""
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    fills: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    has_room = 0  # bit r is set while a bin with room r exists
    for n, size in enumerate(sizes.tolist()):
        fitting = has_room >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                has_room ^= 1 << room
        else:
            room, b = capacity, len(fills)
            fills.append(0)
        bins[n], offsets[n] = b, fills[b]
        fills[b] += size
        by_room[room - size].append(b)
        has_room |= 1 << (room - size)
    return bins, offsets, fills


def _pack_share(capacity: int):
    """Best fit over the bins of one task; the members of a bin move together."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if not held:
            return
        rows = pd.concat(held, ignore_index=True)
        items = rows[["bin", "fill"]].drop_duplicates("bin").sort_values(["fill", "bin"], ascending=[False, True])
        bins, offsets, fills = best_fit(items["fill"].to_numpy(), capacity)
        first = np.unique(bins, return_index=True)[1]  # a new bin takes the name of its first item
        names = items["bin"].to_numpy()
        where = pd.Series(np.arange(len(items)), index=names).loc[rows["bin"]].to_numpy()
        rows["at"] += offsets[where]
        rows["fill"] = np.array(fills)[bins[where]]
        rows["bin"] = names[first[bins[where]]]
        yield rows

    return run


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every row of ``pieces`` (with its ``length``) a place: adds ``sequence_id`` and
    ``offset``.  Sequences are gapless from 0 and hold at most ``capacity`` tokens.

    The rounds end when all that is left has met in one task or when a round could join
    next to nothing.  A task never holds more than about ``PIECES_PER_TASK`` pieces.
    """
    columns = pieces.columns
    numbered = written(spark, pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    left = numbered.select("item", F.col("item").alias("bin"), F.lit(0).cast("bigint").alias("at"), F.col("length").alias("fill"))
    done = [left.filter(F.col("fill") >= capacity)]
    left = left.filter(F.col("fill") < capacity)
    tasks, bins = None, None
    while True:
        stats = left.agg(F.count(F.lit(1)), F.count_distinct("bin"), F.min("fill")).first()
        count, before, smallest = stats
        if not count:
            break
        full = F.col("fill") + smallest > capacity
        if bins is not None:
            done.append(left.filter(full))
            left = left.filter(~full)
            if tasks == 1 or before > 0.999 * bins:
                done.append(left)
                break
        bins = before
        tasks = max(1, -(-count // PIECES_PER_TASK), -(-(tasks or 0) // FAN_IN))
        left = written(spark, left.repartition(tasks, "bin").mapInPandas(_pack_share(capacity), left.schema), "packed")
    placed = done[0]
    for part in done[1:]:
        placed = placed.unionByName(part)
    placed = placed.select("item", F.col("bin").alias("sequence_id"), F.col("at").alias("offset"))
    return numbered.join(placed, "item").select(*columns, "sequence_id", "offset")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack ``docs``: one row per piece with its sequence and place.

    Every row of ``docs`` is packed, repeated rows and rows without an id included.
    ``tokenizer`` is the path of a byte-level BPE vocabulary in JSON.
    """
    return pack_pieces(spark, document_pieces(docs, tokenizer, capacity, keep_ids=keep_ids), capacity)


def token_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from pieces packed with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with the 50k byte-level BPE
    vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark, read_table(spark, data_dir, "documents"), tokenizer)
