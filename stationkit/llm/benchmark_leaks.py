"""Find benchmark items that leaked into documents, allowing for edits.

Texts are read as words.  From a word in a document, a random walk copies the current word
at each step and moves on or stays as a coin that depends on step and word decides.  Two
texts at a small edit distance fall into step again after an edit, so their walks differ in
few places: edit distance has become Hamming distance.  Words at a few sampled steps make a
hash key, and walks are repeated until edited copies of the items themselves are found with
the wanted recall.  What shares a key is checked with the exact edit distance.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.sources.readings import read_table

WORD = re.compile(r"\w+")
#: Items that are searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000
#: Sampled steps per key, keys per walk, and words of documents that are searched at a time.
SAMPLES, KEYS_PER_WALK, WORDS_AT_ONCE = 4, 4, 1 << 20


def words_of(text: str | None) -> list[str]:
    """Words in lower case, one for each match of ``WORD`` in the text itself."""
    text = text or ""
    low = text.lower()
    # A few letters become two in lower case, which would split words.
    return WORD.findall(low) if len(low) == len(text) else [w.lower() for w in WORD.findall(text)]


def closest_end(pattern: dict[int, int], size: int, text: list[int]) -> tuple[int, int]:
    """(edits, end) of the part of ``text`` that is closest to a pattern of ``size`` words.

    ``pattern`` has a bit for each place of a word.  One step per word of the text updates a
    whole column of the edit distance table, held in the bits of two integers.
    """
    top, full = 1 << (size - 1), (1 << size) - 1
    up, down, edits, best = full, 0, size, (size, 0)
    for n, word in enumerate(text, 1):
        same = pattern.get(word, 0)
        keep = same | down
        cross = (((same & up) + up) ^ up) | same
        right_up = down | (full & ~(cross | up))
        right_down = up & cross
        edits += bool(right_up & top) - bool(right_down & top)
        right_up = (right_up << 1) & full
        right_down = (right_down << 1) & full
        up = right_down | (full & ~(keep | right_up))
        down = right_up & keep
        if edits < best[0]:
            best = (edits, n)
    return best


def _bits(words: list[int]) -> dict[int, int]:
    out: dict[int, int] = {}
    for n, w in enumerate(words):
        out[w] = out.get(w, 0) | 1 << n
    return out


class LeakFinder:
    """Search index over a bounded set of items; see the module's description.

    ``max_edits`` is the share of an item's words that may be inserted, deleted or replaced.
    """

    def __init__(self, items: list[tuple[int, str]], max_edits: float = 0.2, recall: float = 0.99, min_words: int = 5, seed: int = 11) -> None:
        known = sorted({(i, tuple(words_of(t))) for i, t in items if i is not None})
        known = [(i, w) for i, w in known if len(w) >= min_words]
        self.vocabulary = {w: n for n, w in enumerate(sorted({w for _, ws in known for w in ws}), 1)}
        self.ids = [i for i, _ in known]
        self.items = [[self.vocabulary[w] for w in ws] for _, ws in known]
        self.allowed = [int(max_edits * len(ws)) for ws in self.items]
        self.forward = [_bits(ws) for ws in self.items]
        self.backward = [_bits(ws[::-1]) for ws in self.items]
        self.max_edits = max_edits
        # Neighbouring words of the items, as a table of hashes with room to spare.
        pairs = np.array([p for ws in self.items for p in zip(ws, ws[1:])], np.int64).reshape(-1, 2)
        self.pairs = np.zeros(1 << max(10, (32 * len(pairs)).bit_length()), bool)
        self.pairs[self._pair(pairs[:, 0], pairs[:, 1])] = True
        rng = np.random.default_rng(seed)
        # Items of similar length share the steps that are sampled and the window that is looked at.
        classes: dict[int, list[int]] = {}
        for n, ws in enumerate(self.items):
            classes.setdefault(int(math.log(len(ws), 1.25)), []).append(n)
        self.classes = [(min(len(self.items[n]) for n in own), max(self.allowed[n] for n in own), own) for own in classes.values()]
        self.longest = max(map(len, self.items), default=0)
        self.walks: list[np.ndarray] = []
        self.tables: list[list[tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]] = [[] for _ in self.classes]
        self._add_walks(rng, recall)

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (first * 1_000_003 + second) & (len(self.pairs) - 1)

    def _steps(self, shortest: int) -> int:
        return max(SAMPLES, int(1.6 * shortest))

    def _keys(self, words: np.ndarray, starts: np.ndarray, coins: np.ndarray, samples: np.ndarray) -> np.ndarray:
        """Keys (one column per row of ``samples``) of the walks that begin at ``starts``."""
        at = starts.copy()
        keys = np.zeros((len(samples), len(starts)), np.uint64)
        for step in range(int(samples.max()) + 1):
            here = words[at]
            for k in np.nonzero((samples == step).any(axis=1))[0]:
                keys[k] = (keys[k] + here.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
                keys[k] ^= keys[k] >> np.uint64(29)
            at += coins[step, here]
        return keys

    def _edited(self, rng: np.random.Generator, item: int) -> list[int]:
        """A copy of an item with as many random edits as are allowed."""
        ws = list(self.items[item])
        for _ in range(self.allowed[item]):
            kind, at = rng.integers(3), int(rng.integers(len(ws)))
            ws[at : at + (kind != 0)] = [] if kind == 2 and len(ws) > 1 else [int(rng.integers(len(self.vocabulary) + 1))]
        return ws

    def _add_walks(self, rng: np.random.Generator, recall: float) -> None:
        """Add walks until edited copies of the items are found with the wanted recall, whatever
        their length.  Lengths that have reached it take no more walks."""
        pad = [0] * (2 * self.longest + SAMPLES)
        trials = []
        for _, _, own in self.classes:
            picks = [own[int(i)] for i in rng.integers(len(own), size=200)]
            tails = rng.integers(len(self.vocabulary) + 1, size=(len(picks), len(pad)))
            edited = [self._edited(rng, n) + tail.tolist() for n, tail in zip(picks, tails)]
            trials.append([picks, edited, np.zeros(len(picks), bool)])
        while any(found.mean() < recall for *_, found in trials):
            coins = rng.integers(0, 2, (self._steps(self.longest) + 1, len(self.vocabulary) + 1)).astype(np.int8)
            self.walks.append(coins)
            for (shortest, _, own), tables, (picks, edited, found) in zip(self.classes, self.tables, trials):
                if found.mean() >= recall:
                    continue
                samples = np.array([np.sort(rng.choice(self._steps(shortest), SAMPLES, replace=False)) for _ in range(KEYS_PER_WALK)])

                def keys_of(lists: list[list[int]]) -> np.ndarray:
                    starts = np.cumsum([0, *(len(ws) + len(pad) for ws in lists[:-1])])
                    return self._keys(np.array([w for ws in lists for w in [*ws, *pad]]), starts, coins, samples)

                own_keys = keys_of([self.items[n] for n in own])
                order = np.argsort(own_keys, axis=1)
                tables.append((samples, [(own_keys[k][o], np.array(own)[o]) for k, o in enumerate(order)]))
                found |= (keys_of([self.items[n] for n in picks]) == keys_of(edited)).any(axis=0)

    def _candidates(self, words: np.ndarray) -> np.ndarray:
        """Distinct (start, item) that share a key.  ``words`` ends with room for a last walk."""
        shared = self.pairs[self._pair(words[:-1], words[1:])] & (words[:-1] > 0)
        inside = np.concatenate(([0], np.cumsum(shared)))
        places = np.arange(len(words) - 2 * self.longest - SAMPLES)
        out = []
        for (shortest, allowed, _), tables in zip(self.classes, self.tables):
            # An edit breaks two pairs of neighbours at most, so a window with fewer pairs that
            # the items have is out of reach.
            starts = places[inside[places + shortest - 1] - inside[places] >= shortest - 1 - 2 * allowed]
            for coins, (samples, index) in zip(self.walks, tables):
                if not len(starts):
                    break
                for keys, (known, items) in zip(self._keys(words, starts, coins, samples), index):
                    a, b = np.searchsorted(known, keys, "left"), np.searchsorted(known, keys, "right")
                    hits = np.nonzero(b > a)[0]
                    n = (b - a)[hits]
                    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    out.append(np.column_stack([np.repeat(starts[hits], n), items[np.repeat(a[hits], n) + within]]))
        return np.unique(np.concatenate(out), axis=0) if out else np.empty((0, 2), np.int64)

    def find(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text number, item id, edits, first word, end word) of every leaked item."""
        group: list[tuple[int, np.ndarray]] = []
        held = 0
        for n, text in enumerate(texts):
            ws = words_of(text)
            group.append((n, np.fromiter(map(self.vocabulary.get, ws, repeat(0)), np.int64, len(ws))))
            held += len(ws)
            if held >= WORDS_AT_ONCE:
                yield from self._find(group)
                group, held = [], 0
        yield from self._find(group)

    def _find(self, group: list[tuple[int, np.ndarray]]) -> Iterator[tuple[int, int, int, int, int]]:
        if not self.items or not group:
            return
        begins = np.cumsum([0, *(len(w) + 1 for _, w in group)])
        words = np.zeros(begins[-1] + 2 * self.longest + SAMPLES, np.int64)
        for a, (_, w) in zip(begins, group):
            words[a : a + len(w)] = w
        seen, covered = set(), {}
        for start, item in self._candidates(words).tolist():
            doc = int(np.searchsorted(begins, start, "right")) - 1
            size, allowed = len(self.items[item]), self.allowed[item]
            if start < covered.get((doc, item), 0):
                continue  # within a place where the item has been found
            number, own = group[doc]
            first = max(0, start - int(begins[doc]) - allowed)
            part = own[first : start - int(begins[doc]) + size + 2 * allowed].tolist()
            edits, end = closest_end(self.forward[item], size, part)
            if edits > allowed:
                continue
            _, length = closest_end(self.backward[item], size, part[:end][::-1])
            span = (number, self.ids[item], edits, first + end - length, first + end)
            covered[doc, item] = int(begins[doc]) + first + end - allowed
            if span not in seen:
                seen.add(span)
                yield span


def _finders(items: DataFrame, **options) -> Iterator[LeakFinder]:
    """Finders for all ``items`` (``item_id``, ``text``), each for a bounded part of them."""
    named = items.filter("item_id is not null and text is not null").select("item_id", "text").distinct()
    passes = max(1, -(-named.count() // ITEMS_PER_PASS))
    for n in range(passes):
        part = named.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).collect()
        yield LeakFinder([(r.item_id, r.text) for r in part], **options)


def leaked_items(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Every place where a document holds a benchmark item: ``doc_id``, ``item_id``, ``edits``,
    ``start`` and ``end`` (characters of the text) and the ``passage``.

    Words are compared without case and punctuation.  Items under five words are left out:
    they occur in clean text by chance.  Empty or NULL texts and items match nothing, repeated
    rows are reported as often as they occur, repeated items once.
    """
    schema = "doc_id bigint, item_id bigint, edits int, start int, end int, passage string"

    def search(finder: LeakFinder):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids, texts = batch["doc_id"].astype("Int64").tolist(), batch["text"].tolist()
                rows = []
                for n, item, edits, a, b in finder.find(texts):
                    places = [m.span() for m in WORD.finditer(texts[n])]
                    start, end = places[a][0], places[b - 1][1]
                    rows.append((ids[n], item, edits, start, end, texts[n][start:end]))
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "start", "end", "passage"]).astype({"doc_id": "Int64"})

        return run

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return reduce(DataFrame.unionByName, (texts.mapInPandas(search(f), schema) for f in _finders(items, **options)))


def clean_documents(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item, columns as they are."""

    def leaks(finder: LeakFinder):
        @F.pandas_udf("boolean")
        def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                hit = np.zeros(len(texts), bool)
                hit[[n for n, *_ in finder.find(texts.tolist())]] = True
                yield pd.Series(hit)

        return found

    for finder in _finders(items, **options):
        docs = docs.filter(~leaks(finder)(F.col("text")))
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with their places and edits."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
