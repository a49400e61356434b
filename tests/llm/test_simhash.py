"""Fingerprints against a plain definition, links and groups against brute force."""

import random
import re

import pytest
import xxhash

from stationkit.llm import simhash


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


TEXTS = [None, "", " \n\t ", "One", "ÄRGER Ärger x y", "a b c d", "a b c d e", "A B\x0bC  D\x1ce F " * 9, "word " * 70000]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_follows_its_definition(text):
    assert simhash.text_fingerprint(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("k", [2, 4, 7])
def test_links_are_all_pairs_within_the_distance(spark, k):
    rng = random.Random(k)
    values = {0, 2**64 - 1, 1}
    for _ in range(60):
        base = rng.getrandbits(64)
        values.add(base)
        for _ in range(6):
            near = base
            for bit in rng.sample(range(64), rng.randint(1, k + 2)):
                near ^= 1 << bit
            values.add(near)
    prints = sorted(values)
    want = {(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= k}
    signed = [(i, v - 2**64 if v >= 2**63 else v) for i, v in enumerate(prints)]
    links = simhash.linked_fingerprints(spark.createDataFrame(signed, "id bigint, fp bigint"), k).collect()
    assert {(max(r), min(r)) for r in links} == want


def test_groups_of_odd_documents(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [
        (5, long, 1),
        (3, long + " tail", 1),
        (9, long, 1),
        (9, long, 1),
        (None, long, 1),
        (7, None, 1),
        (4, "", 1),
        (2, "something else entirely here now", 1),
        (None, "nobody names this text at all", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fp int")
    got = simhash.near_duplicate_groups(spark, docs)
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got.collect()) == [
        (-1, -1), (-1, 3), (2, 2), (3, 3), (4, 4), (5, 3), (7, 4), (9, 3), (9, 3)
    ]
    kept = simhash.one_per_group(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, -1, 2, 3, 4]
    assert simhash.one_per_group(spark, docs.limit(0)).count() == 0


def test_repeated_rows_of_a_head_are_kept_once(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "x y z")], "doc_id bigint, text string")
    assert sorted(r.doc_id for r in simhash.one_per_group(spark, docs).collect()) == [1, 2]


def test_rows_that_share_an_id_but_no_text_both_stay(spark):
    texts = ["one two three four five six", "a wholly different text with other words in it"]
    docs = spark.createDataFrame([(1, texts[0], 5), (1, texts[1], 5), (1, texts[0], 5), (2, texts[0], 5)], "doc_id bigint, text string, fp int")
    assert sorted(r.text for r in simhash.one_per_group(spark, docs).collect()) == sorted(texts)
