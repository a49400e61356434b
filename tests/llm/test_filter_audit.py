"""Filter audits against running every order of the filters over every text."""

import os
import re
from collections import defaultdict
from itertools import permutations

from stationkit.llm import filter_audit as fa

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(docs, labels):
    """(part, order, step, ...) rows by applying the filters one after the other."""
    docs = [(i, t or "", p or "") for i, t, p in docs]
    smallest = defaultdict(lambda: None)
    for i, t, _ in docs:
        if i is not None and (smallest[t] is None or i < smallest[t]):
            smallest[t] = i
    fails = []
    for i, t, _ in docs:
        words = WORD.findall(t)
        fails.append({
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)),
            "E": smallest[t] is not None and i != smallest[t],
        })
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, x in labels if x == 1 and i is not None}
    out = []
    for part in sorted({p for _, _, p in docs}):
        mine = [n for n, d in enumerate(docs) if d[2] == part]
        rows, shares = [], defaultdict(int)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [n for n in left if fails[n][f]]
                earlier = sum(fails[n][f] for n in mine) - len(gone)
                left = [n for n in left if not fails[n][f]]
                only = sum(fails[n][f] and sum(fails[n].values()) == 1 for n in mine)
                lost = [sum(docs[n][0] in marked for n in gone) for marked in (good, toxic)]
                rows.append((part, "".join(order), step, len(left), len(gone), earlier, only, *lost, f))
                shares[f] += len(gone)
        out += [(*r[:-1], shares[r[-1]]) for r in rows]
    return sorted(out)


def check(spark, docs, labels):
    want = brute([(r.doc_id, r.text, r.source) for r in docs.collect()], [(r.doc_id, r.quality, r.toxic) for r in labels.collect()])
    got = sorted(map(tuple, fa.audit(fa.failure_cells(spark, docs, labels)).collect()))
    assert got == want


def test_audit_of_odd_rows(spark):
    # Texts and labels are made up for the test.
    long = " ".join(f"w{i}" for i in range(250))
    texts = [long, long, long + " #", "A b", "a a a a a", None, "", "x\x1cy\x85z " * 120, "É" * 40 + "A", long.upper(), "a|b", long]
    rows = [(None if i == 3 else i // 2, t, [None, "", "s", "t"][i % 4], "x", 1) for i, t in enumerate(texts * 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, part string, n int")
    labels = spark.createDataFrame([(0, 1, 0), (0, 0, 1), (1, None, None), (5, 1, 1), (None, 1, 1), (99, 1, 1)], "doc_id bigint, quality int, toxic int")
    check(spark, docs, labels)
    assert fa.audit(fa.failure_cells(spark, docs.limit(0), labels)).count() == 0


def test_audit_of_stored_documents(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
    check(spark, read("documents"), read("labels"))
