"""Leaked items against planted edits, and the edit distance against the plain table."""

import random

from stationkit.llm import benchmark_leaks as bl


def edit_distance_inside(pattern, text):
    """Fewest edits between the pattern and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_closest_end_is_the_edit_distance():
    rng = random.Random(5)
    for _ in range(400):
        pattern = [rng.randint(1, 6) for _ in range(rng.randint(1, 80))]
        text = [rng.randint(0, 6) for _ in range(rng.randint(0, 90))]
        edits, end = bl.closest_end(bl._bits(pattern), len(pattern), text)
        assert edits == edit_distance_inside(pattern, text)
        assert edits == edit_distance_inside(pattern, text[:end])


def made_up_corpus(seed=1):
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(3000)] + ["the", "of", "and"] * 500
    text = lambda n: rng.choices(words, k=n)
    items = [(i, text(rng.randint(12, 60))) for i in range(60)]
    docs, truth = [], {}
    for d in range(400):
        ws = text(rng.randint(0, 500))
        if d % 2:
            i, item = rng.choice(items)
            item = list(item)
            for _ in range(rng.randint(0, int(0.2 * len(item)))):
                at = rng.randrange(len(item))
                item[at : at + rng.randint(0, 1)] = rng.choice([[], text(1)])
            if edit_distance_inside(items[i][1], item) <= int(0.2 * len(items[i][1])):
                at = rng.choice([0, len(ws), rng.randint(0, len(ws))])
                ws[at:at] = item
                truth[d] = i
        docs.append((d, " ".join(w.upper() if rng.random() < 0.1 else w for w in ws) + ".", d))
    return docs, [(i, ", ".join(ws)) for i, ws in items], truth


def test_planted_items_are_found_and_clean_documents_are_kept(spark, monkeypatch):
    monkeypatch.setattr(bl, "ITEMS_PER_PASS", 40)
    docs, items, truth = made_up_corpus()
    df = spark.createDataFrame(docs, "doc_id bigint, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = bl.leaked_items(df, bench).collect()
    found = {(r.doc_id, r.item_id) for r in got}
    assert found <= set(truth.items())
    assert len(found) >= 0.97 * len(truth)
    texts = {d: t for d, t, _ in docs}
    for r in got:
        assert texts[r.doc_id][r.start : r.end] == r.passage
        want = bl.words_of(items[r.item_id][1])
        assert edit_distance_inside(want, bl.words_of(r.passage)) == r.edits <= 0.2 * len(want)
    kept = bl.clean_documents(df, bench)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == set(texts) - {d for d, _ in found}


def test_odd_rows(spark):
    item = "Where does the long river meet the cold grey sea, and who lives there?"
    docs = [(1, None), (2, ""), (3, item), (3, item), (None, "x " * 100_000 + item.lower()), (5, "İ" * 50 + " " + item), (6, "who lives there")]
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, item), (1, item), (2, None), (None, item), (3, ""), (4, "who lives there")], "item_id bigint, text string")
    assert sorted(((r.doc_id or 0), r.item_id, r.edits) for r in bl.leaked_items(df, bench).collect()) == [(0, 1, 0), (3, 1, 0), (3, 1, 0), (5, 1, 0)]
    assert sorted(r.doc_id for r in bl.clean_documents(df, bench).collect()) == [1, 2, 6]
    assert bl.leaked_items(df, bench.limit(0)).count() == 0 and bl.clean_documents(df, bench.limit(0)).count() == 7
    assert bl.leaked_items(df.limit(0), bench).count() == 0


def test_every_task_gets_a_small_index():
    # Invented items; a walk's coin needs one byte.
    finder = bl.LeakFinder([(n, " ".join(f"w{n * k}" for k in range(1, 30))) for n in range(40)])
    assert finder.walks and all(coins.nbytes == coins.size for coins in finder.walks)
