"""Recurring templates are cut, everything else stays."""

import random

from stationkit.llm import line_templates as lt

PASSAGE = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(70))


def made_up_documents():
    """Invented documents with lines of their own, shared lines and shared templates."""
    rng = random.Random(4)
    rows, want = [], []
    for i in range(40):
        own = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randint(3, 40))) for _ in range(8)]
        lines = list(own)
        shared = []
        if i % 4 == 0:
            shared.append(PASSAGE)
        if i % 3 == 0:
            shared.append(f"Copyright  {1990 + i} by {rng.choice('ABCDE')}{i}x. All rights reserved")
        if i % 5 == 0:
            shared.append(f"Posted by the editor {''.join(rng.choices('mnopqr', k=6))} on this page")
        if i in (1, 2, 7):
            shared.append("Only three documents have this line")
        for s in shared:
            at = rng.randint(0, len(lines)) if s == PASSAGE else 0
            lines.insert(at, s)
        kept = [x for x in lines if x in own or x.startswith("Only") or i == 0]
        lines += ["Yes.", ""]
        kept += ["Yes.", ""]
        rows.append((i, "\n".join(lines), 0, i))
        want.append((i, "\n".join(kept), len("\n".join(kept)), i))
    return rows, want


def test_templates_are_cut_everywhere_but_in_the_first_document(spark):
    rows, want = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int, cut int")
    got = lt.without_recurring_lines(spark, docs)
    assert got.schema == docs.schema
    assert sorted(map(tuple, got.collect())) == want


def test_exact_copies_count_as_one_text_and_odd_rows_stay(spark):
    text = "a line that stands here\nand another one below it"
    rows = [(i, text) for i in range(20)] + [(3, text), (None, text), (30, None), (31, ""), (None, None), (32, "x" * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(str, lt.without_recurring_lines(spark, docs).collect())) == sorted(map(str, docs.collect()))
    assert lt.without_recurring_lines(spark, docs.limit(0)).count() == 0


def cut_texts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return [r.text for r in lt.without_recurring_lines(spark, docs).orderBy("doc_id").collect()]


def test_lines_that_only_begin_alike_stay(spark):
    ends = ["dark night", "good idea", "long road", "red door", "cold day", "quiet place", "new start"]
    texts = [f"It was a {end}\nIt was a {end.split()[0]} thing number{end[0]}" for end in ends]
    assert cut_texts(spark, texts) == texts


def own_lines(i):
    """Three lines that only the i-th text has, made up for the test."""
    return [f"{w}{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for w in ("own", "self", "sole")]


def test_templates_are_found_however_often_each_value_of_a_field_occurs(spark):
    names, towns = ["Ada", "Bob", "Cy", "Di", "Eve", "Flo"], ["Ulm", "Bonn", "Kiel", "Jena", "Trier", "Essen"]
    notices = [f"This page was written by {name} from {town} for our readers" for name in names for town in towns]
    texts = [[n, *own_lines(i)] for i, n in enumerate(notices)]
    assert cut_texts(spark, ["\n".join(t) for t in texts])[1:] == ["\n".join(t[1:]) for t in texts[1:]]


def test_the_texts_needed_depend_on_the_length_of_a_line(spark):
    chinese = "版权所有2024年本网站所有文章未经许可不得转载违者必究"
    shared = {PASSAGE: 2, "Read more.": 60, "Share": 110, "2 / 3": 8, "No.": 90, "Go on.": 40, chinese: 5, "": 120}
    own = ["\n".join(line for n in range(6) for line in own_lines(6 * i + n)) for i in range(120)]
    whole = ["\n".join([text, *(line for line, n in shared.items() if i < n)]) for i, text in enumerate(own)]
    left = ["\n".join([text, *(line for line in ("No.", "Go on.", "") if i < shared[line])]) for i, text in enumerate(own)]
    got = cut_texts(spark, whole)
    assert got[:60] == [whole[0], *left[1:60]]
    assert got[60:] == whole[60:]  # "Share" alone is too little to tell


def code_documents(n):
    """Invented small functions whose lines are common ones, each with a footer of its site."""
    rng = random.Random(n)
    body = ["total = 0", "for item in items:", "    total += item", "    if item is None:", "        continue", "result = []", "    result.append(item)",
            "return total", "return result", "if not items:", "    return None", "items = sorted(items)", "print(total)", "while True:", "    break"]
    names = ["".join(rng.choices("abcdefghij", k=8)) for _ in range(n)]
    return ["\n".join([f"def {name}(items):", *("    " + line for line in rng.sample(body, rng.randint(4, 9)))]) for name in names]


def test_code_stays_whole_and_footers_go_at_every_corpus_size(spark):
    footer = "Copyright 2024 by the makers of this site"
    for n in (120, 1200):
        code = code_documents(n)
        prose = ["\n".join(" ".join(own_lines(20 * i + k)) for k in range(6)) for i in range(n)]
        got = cut_texts(spark, code + [f"{text}\n\n{footer}" for text in prose])
        assert got[:n] == code
        assert got[n + 1 :] == [text + "\n" for text in prose[1:]]


def test_lines_to_cut():
    lines = [f"{c} line of this text" for c in "ab"] + [""] + [f"{c} line of this text" for c in "cdefghi"]
    assert lt.lines_to_cut(lines, {4: True}) == set()  # alone in the middle
    assert lt.lines_to_cut(lines, {4: False}) == {4}
    assert lt.lines_to_cut(lines, {0: True, 4: True, 9: True}) == {0, 9}
    assert lt.lines_to_cut(lines, {1: True, 3: True}) == {1, 3}  # a blank line doesn't part them
    assert lt.lines_to_cut(lines, {0: True, 1: True, 3: True, 4: True, 9: False}) == {9}  # too much of the text
    assert lt.lines_to_cut([*lines, "  indented, as code is"], {9: True, 10: True}) == set()
