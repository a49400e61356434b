"""Maximal conversations against a comparison of all beginnings; the chat turns are made up."""

import random

from stationkit.llm.chat_format import formatted_conversations

SCHEMA = "conv_id bigint, turn int, role string, text string, place int"


def test_beginnings_of_longer_conversations_go(spark):
    rng = random.Random(8)
    chats = {}
    for i in range(300):
        start = rng.choice(list(chats.values()))[: rng.randint(0, 6)] if chats and rng.random() < 0.7 else []
        more = [(rng.choice(["user", "assistant"]), rng.choice(["hi", "ok", "why", "so", "no"])) for _ in range(rng.randint(0 if start else 1, 3))]
        chats[rng.randint(0, 10**6)] = [*start, *more]
    rows = [(i, n * 2, role, text, 0) for i, c in chats.items() for n, (role, text) in enumerate(c)]
    rows += rng.choices(rows, k=50) + [(None, 0, "user", "lost", 0)]
    rng.shuffle(rows)
    got = {r.conv_id: [(m.role, m.text) for m in r.messages] for r in formatted_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    begun = {tuple(c[:k]) for c in chats.values() for k in range(len(c))}
    want = {}
    for i in sorted(chats):
        if tuple(chats[i]) not in begun and chats[i] not in want.values():
            want[i] = chats[i]
    assert got == want


def test_rendering_and_odd_rows(spark):
    rows = [(1, 1, "User", "Say <|end|>", 0), (1, 2, None, None, 0), (1, None, "system", "Be brief", 0), (2, 0, "user", "x" * 300_000, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in formatted_conversations(df).collect()}
    assert got[1].text == "<|system|>\nBe brief<|end|>\n<|user|>\nSay < |end|><|end|>\n<|unknown|>\n<|end|>\n" and got[1].n_turns == 3
    assert len(got[2].text) > 300_000
    assert formatted_conversations(df.limit(0)).count() == 0
