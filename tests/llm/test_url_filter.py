"""Captures are judged by the list as it stood at fetch time, checked entry by entry."""

import random
from datetime import date, datetime, timedelta

from stationkit.llm.url_filter import filter_captures


def brute(url, at, entries):
    """The deciding (key, action, since) by replaying the list for each key of the URL."""
    if url is None or at is None:
        return None
    url = url.strip().split("#")[0]
    host = url.split("://")[1].split("/")[0].split("@")[-1].split(":")[0].lower().rstrip(".") if "://" in url else ""
    labels = host.split(".") if len(host) <= 253 else []
    for key in [url, *(".".join(labels[i:]) for i in range(len(labels)))]:
        rank = {"remove": 0, "allow": 1, "block": 2}
        own = [(d, rank[a], a) for k, a, d in entries if k == key and a in rank and d and datetime(d.year, d.month, d.day) <= at]
        if key and own and max(own)[2] != "remove":
            return key, max(own)[2], datetime(max(own)[0].year, max(own)[0].month, max(own)[0].day)
    return None


def test_matches_a_replay_of_the_list(spark):
    rng = random.Random(3)
    hosts = ["a.example", "b.a.example", "c.b.a.example", "x.test", "www.x.test"]
    urls = [f"http://{h}/{p}" for h in hosts for p in ("", "p", "p?q=1")] + ["https://me@X.TEST:80/#top", "no url", "http://" + "a." * 500 + "test/", ""]
    day = lambda: date(2024, 1, 1) + timedelta(days=rng.randint(0, 60))
    entries = [(rng.choice(hosts + urls[:15] + ["example", "test"]), rng.choice(["block", "allow", "remove", "remove", "?", None]), day()) for _ in range(150)]
    entries += [(None, "block", day()), ("", "block", day()), ("test", "block", None)]
    rows = [(i, rng.choice(urls), datetime(2024, 1, 1) + timedelta(hours=rng.randint(-50, 1600))) for i in range(600)]
    rows += [(600, None, datetime(2024, 1, 5)), (601, urls[0], None), (5, *rows[5][1:]), (None, urls[0], datetime(2024, 1, 20))]
    rows.append((602, urls[0], datetime(2024, 1, 20)))
    captures = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id int, url string, fetched_at timestamp, key string, allowed int")
    lists = spark.createDataFrame(entries, "key string, action string, listed_on date")
    out = filter_captures(captures, lists)
    assert out.columns == ["page_id", "url", "fetched_at", "key", "allowed", "list_key", "list_action", "listed_since"]
    got = sorted(((r.page_id, r.allowed, r.list_key, r.list_action, r.listed_since) for r in out.collect()), key=str)
    want = [(i, *((d[1] != "block", *d) if (d := brute(u, t, entries)) else (True, None, None, None))) for i, u, t in rows]
    assert got == sorted(want, key=str)
    assert len({w[1:3] for w in want}) > 8
    assert filter_captures(captures.limit(0), lists).count() == 0
    assert filter_captures(captures, lists.limit(0)).filter("allowed").count() == len(rows)
