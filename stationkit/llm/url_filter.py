"""Filter captured URLs by dated lists, as the lists stood when each page was fetched.

A list is a log of dated entries.  Each entry holds from its day until the next entry for
the same key, so the log becomes intervals, and every capture is joined with the interval
that holds at its fetch time.  All of it is joins and group-bys of the DataFrame API.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Longest name that the domain name system allows; anything longer is no host.
MAX_HOST = 253


def list_intervals(entries: DataFrame) -> DataFrame:
    """``key``, ``action``, ``valid_from`` and ``valid_to`` (exclusive, NULL: still valid) of ``entries``.

    ``entries`` has ``key`` (a domain, which covers its subdomains, or a URL), ``action``
    (``block``, ``allow`` or ``remove``) and ``listed_on`` (date).  ``remove`` ends an entry and
    starts none.  Of several entries for a key on one day, ``block`` counts before ``allow`` and
    ``allow`` before ``remove``.  Entries with a NULL or another action are ignored.
    """
    rank = F.array_position(F.array(F.lit("remove"), F.lit("allow"), F.lit("block")), F.col("action"))
    key = F.regexp_replace(F.trim("key"), r"#.*$", "")
    key = F.when(key.contains("://"), key).otherwise(F.lower(F.regexp_replace(key, r"^\.+|\.+$", "")))
    # One row per key and day, so a key's window is as long as the list is old, at most.
    days = entries.select(key.alias("key"), "listed_on", "action", rank.alias("rank")).filter("key <> '' and listed_on is not null and rank > 0")
    days = days.groupBy("key", "listed_on").agg(F.max_by("action", "rank").alias("action"))
    following = F.lead("listed_on").over(Window.partitionBy("key").orderBy("listed_on"))
    spans = days.select("key", "action", F.col("listed_on").cast("timestamp").alias("valid_from"), following.cast("timestamp").alias("valid_to"))
    return spans.filter("action <> 'remove'")


def url_keys(url: Column) -> Column:
    """Keys that can list a URL, the strongest first: the URL itself without its fragment, its
    host, then the domains above it."""
    clean = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(clean, r"^\w+://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    host = F.regexp_replace(host, r"\.+$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.when((F.length(host) > 0) & (F.length(host) <= MAX_HOST), F.concat(F.array(clean), domains)).otherwise(F.array(clean))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (``url``, ``fetched_at``, ...) with ``allowed`` and the entry that decided:
    ``list_key``, ``list_action`` and ``listed_since``.

    The strongest key with an entry at fetch time decides (see :func:`url_keys`).  A capture that
    no entry covers, or without a URL or fetch time, is allowed and has NULL there.  Equal
    captures are looked up once; every row stays, repeated ones too.  Columns of these names in
    ``captures`` are replaced.
    """
    asked = captures.select(F.col("url").alias("_url"), F.col("fetched_at").alias("_at")).filter("_url is not null and _at is not null").distinct()
    keys = asked.select("_url", "_at", F.posexplode(url_keys(F.col("_url"))).alias("place", "key"))
    spans = list_intervals(entries)
    holds = (F.col("_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
    entry = F.struct(F.col("key").alias("list_key"), F.col("action").alias("list_action"), F.col("valid_from").alias("listed_since"))
    decided = keys.join(spans, "key").filter(holds).groupBy("_url", "_at").agg(F.min_by(entry, "place").alias("_entry"))
    names = [c for c in captures.columns if c not in ("allowed", "list_key", "list_action", "listed_since")]
    own = captures.select(*[F.col(f"`{c}`") for c in names])
    joined = own.join(decided, (own.url == decided["_url"]) & (own.fetched_at == decided["_at"]), "left")
    allowed = F.coalesce(F.col("_entry.list_action") != "block", F.lit(True))
    return joined.select(*[own[f"`{c}`"] for c in names], allowed.alias("allowed"), "_entry.*")
