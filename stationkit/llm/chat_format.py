"""Render logged conversations as training texts, each conversation once.

Chat services log the whole conversation again after every answer, so a log is full of
snapshots that are the beginning of a longer one.  Every turn gets a hash of all turns up to
it.  A conversation whose last hash is also that of an earlier turn elsewhere is such a
beginning, and an anti-join removes it.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def clean_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with a conversation; a NULL role is ``unknown`` and a NULL text is empty."""
    role = F.coalesce(F.lower(F.trim("role")), F.lit("unknown"))
    return turns.filter("conv_id is not null").select("conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per turn: ``conv_id``, its ``place`` from 1, ``prefix`` (128-bit hash of all turns up to it)
    and whether it is the ``last``.

    A turn's hash covers its place, so the running exclusive or of the hashes stands for the
    ordered turns.  The window reads one conversation's rows in order and keeps only sums.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "content")
    # Texts are hashed before the shuffle, so only numbers move.
    hashed = turns.select("conv_id", "turn", F.xxhash64("role", "text").alias("content"), F.xxhash64(F.lit(1), "role", "text").alias("content_2"))
    placed = hashed.withColumn("place", F.row_number().over(order)).withColumn("last", F.lead("place").over(order.orderBy("place")).isNull())
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    prefix = [F.bit_xor(F.xxhash64("place", c)).over(so_far).alias(n) for c, n in (("content", "a"), ("content_2", "b"))]
    return placed.select("conv_id", "place", "last", *prefix).select("conv_id", "place", "last", F.struct("a", "b").alias("prefix"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that are not the beginning of a longer one; of equal
    conversations the one with the smallest id."""
    hashes = prefix_hashes(turns)
    ends = hashes.filter("last").groupBy("prefix").agg(F.min("conv_id").alias("conv_id"))
    begun = hashes.filter("not last").select("prefix").distinct()
    return ends.join(begun, "prefix", "left_anti").select("conv_id")


def render(messages: Column) -> Column:
    """One text from an array of (role, text): each turn opens with its role and is closed.

    ``<|`` within a text is written ``< |``, so no text can open or close a turn."""
    turn = lambda m: F.concat(F.lit("<|"), F.replace(m["role"], F.lit("|"), F.lit("")), F.lit("|>\n"), F.replace(m["text"], F.lit("<|"), F.lit("< |")), F.lit("<|end|>\n"))
    return F.array_join(F.transform(messages, turn), "")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns``, ``messages`` and the rendered ``text`` of every maximal conversation
    in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are in the order of ``turn``, NULL first; different turns with one number are all kept,
    in an order that depends on what they say alone.  Repeated rows count once, and rows without a
    conversation id are left out.  A conversation is the unit that is rendered, so one row holds it.
    """
    turns = clean_turns(turns)
    kept = turns.join(maximal_conversations(turns), "conv_id", "left_semi")
    rows = F.array_sort(F.collect_list(F.struct(F.coalesce(F.col("turn").cast("bigint"), F.lit(-(2**63))).alias("turn"), F.xxhash64("role", "text").alias("content"), "role", "text")))
    messages = F.transform(rows, lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))
    chats = kept.groupBy("conv_id").agg(messages.alias("messages"))
    return chats.select("conv_id", F.size("messages").alias("n_turns"), "messages", render(F.col("messages")).alias("text"))
