"""Remove lines that recur across documents, by the templates they follow.

Lines are parsed by a tree of fixed depth, as log parsers do: first by their number of
tokens, then by their leading tokens, tokens with digits counting as variable.  Lines in
one leaf share a template where their most widespread tokens agree; the rest are variable
fields.  The leading tokens say nothing there, as the leaf fixes them, so lines that differ
need several constant tokens after those.  Only leaves that enough texts reach are looked into.

Long lines that recur are copied passages wherever they stand.  Short ones also recur by chance,
in a large corpus more than in a small one, and in code and lists most of all.  So they go only
where they look like the frame of a page: at a text's edges or next to each other, and never if
they make up much of a text.  Indented ones are code and stay.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.session import written
from stationkit.sources.readings import read_table

#: A token with a digit stands for any value.  Looking only at token starts keeps this linear.
VARIABLE = r"(?<![^ \n])[^ \n0-9]*+[0-9][^ \n]*+"
FIELD = "<*>"
#: Constant tokens that lines of one template share after the leading ones, at least.
LEAST_CONSTANT = 3
#: (words, texts): a line of at least so many words recurs if it stands in so many texts.  Short
#: lines such as "Yes." meet by chance, long ones hardly ever.
TEXTS_NEEDED = ((50, 2), (20, 3), (3, 5), (2, 50), (1, 100))
#: Lines that need more texts than this are short.
LONG_LINE_TEXTS = 3
#: Short recurring lines stay in texts of which they are a larger share of the lines.
LARGEST_FRAME = 1 / 3
#: Characters that the short lines next to each other need between them to look like a frame.
FRAME_CHARACTERS = 15
#: Tasks over which the lines of one template are dealt.
SALTS = 16
#: Bytes that count as a word where no spaces part the words.
WORD_BYTES = 12


def masked_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text_key``, ``text`` with single spaces, and ``masked``, the same with ``<*>`` for tokens with digits."""
    # Most texts need neither replacement, and looking for the need is much cheaper.
    text = F.col("text")
    even = F.when(text.rlike(r"[\t\x0B-\r]|  "), F.regexp_replace(text, r"[\t\x0B-\r ]+", " ")).otherwise(text)
    masked = F.when(text.rlike("[0-9]"), F.regexp_replace(text, VARIABLE, FIELD)).otherwise(text)
    # In two steps, so that each text is evened out once.
    return docs.select("doc_id", text_key(text).alias("text_key"), even.alias("text")).select("*", masked.alias("masked"))


def text_key(text: Column) -> Column:
    """128-bit key of a text; equal texts are one text however often they are stored."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def _lines(docs: DataFrame, depth: int, agreement: float, texts_needed: Sequence[tuple[int, int]]) -> DataFrame:
    """One row per line that isn't blank: text, place, leaf, masked tokens and the number of texts it ``needs``.

    Lines with equal ``line_key`` are the same but for tokens with digits, or wholly the same
    where such tokens leave too little else.  Lines too short to differ from others of their
    template have no leaf.
    """
    pairs = F.arrays_zip(F.split("text", "\n").alias("exact"), F.split("masked", "\n").alias("masked"))
    rows = masked_texts(docs).select("doc_id", "text_key", F.posexplode(pairs).alias("line_no", "line"))
    exact, tokens = F.trim("line.exact"), F.split(F.trim("line.masked"), " ")
    rows = rows.select("doc_id", "text_key", "line_no", F.xxhash64(exact).alias("exact"), F.octet_length(exact).alias("bytes"), tokens.alias("tokens"))
    rows = rows.filter("bytes > 0")
    size = F.size("tokens")
    leaf = F.when(size > depth + LEAST_CONSTANT, F.xxhash64(size, F.slice("tokens", 1, depth)))
    mostly_constant = F.size(F.array_remove("tokens", FIELD)) >= agreement * size
    line_key = F.when(mostly_constant, F.xxhash64("tokens")).otherwise(F.col("exact"))
    words = F.greatest(size, F.floor(F.col("bytes") / WORD_BYTES))
    needs = F.coalesce(*[F.when(words >= least, F.lit(texts)) for least, texts in sorted(texts_needed, reverse=True)])
    return rows.select("doc_id", "text_key", "line_no", "tokens", leaf.alias("leaf"), line_key.alias("line_key"), needs.alias("needs"))


def line_templates(spark: SparkSession, lines: DataFrame, counts: DataFrame, depth: int, agreement: float) -> DataFrame:
    """``line_key`` and ``template`` of lines that differ from others and yet follow one template.

    ``counts`` has the number of ``texts`` of every distinct line and how many it ``needs``.  A line's
    most widespread tokens after the leading ones name its template.  The values of a variable
    field are each rarer than the constant tokens around them, in a small corpus and in a large one.
    """
    leaves = counts.filter("leaf is not null").groupBy("leaf").agg(F.sum("texts").alias("texts"), F.count(F.lit(1)).alias("forms"), F.min("needs").alias("least"))
    leaves = written(spark, leaves.filter("texts >= least and forms > 1").select("leaf", "least"), "shared-leaves")
    # The distinct lines of those leaves, token by token, weighted by their texts.
    forms = lines.join(leaves, "leaf", "left_semi").groupBy("leaf", "line_key").agg(F.any_value("tokens").alias("tokens"))
    later = F.slice("tokens", depth + 1, F.greatest(F.size("tokens") - depth, F.lit(0)))
    constant = F.greatest(F.lit(LEAST_CONSTANT), F.ceil(agreement * F.size(later))).cast("int")
    forms = forms.join(leaves, "leaf").join(counts.select("line_key", "texts"), "line_key")
    forms = written(spark, forms.select("leaf", "line_key", "texts", "least", constant.alias("constant"), later.alias("tokens")), "line-forms")
    tokens = forms.select("leaf", "line_key", "texts", "least", "constant", F.posexplode("tokens").alias("place", "token"))
    tokens = tokens.filter(F.col("token") != FIELD).withColumn("token", F.xxhash64("token"))
    # What fewer texts have than a template needs can't be constant in one.
    spread = tokens.groupBy("leaf", "place", "token").agg(F.sum("texts").alias("spread"), F.min("least").alias("least"))
    spread = spread.filter("spread >= least").drop("least")
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("spread")).alias("rank"), "place", "token")))
    named = tokens.join(spread, ["leaf", "place", "token"]).groupBy("leaf", "line_key", "texts", "least", "constant").agg(ranked.alias("ranked"))
    named = named.filter(F.size("ranked") >= F.col("constant"))
    named = named.withColumn("template", F.xxhash64("leaf", F.slice("ranked", F.lit(1), F.col("constant"))))
    named = written(spark, named.select("line_key", "texts", "least", "template"), "line-templates")
    often = named.groupBy("template").agg(F.sum("texts").alias("texts"), F.min("least").alias("least")).filter("texts >= least")
    return named.select("line_key", "template").join(often, "template", "left_semi")


def recurring_lines(
    spark: SparkSession, docs: DataFrame, depth: int = 3, agreement: float = 0.6, texts_needed: Sequence[tuple[int, int]] = TEXTS_NEEDED
) -> DataFrame:
    """Lines of ``docs`` (``doc_id``, ``text``) whose template occurs in enough different texts
    for its length (``texts_needed``): ``text_key``, ``line_no``, ``template``, a hash, and whether the line is ``short``.

    The text with the smallest ``doc_id`` that has a template is its ``first``, which keeps it, so one
    copy of everything stays in the corpus.  Exact copies of a document count as one text; removing
    those is a matter for whole documents.  A template needs constant tokens for at least
    the share ``agreement`` of its places after the first ``depth``; one whose lines differ
    only in tokens with digits needs them for that share of all its places.  Lines
    with fewer recur only as exact copies.
    """
    lines = _lines(docs, depth, agreement, texts_needed)
    own = [F.any_value(c).alias(c) for c in ("leaf", "line_key", "needs")]
    places = written(spark, lines.groupBy("text_key", "line_no").agg(F.min("doc_id").alias("doc_id"), *own), "lines")
    in_text = places.groupBy("leaf", "line_key", "text_key").agg(F.min("needs").alias("needs"))
    counts = in_text.groupBy("leaf", "line_key").agg(F.count(F.lit(1)).alias("texts"), F.min("needs").alias("needs"))
    counts = written(spark, counts, "line-counts")

    # A template that lines with other words share covers the line's own count.
    same = counts.filter("texts >= needs").select("line_key")
    templates = same.join(line_templates(spark, lines, counts, depth, agreement), "line_key", "full")
    templates = templates.select("line_key", F.coalesce("template", "line_key").alias("template"))
    found = places.join(templates, "line_key").select("text_key", "line_no", "template", "doc_id", "needs")
    found = written(spark, found, "template-lines")
    in_text = found.groupBy("template", "text_key").agg(F.min("doc_id").alias("doc_id"), F.min("needs").alias("needs"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    often = in_text.groupBy("template").agg(F.count(F.lit(1)).alias("texts"), first.alias("first"), F.min("needs").alias("least"))
    often = often.filter("texts >= least").select("template", F.col("first.text_key").alias("first_key"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    found = found.withColumn("salt", F.pmod(F.xxhash64("text_key"), F.lit(SALTS)).cast("int"))
    again = found.join(often, ["template", "salt"])
    return again.select("text_key", "line_no", "template", (F.col("needs") > LONG_LINE_TEXTS).alias("short"), (F.col("text_key") == F.col("first_key")).alias("first"))


def lines_to_cut(lines: Sequence[str], recurring: dict[int, bool]) -> set[int]:
    """Numbers of the lines to cut from a text, given those that recur and whether they are short.

    Blank lines count neither as lines nor as a distance between lines.
    """
    filled = [n for n, line in enumerate(lines) if line.strip()]
    cut = {n for n, short in recurring.items() if not short}
    if len(recurring) - len(cut) <= LARGEST_FRAME * len(filled):
        run: list[int] = []
        for place, n in enumerate([*filled, None]):
            if n in recurring and not lines[n][0].isspace():
                run.append(n)
            else:
                at_edge = place == len(run) or n is None
                if (len(run) > 1 or at_edge) and sum(len(lines[i]) for i in run) >= FRAME_CHARACTERS:
                    cut.update(run)
                run = []
    return cut


def without_recurring_lines(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the lines that :func:`recurring_lines` finds cut out of ``text``, short ones
    only where :func:`lines_to_cut` takes them for the frame of a page.

    All rows and columns stay; a text that was nothing but recurring lines becomes empty, a
    NULL text stays NULL.  ``n_chars``, where there is one, is brought up to date.
    """
    drops = recurring_lines(spark, docs.select("doc_id", "text"), **options)
    # A text's own lines are all that is gathered per key.
    drops = drops.groupBy("text_key").agg(F.collect_set(F.struct("line_no", "short", "first")).alias("cut"))

    @F.pandas_udf("string")
    def cut_lines(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, cuts in batches:
            out = []
            for text, cut in zip(texts, cuts):
                if text is not None and cut is not None:
                    lines = text.split("\n")
                    gone = lines_to_cut(lines, {c["line_no"]: c["short"] for c in cut}) - {c["line_no"] for c in cut if c["first"]}
                    text = "\n".join(line for n, line in enumerate(lines) if n not in gone)
                out.append(text)
            yield pd.Series(out, dtype=object)

    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_key(F.col("text")).alias("row_key"))
    joined = whole.join(drops, F.col("row_key") == F.col("text_key"), "left").withColumn("left_text", cut_lines(F.col("row.text"), F.col("cut")))
    new = {"text": F.col("left_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("left_text").cast(docs.schema["n_chars"].dataType)
    return joined.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, freed of the lines that recur across documents."""
    return without_recurring_lines(spark, read_table(spark, data_dir, "documents"))
