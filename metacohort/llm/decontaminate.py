"""Find benchmark passages in a corpus with a positional inverted index.

The index holds a posting (term, document, position) for every corpus word
that occurs in the benchmark; it is stored by document, as the corpus is read,
so building it moves no text.  A benchmark item is looked up by its rarest
terms: every window of ``width`` words names its few rarest places, their
posting lists are shifted by the place's offset, and only documents where the
shifted lists meet are compared word by word with the item.

Terms, windows and items are joined, never looped over; the planner broadcasts
the benchmark's side of a join when its stored size allows and shuffles it
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from metacohort.llm.text import ALNUM_WORD, alnum_words, ascii_lower, read_table
from metacohort.sources.scratch import materialize

#: Places whose shifted posting lists must meet before texts are compared.
ANCHORS = 3


def _key(docs: DataFrame) -> Column:
    """Names a text: documents that share an id but not a text stay apart."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def items_of(benchmark: DataFrame) -> DataFrame:
    """One row per benchmark text with words: ``item``, ``item_id``, ``item_words``."""
    words = benchmark.select("item_id", alnum_words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0).distinct()
    return materialize(words.select(F.xxhash64("item_id", "item_words").alias("item"), "item_id", "item_words"), "benchmark_items")


def postings_of(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The positional index of ``docs`` for the terms of ``items``: ``term``, ``doc``, ``position``."""
    terms = materialize(items.select(F.explode("item_words").alias("term")).distinct(), "benchmark_terms")
    words = docs.select(_key(docs).alias("doc"), F.posexplode(alnum_words(F.col("text"))).alias("position", "term"))
    return materialize(words.join(terms, "term"), "postings")


def anchors_of(items: DataFrame, postings: DataFrame, width: int) -> DataFrame:
    """The rarest places of every window of every item, by corpus frequency.

    ``place`` 0 to ANCHORS-1 of a window are its rarest distinct places; an item
    that the corpus cannot contain, as one of its words is missing, has none.
    """
    frequency = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    places = items.select("item", F.size("item_words").alias("length"), F.posexplode("item_words").alias("offset", "term"))
    known = places.join(frequency, "term", "left").select("item", "length", "offset", "term", F.coalesce("n", F.lit(0)).alias("n"))
    in_item = Window.partitionBy("item").orderBy("offset").rowsBetween(0, width - 1)
    window = known.select("item", "length", "offset", F.collect_list(F.struct("n", "offset", "term")).over(in_item).alias("window"))
    whole = window.where((F.col("offset") == 0) | (F.col("offset") + width <= F.col("length")))
    possible = whole.where(F.array_min("window")["n"] > 0)
    rarest = possible.select("item", "length", F.explode(F.slice(F.sort_array("window"), 1, ANCHORS)).alias("a"))
    return materialize(rarest.select("item", "length", "a.offset", "a.term").distinct(), "anchors")


def _meetings(postings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Places in documents where an item may start: its shifted anchor lists meet there."""
    by_term = anchors.groupBy("term").agg(F.collect_list(F.struct("item", "length", "offset")).alias("uses"))
    shifted = postings.join(by_term, "term").select("doc", "position", F.explode("uses").alias("use"))
    start = (F.col("position") - F.col("use.offset")).alias("start")
    met = shifted.groupBy("doc", F.col("use.item").alias("item"), F.col("use.length").alias("length"), start).agg(F.count(F.lit(1)).alias("n"))
    return met.where(F.col("n") >= F.least(F.lit(ANCHORS), F.col("length"))).drop("n")


def phrase_matches(docs: DataFrame, items: DataFrame, postings: DataFrame, width: int = 13) -> DataFrame:
    """Document words that lie in a copy of an item's window: ``doc``, ``item_id``, ``hits`` (positions).

    A window is ``width`` consecutive item words, or a shorter item as a whole.
    """
    meetings = _meetings(postings, anchors_of(items, postings, width))
    by_doc = materialize(meetings.groupBy("doc").agg(F.collect_list(F.struct("item", "start", "length")).alias("places")), "meetings")
    words = docs.select(_key(docs).alias("doc"), "text").join(by_doc, "doc")
    words = words.select("doc", "places", alnum_words(F.col("text")).alias("words"))
    first = lambda p: F.greatest(p["start"], F.lit(0))
    passages = words.select(
        "doc",
        F.explode(F.transform("places", lambda p: F.struct(
            p["item"].alias("item"), p["start"].alias("start"),
            F.slice("words", first(p) + 1, p["length"] - (first(p) - p["start"])).alias("passage"),
        ))).alias("p"),
    ).select("doc", "p.*")
    both = passages.join(items, "item").select(
        "doc", "item_id", "start", F.greatest(-F.col("start"), F.lit(0)).alias("skipped"), "passage", "item_words",
        F.least(F.lit(width), F.size("item_words")).alias("width"),
    )
    same = F.filter(
        F.sequence(F.lit(0), F.greatest(F.size("passage") - F.col("width"), F.lit(0))),
        lambda s: (s + F.col("width") <= F.size("passage"))
        & (F.slice("passage", s + 1, F.col("width")) == F.slice("item_words", s + F.col("skipped") + 1, F.col("width"))),
    )
    base = F.col("start") + F.col("skipped")
    hits = F.array_distinct(F.flatten(F.transform("same", lambda s: F.sequence(base + s, base + s + F.col("width") - 1))))
    found = both.withColumn("same", same).where(F.size("same") > 0)
    return found.select("doc", "item_id", hits.alias("hits"))


def near_matches(items: DataFrame, postings: DataFrame, terms: int = 4, slop: int = 20) -> DataFrame:
    """Items whose rarest ``terms`` distinct terms stand within ``slop`` words of each other, in any order.

    Returns distinct ``doc``, ``item_id``.  Items with fewer distinct terms, or
    with one that the corpus lacks, are left out.
    """
    frequency = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    places = items.select("item", "item_id", F.explode(F.array_distinct("item_words")).alias("term")).join(frequency, "term", "left")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.col("n").asc_nulls_first(), "term"))
    rarest = places.withColumn("rank", rank).where(F.col("rank") <= terms)
    whole = rarest.groupBy("item", "item_id").agg(F.collect_list(F.struct("rank", "term", "n")).alias("t"))
    whole = whole.where((F.size("t") == terms) & ~F.exists("t", lambda x: x["n"].isNull()))
    uses = materialize(
        whole.select("item", "item_id", F.explode("t").alias("t")).groupBy("t.term").agg(F.collect_list(F.struct("item", "item_id", "t.rank")).alias("uses")),
        "near_terms",
    )
    seen = postings.join(uses, "term").select("doc", "position", F.explode("uses").alias("use")).select("doc", "position", "use.*")
    so_far = Window.partitionBy("doc", "item").orderBy("position", "rank").rowsBetween(Window.unboundedPreceding, 0)
    last = [F.max(F.when(F.col("rank") == k, F.col("position"))).over(so_far).alias(f"last_{k}") for k in range(1, terms + 1)]
    at = seen.select("doc", "item_id", "position", *last)
    complete = " AND ".join(f"last_{k} IS NOT NULL" for k in range(1, terms + 1))
    oldest = F.least(*[F.col(f"last_{k}") for k in range(1, terms + 1)])
    return at.where(complete).where(F.col("position") - oldest < slop).select("doc", "item_id").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): how much of it is benchmark text.

    ``n_hit`` counts the words inside copies of item windows, ``item_ids`` lists
    the items found and ``n_near_items`` counts those whose rarest terms stand
    close together.  A document is contaminated when at least a twentieth of its
    words are hit.  Null and empty texts have no words; an item without an id
    makes hits but isn't listed; repeated rows are judged alike; other columns
    of either table are ignored.
    """
    docs = docs.select("doc_id", "text")
    items = items_of(benchmark)
    postings = postings_of(docs, items)
    exact = phrase_matches(docs, items, postings, width).groupBy("doc").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
    )
    near = near_matches(items, postings).groupBy("doc").agg(F.countDistinct("item_id").alias("n_near_items"))
    found = materialize(exact.join(near, "doc", "full"), "contaminated")
    n_words = F.coalesce(F.regexp_count(ascii_lower(F.col("text")), F.lit(ALNUM_WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", _key(docs).alias("doc"), n_words.alias("n_words"))
    zero = F.lit(0).cast("long")
    judged = sized.join(found, "doc", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", zero).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("n_near_items", zero).alias("n_near_items"),
    )
    return judged.withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark contamination of every document, with the found items as a digest."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "n_near_items",
    )
