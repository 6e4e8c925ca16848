"""Benchmark decontamination with a positional inverted index.

The search works like a phrase query in a text index, over the whole corpus:

1. The corpus frequency of every benchmark word is counted.
2. The index stores postings (document, position) of the rarest words of
   every benchmark window.  A window's very rarest word is its lead; lead
   postings also keep the words around them.  All other words of the corpus
   need no postings, since every window is found through its rarest words.
3. A posting at position ``p`` of a word at offset ``o`` of an item puts the
   item's start at ``p - o``.  Where the lists of rare words agree on a start,
   the words around the lead are compared with the item's own words, which
   leaves exact phrase matches only.
4. Leads and the rarest words of an item that agree on its start up to a few
   words put in or left out are reported as proximity matches.

Only DataFrame expressions run on the corpus.  The sole broadcasts are the
benchmark's own words, whose size is checked first.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.llm.tables import read, stored
from corvid.operators.relational import bounded_broadcast

#: Runs of ASCII characters that are neither digits nor lower-case letters.
#: Java looks single characters up in a table, but tries ranges one by one.
WORD_BREAK = "[" + "".join(f"\\x{c:02X}" for c in range(128)
                           if chr(c) not in digits + ascii_lowercase) + "]+"

#: Words of a benchmark item that must appear in a row.
WINDOW = 10

#: Rare words of each window whose posting lists are intersected.
RARE_WORDS = 2

#: Words that may be put in or left out between the words of a proximity match.
SLOP = 2

#: Rarest words of a whole item that proximity looks for besides the leads, and
#: words that a match needs.  One more than needed lets any one of them change.
NEAR_WORDS, NEAR_NEEDED = 4, 3


def framed_words(text: Column) -> Column:
    """The lower-cased words of a text between two empty strings.

    Only A-Z are lower-cased; a null text has no words.  The frame makes the
    array's last index the number of words plus one.
    """
    text = F.coalesce(text, F.lit(""))
    plain = F.length(text) == F.octet_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.split(F.concat(F.lit(" "), lowered, F.lit(" ")), WORD_BREAK)


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """One row per distinct word sequence of the benchmark: ``item`` (its
    hash), ``item_words`` and ``item_ids`` (every id with these words)."""
    words = framed_words(F.col("text"))
    return (benchmark.select("item_id", words.alias("w"))
            .filter(F.size("w") > 2)
            .select("item_id", F.slice("w", 2, F.size("w") - 2).alias("item_words"))
            .groupBy("item_words").agg(F.collect_set("item_id").alias("item_ids"))
            .select(F.xxhash64("item_words").alias("item"), "item_words", "item_ids"))


def rare_words(items: DataFrame, frequency: DataFrame, window: int = WINDOW,
               rarest: int = RARE_WORDS) -> DataFrame:
    """The ``rarest`` words of every window of every item.

    Returns ``item``, ``offset``, ``term`` and ``lead`` (the rarest word of at
    least one window).  Ties go to the smaller hash, then to the first place,
    so the choice is the same on every run.
    """
    placed = (items.select("item", F.size("item_words").alias("n"),
                           F.posexplode("item_words").alias("offset", "word"))
              .withColumn("term", F.xxhash64("word")))
    ranked = (placed.join(frequency, "term", "left")
              .withColumn("start", F.explode(F.sequence(
                  F.greatest(F.lit(0), F.col("offset") - (window - 1)),
                  F.greatest(F.lit(0), F.least(F.col("offset"), F.col("n") - window)))))
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("item", "start")
                  .orderBy(F.coalesce("frequency", F.lit(0)), "term", "offset"))))
    return (ranked.filter(F.col("rank") <= rarest)
            .groupBy("item", "offset", "term").agg(F.max(F.col("rank") == 1).alias("lead")))


def near_words(items: DataFrame, frequency: DataFrame, rare: DataFrame) -> DataFrame:
    """The words that proximity matches of every item are made of: its leads
    and its ``NEAR_WORDS`` rarest words, at every place where they stand.

    Returns ``item``, ``offset``, ``term`` and ``needed``, the different words
    that make a match: ``NEAR_NEEDED``, or two in an item of fewer than four
    different words, or the only one.
    """
    placed = (items.select("item", F.posexplode("item_words").alias("offset", "word"))
              .select("item", "offset", F.xxhash64("word").alias("term")))
    ranked = (placed.select("item", "term").distinct().join(frequency, "term", "left")
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("item").orderBy(F.coalesce("frequency", F.lit(0)), "term"))))
    chosen = (ranked.filter(F.col("rank") <= NEAR_WORDS).select("item", "term")
              .union(rare.filter("lead").select("item", "term")).distinct())
    n = F.count("*")
    needed = chosen.groupBy("item").agg(
        F.when(n > NEAR_NEEDED, NEAR_NEEDED).otherwise(F.least(n, F.lit(2))).alias("needed"))
    return placed.join(chosen, ["item", "term"]).join(needed, "item").select("item", "offset", "term", "needed")


def _tokens(documents: DataFrame) -> DataFrame:
    """Every word of every document with its position, and the word array.

    ``term`` is the word's hash: joins on a long are several times faster than
    on a string, and the words themselves are compared at the end.

    The outer form keeps Spark from splitting each text a second time in a
    filter for empty arrays; the frame rules those out.
    """
    return (documents.select("doc_id", F.xxhash64("text").alias("version"),
                             framed_words(F.col("text")).alias("words"))
            .select("doc_id", "version", "words", F.posexplode_outer("words").alias("pos", "word"))
            .select("doc_id", "version", "words", "pos", F.xxhash64("word").alias("term")))


def word_frequency(documents: DataFrame, items: DataFrame) -> DataFrame:
    """How often each word of the benchmark stands in the corpus."""
    terms = (items.select(F.explode("item_words").alias("word"))
             .select(F.xxhash64("word").alias("term")).distinct())
    return (_tokens(documents).select("term").join(bounded_broadcast(terms), "term")
            .groupBy("term").agg(F.count("*").alias("frequency")))


def positional_index(documents: DataFrame, wanted: DataFrame, window: int = WINDOW) -> DataFrame:
    """Postings of the ``wanted`` words (``term`` and ``lead``), sorted by word
    in each file.

    Columns: ``term`` (the word's hash), ``doc_id``, ``version`` (a hash of the text, which
    tells rows with one id apart), ``pos`` and, for leads, ``around``: the
    words up to ``window - 1`` places to either side.  The empty word's last
    posting holds a document's number of words plus one.
    """
    terms = wanted.groupBy("term").agg(F.max("lead").alias("lead"))
    frame = documents.sparkSession.range(1).select(F.xxhash64(F.lit("")).alias("term"),
                                                   F.lit(False).alias("lead"))
    before = F.least("pos", F.lit(window - 1))
    around = F.slice("words", F.col("pos") - before + 1, before + window)
    return (_tokens(documents).join(bounded_broadcast(terms.union(frame)), "term")
            .select("term", "doc_id", "version", "pos", F.when(F.col("lead"), around).alias("around"))
            .sortWithinPartitions("term"))


def phrase_matches(index: DataFrame, rare: DataFrame, items: DataFrame,
                   window: int = WINDOW, rarest: int = RARE_WORDS) -> DataFrame:
    """Runs of document words that cover a whole window of an item.

    Returns ``doc_id``, ``version``, ``item``, ``first`` and ``last``
    (positions, counted from 1).
    """
    lists = (index.join(bounded_broadcast(rare), "term")
             .withColumn("start", F.col("pos") - F.col("offset")))
    leads = F.when(F.col("around").isNotNull(), F.struct("pos", "offset", "around"))
    agreed = (lists.groupBy("doc_id", "version", "item", "start")
              .agg(F.count("*").alias("n"), F.collect_list(leads).alias("leads"))
              .join(bounded_broadcast(items.select("item", "item_words")), "item")
              .filter(F.col("n") >= F.least(F.lit(rarest), F.size("item_words")))
              .select("doc_id", "version", "item", "item_words", F.inline("leads")))
    left = F.least("offset", "pos", F.lit(window - 1))
    right = F.least(F.size("item_words") - F.col("offset") - 1, F.lit(window - 1))
    middle = F.least("pos", F.lit(window - 1))  # index of the lead in around
    same = lambda a, b: F.coalesce(a == b, F.lit(False))
    before = F.reverse(F.zip_with(F.slice("around", middle - left + 1, left),
                                  F.slice("item_words", F.col("offset") - left + 1, left), same))
    after = F.zip_with(F.slice("around", middle + 2, right),
                       F.slice("item_words", F.col("offset") + 2, right), same)
    run = lambda equal: F.when(F.array_position(equal, False) > 0,
                               F.array_position(equal, False) - 1).otherwise(F.size(equal))
    return (agreed.select("doc_id", "version", "item", "pos", F.size("item_words").alias("n_item"),
                          run(before).alias("before"), run(after).alias("after"))
            .filter(F.col("before") + F.col("after") + 1 >= F.least(F.lit(window), "n_item"))
            .select("doc_id", "version", "item", (F.col("pos") - F.col("before")).alias("first"),
                    (F.col("pos") + F.col("after")).alias("last")))


def proximity_matches(index: DataFrame, near: DataFrame, slop: int = SLOP) -> DataFrame:
    """Documents where enough words of an item put its start at the same place,
    give or take ``slop`` words put in or left out between them.

    Every posting counts for each run of ``slop + 1`` starts that its own start
    is in, so neither repeated words nor stray ones part a match.

    Returns the distinct ``doc_id``, ``version`` and ``item``.
    """
    start = F.col("pos") - F.col("offset")
    return (index.join(bounded_broadcast(near), "term")
            .select("doc_id", "version", "item", "term", "needed",
                    F.explode(F.sequence(start - slop, start)).alias("run"))
            .groupBy("doc_id", "version", "item", "needed", "run").agg(F.count_distinct("term").alias("n"))
            .filter("n >= needed").select("doc_id", "version", "item").distinct())


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       rarest: int = RARE_WORDS) -> DataFrame:
    """Reports how much of each document repeats benchmark items.

    Needs ``doc_id`` and ``text`` of ``documents``, ``item_id`` and ``text``
    of ``benchmark``; other columns are ignored.  A document word is hit if it
    stands inside an occurrence of ``window`` consecutive item words (an item
    of fewer words counts as one window).  Null and empty texts have no words
    and no hits, benchmark items without words are never found, and rows
    repeated exactly are reported once.

    Returns ``doc_id``, ``version`` (``xxhash64`` of the text, which tells rows
    with one id or none apart), ``n_words``, ``n_hit``, ``items`` (sorted ids
    of the items found) and ``near_items`` (items found with small changes).
    """
    items = stored(benchmark_items(benchmark), "benchmark-items")
    frequency = stored(word_frequency(documents, items), "word-frequency")
    rare = stored(rare_words(items, frequency, window, rarest), "rare-words")
    near_places = stored(near_words(items, frequency, rare), "near-words")
    wanted = rare.select("term", "lead").union(near_places.select("term", F.lit(False)))
    index = stored(positional_index(documents, wanted, window), "positional-index")
    ids = bounded_broadcast(items.select("item", "item_ids"))
    exact = (phrase_matches(index, rare, items, window, rarest)
             .groupBy("doc_id", "version", "item")
             .agg(F.collect_set(F.struct("first", "last")).alias("runs"))
             .join(ids, "item")
             .select("doc_id", "version", F.lit(None).cast("int").alias("end"), "runs", "item_ids",
                     F.lit(None).cast("array<bigint>").alias("near_ids")))
    near = (proximity_matches(index, near_places).join(ids, "item")
            .select("doc_id", "version", F.lit(None).cast("int").alias("end"),
                    F.lit(None).cast("array<struct<first:int,last:int>>").alias("runs"),
                    F.lit(None).cast("array<bigint>").alias("item_ids"),
                    F.col("item_ids").alias("near_ids")))
    ends = (index.filter(F.col("term") == F.xxhash64(F.lit("")))
            .select("doc_id", "version", F.col("pos").alias("end"),
                    F.lit(None).cast("array<struct<first:int,last:int>>").alias("runs"),
                    F.lit(None).cast("array<bigint>").alias("item_ids"),
                    F.lit(None).cast("array<bigint>").alias("near_ids")))
    merged = (ends.unionByName(exact).unionByName(near).groupBy("doc_id", "version")
              .agg(F.max("end").alias("end"), F.flatten(F.collect_list("runs")).alias("runs"),
                   F.flatten(F.collect_list("item_ids")).alias("item_ids"),
                   F.flatten(F.collect_list("near_ids")).alias("near_ids")))
    hit = F.size(F.array_distinct(F.flatten(F.transform(
        "runs", lambda r: F.sequence(r["first"], r["last"])))))
    return merged.select(
        "doc_id", "version", (F.col("end") - 1).cast("long").alias("n_words"), hit.cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct("item_ids")).alias("items"),
        F.array_sort(F.array_distinct("near_ids")).alias("near_items"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document of the corpus, one row each."""
    found = find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no window of a benchmark item, unchanged.

    Rows that share an id, or have none, are judged each by its own text.
    """
    bad = (find_contamination(documents, benchmark).filter("n_hit > 0")
           .select(F.col("doc_id").alias("__contaminated"), F.col("version").alias("__version")))
    same = (documents["doc_id"].eqNullSafe(bad["__contaminated"])
            & (F.xxhash64(documents["text"]) == bad["__version"]))
    return documents.join(bad, same, "left_anti")
