"""Benchmark texts inside documents, found through a positional inverted index.

The index lists, for every word that some benchmark item holds, the documents
and places where it stands.  Two searches use it:

* ``phrase_matches``: the words of an item window in unbroken order.  Each
  window names its rarest words; their lists, each place less the word's offset
  in the item, are intersected first.  Only where they meet are the lists of the
  item's other words looked up.
* ``near_matches``: the rarest words of an item close together, in any order.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z
lower-cased, and are compared by 64-bit hashes.  Null and empty texts have no
words: such a document matches nothing and such an item is never found.  Every
row is a document or an item of its own, also where ids repeat or are null; a
null item id counts as a hit but is not listed.  Other columns are not read.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

SEPARATORS = r"[\x00-/:-@\[-`{-\x7F]+"
WINDOW = 10  # words of an item that must stand in a row
RAREST = 2  # words of a window whose lists are intersected first
NEAR_WORDS = 3  # rarest words of an item that a near match holds
NEAR_SPAN = 20  # words within which they stand


def _lowered(word: Column) -> Column:
    plain = F.octet_length(word) == F.length(word)  # lower() would change other alphabets too
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, ascii_uppercase, ascii_lowercase))


def _placed_words(texts: DataFrame, text: str, *keep: str) -> DataFrame:
    """(keep, n_words, at, term) per word, from place 1; the empty word at place 0 stands for the text itself."""
    split = texts.select(*keep, F.split(F.concat(F.lit(" "), F.coalesce(text, F.lit(""))), SEPARATORS).alias("words"))
    n_words = F.size("words") - 1 - (F.element_at("words", -1) == "").cast("int")
    placed = split.select(*keep, n_words.alias("n_words"), F.posexplode("words").alias("at", "word")).filter("at <= n_words")
    return placed.select(*keep, "n_words", "at", F.xxhash64(_lowered(F.col("word"))).alias("term"))


def item_words(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The words of all items: (item, item_id, n_words, at, term)."""
    rows = items.select(F.monotonically_increasing_id().alias("item"), F.col(id_col).cast("string").alias("item_id"), F.col(text_col).alias("text"))
    return stored(_placed_words(rows, "text", "item", "item_id"))


def build_index(docs: DataFrame, words: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the postings (doc, doc_id, n_words, at, term) of all terms in ``words``; place 0 lists every document."""
    itself = docs.sparkSession.range(1).select(F.xxhash64(F.lit("")).alias("term"))
    terms = stored(words.select("term").union(itself).distinct())
    rows = docs.select(F.monotonically_increasing_id().alias("doc"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return stored(_placed_words(rows, "text", "doc", "doc_id").join(terms, "term", "left_semi"))


def _with_frequency(index: DataFrame, words: DataFrame) -> DataFrame:
    """The items' words with the number of their postings."""
    counts = stored(index.filter("at > 0").groupBy("term").agg(F.count(F.lit(1)).alias("postings")))
    return words.filter("at > 0").join(counts, "term", "left").fillna(0, ["postings"])


def phrase_matches(index: DataFrame, words: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc, item, item_id, at, size) for every place ``at`` where ``size`` words of an item begin in unbroken order.

    ``size`` is ``window``, or the whole item if that is shorter.
    """
    size = F.least("n_words", F.lit(window))
    starts = F.sequence(F.greatest(F.col("at") - window + 1, F.lit(1)), F.least(F.col("at"), F.col("n_words") - size + 1))
    by_rarity = Window.partitionBy("item", "start").orderBy("postings", "at")
    rarest = _with_frequency(index, words).withColumn("start", F.explode(starts)).withColumn("rank", F.row_number().over(by_rarity))
    rarest = stored(rarest.filter(F.col("rank") <= RAREST).select("item", F.col("at").alias("item_at"), "term", size.alias("size")).distinct())

    # Lists that meet: enough rare words of the item stand at one distance from their places in it.
    postings = index.filter("at > 0").select("doc", "at", "term")
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    met = postings.join(rarest, "term").groupBy("doc", "item", shift, "size").agg(F.count(F.lit(1)).alias("n"))
    met = met.filter(F.col("n") >= F.least("size", F.lit(RAREST))).drop("n")
    wanted = met.join(words.filter("at > 0").withColumnRenamed("at", "item_at"), "item")
    wanted = wanted.select("doc", (F.col("item_at") + F.col("shift")).alias("at"), "term", "item", "item_id", "item_at", "shift", "size")
    found = postings.join(wanted.hint("shuffle_hash"), ["doc", "at", "term"])
    ahead = Window.partitionBy("doc", "item", "shift").orderBy("item_at").rangeBetween(0, window - 1)
    return stored(found.withColumn("n", F.count(F.lit(1)).over(ahead)).filter("n = size").select("doc", "item", "item_id", "at", "size"))


def near_matches(index: DataFrame, words: DataFrame, n_words: int = NEAR_WORDS, span: int = NEAR_SPAN) -> DataFrame:
    """(doc, item, item_id, at) where an item's ``n_words`` rarest different words stand within ``span`` words, in any order."""
    distinct = _with_frequency(index, words).select("item", "item_id", "term", "postings").distinct()
    of_item = Window.partitionBy("item")
    ranked = distinct.withColumn("rank", F.row_number().over(of_item.orderBy("postings", "term"))).filter(F.col("rank") <= n_words)
    rarest = stored(ranked.withColumn("n", F.count(F.lit(1)).over(of_item)).drop("postings"))
    ahead = Window.partitionBy("doc", "item").orderBy("at").rangeBetween(0, span - 1)
    together = sum(F.max((F.col("rank") == i + 1).cast("int")).over(ahead) for i in range(n_words))
    found = index.filter("at > 0").select("doc", "at", "term").join(rarest, "term")
    return found.withColumn("together", together).filter("together = n").select("doc", "item", "item_id", "at")


def mark_contaminated(index: DataFrame, phrases: DataFrame, near: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside a phrase match), items (sorted ids found), n_near (items near)."""
    places = phrases.select("doc", F.explode(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("at")).distinct()
    hits = places.groupBy("doc").agg(F.count(F.lit(1)).alias("n_hit"))
    items = phrases.groupBy("doc").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    close = near.groupBy("doc").agg(F.countDistinct("item").alias("n_near"))
    docs = index.filter("at = 0").select("doc", "doc_id", F.col("n_words").cast("long").alias("n_words"))
    marked = docs.join(hits, "doc", "left").join(items, "doc", "left").join(close, "doc", "left")
    none = F.array().cast("array<string>")
    return marked.fillna(0, ["n_hit", "n_near"]).withColumn("items", F.coalesce("items", none)).drop("doc")
