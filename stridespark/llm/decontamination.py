"""Search for benchmark passages in a corpus through a positional inverted index.

Every window of ten consecutive benchmark words is looked up by its two rarest
words. Postings (word, document, position) are stored for those words only. A
posting's position less the word's place in the benchmark text is the place
where that text would begin in the document; lists adjusted in this way are
intersected, which leaves few places. There the whole window is compared.

All steps are DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stridespark.llm.common import read_table, stored

#: Runs of digits, letters a-z and all that is not ASCII, in lower-cased text.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
#: Positions that the two rarest words of a proximity match may stray from each other.
SLACK = 3
#: Distinct benchmark words up to which a list of them is sent to every executor.
BROADCAST_WORDS = 500_000
#: Groups that documents fall into by a hash of their id. At most so many numbers are sent to every executor.
DOC_GROUPS = 1_000_000


def words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; null has none."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _sent_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast a stored list of words if it is short enough; otherwise the planner joins by shuffle."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_WORDS else rows


def benchmark_items(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(item, item_ids, words)`` of each distinct word sequence; items without words are left out."""
    items = benchmark.select(F.col(id_col).alias("item_id"), words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    grouped = items.groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
    return grouped.select(F.sha2(F.array_join("words", " "), 256).alias("item"), "item_ids", "words")


def rarest_words(items: DataFrame, docs: DataFrame, text_col: str, window: int) -> DataFrame:
    """``items`` with ``windows``: start, length and the places of the two rarest words of each.

    Rarity is the count over all documents. A window with a word that no document
    holds can't occur and is left out, and so are items without windows.
    """
    terms = items.select("item", F.posexplode("words").alias("place", "word"))
    vocabulary = stored(terms.select("word").distinct())
    corpus = docs.select(F.explode(words(F.col(text_col))).alias("word"))
    counts = corpus.join(_sent_if_small(vocabulary), "word").groupBy("word").agg(F.count("*").alias("n"))
    ranked = (
        terms.join(counts, "word", "left")
        .groupBy("item")
        .agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("n", F.lit(0)).alias("n")))).alias("ranks"))
        .withColumn("ranks", F.transform("ranks", lambda r: F.struct(r.n.alias("n"), r.place.alias("place"))))
    )
    length = F.least(F.size("words"), F.lit(window))

    def of_window(start: Column) -> Column:
        rare = F.array_sort(F.slice("ranks", start + 1, length))
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            rare[0].n.alias("n"),
            rare[0].place.alias("first"),
            F.coalesce(F.get(rare, F.lit(1)).place, rare[0].place).alias("second"),
        )

    starts = F.sequence(F.lit(0), F.size("words") - length)
    windows = F.filter(F.transform(starts, of_window), lambda w: w.n > 0)
    return items.join(ranked, "item").withColumn("windows", windows).drop("ranks").where(F.size("windows") > 0)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    doc_text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    slack: int = SLACK,
) -> DataFrame:
    """Where benchmark texts occur in documents, a row for each document.

    Columns: ``<doc_id>``; ``n_words``; ``hits``, the distinct positions of words
    inside an exact occurrence of a window; ``items``, the ids whose windows occur,
    sorted as strings; ``near_items``, those of items of which the two rarest words
    of a window stand within ``slack`` words of their distance there, exact matches
    included. A benchmark text shorter than the window counts as one window.

    Null and empty texts have no words. Rows of ``docs`` without an id are returned
    without matches. Null item ids count as hits but name no item.
    """
    items = rarest_words(benchmark_items(benchmark, item_id, item_text), docs, doc_text, window)
    # From here on a number stands for an item, as every posting carries it.
    items = stored(items.withColumn("item", F.monotonically_increasing_id()))
    anchors = items.select("item", F.explode("windows").alias("w")).select("item", F.explode(F.array("w.first", "w.second")).alias("place"))
    anchors = anchors.distinct().join(items, "item").select("item", "place", F.get("words", F.col("place")).alias("word"))
    anchors = stored(anchors)
    known = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc"), F.posexplode(words(F.col(doc_text))).alias("position", "word"))
    postings = stored(known.join(_sent_if_small(stored(anchors.select("word").distinct())), "word"))

    begins = postings.join(anchors, "word").select("doc", "item", (F.col("position") - F.col("place")).alias("begin"), "place")
    # Serves the grouping and the window. A set number of partitions isn't merged by size, so no task gets many postings.
    begins = begins.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc", "item")
    close = Window.partitionBy("doc", "item").orderBy("begin").rangeBetween(-slack, slack)
    windows = items.select("item", "item_ids", "words", "windows")
    placed = (
        begins.groupBy("doc", "item", "begin")
        .agg(F.collect_set("place").alias("places"))
        .withColumn("around", F.flatten(F.collect_list("places").over(close)))
        .join(windows, "item")
    )

    def held(places: str):
        return lambda w: F.array_contains(places, w.first) & F.array_contains(places, w.second)

    found = placed.where(F.exists("windows", held("around"))).select(
        "doc", F.struct("begin", "item_ids", "words", F.filter("windows", held("places")).alias("windows")).alias("place")
    )
    places = stored(found.groupBy("doc").agg(F.collect_list("place").alias("places")))

    # Only words of documents in a group with a place cross the shuffle.
    def group(doc: Column) -> Column:
        return F.pmod(F.xxhash64(doc), F.lit(DOC_GROUPS))

    placed_groups = places.select(group(F.col("doc")).alias("group"), F.lit(True).alias("placed")).distinct()
    texts = docs.select(F.col(doc_id).alias("doc"), group(F.col(doc_id)).alias("group"), words(F.col(doc_text)).alias("doc_words"))
    counted = texts.join(F.broadcast(placed_groups), "group", "left").select(
        "doc", F.size("doc_words").cast("long").alias("n_words"), F.when(F.col("placed"), F.col("doc_words")).alias("doc_words")
    )
    joined = counted.join(places.hint("merge"), "doc", "left").withColumnRenamed("doc", doc_id)

    def exact(place: Column) -> Column:
        same = F.filter(
            place.windows,
            lambda w: (place.begin + w.start >= 0)
            & (F.slice("doc_words", F.greatest(place.begin + w.start, F.lit(0)) + 1, w.length) == F.slice(place.words, w.start + 1, w.length)),
        )
        return F.struct(place.begin.alias("begin"), place.item_ids.alias("item_ids"), same.alias("windows"))

    def spans(place: Column) -> Column:
        return F.flatten(F.transform(place.windows, lambda w: F.sequence(place.begin + w.start, place.begin + w.start + w.length - 1)))

    def ids(places: Column) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.transform(places, lambda p: p.item_ids)).cast("array<string>")))

    none = F.array()
    matches = joined.withColumn("exact", F.filter(F.transform("places", exact), lambda p: F.size(p.windows) > 0))
    return matches.select(
        doc_id,
        "n_words",
        F.coalesce(F.array_distinct(F.flatten(F.transform("exact", spans))), none.cast("array<int>")).alias("hits"),
        F.coalesce(ids(F.col("exact")), none.cast("array<string>")).alias("items"),
        F.coalesce(ids(F.col("places")), none.cast("array<string>")).alias("near_items"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and of which items."""
    matches = benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return matches.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
