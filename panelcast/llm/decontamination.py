"""Removing benchmark passages from training documents.

Benchmark items are cut into windows of ten consecutive words, whose hashes are broadcast. Every window of every document is
looked up there, and the words of each hit are compared. Words are runs of ASCII letters, digits and
characters beyond ASCII; the case of A to Z does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus, settled
from panelcast.operators.joins import broadcast_if_small

WINDOW = 10
# Benchmark windows up to which they are broadcast; more of them are joined by a shuffle.
BROADCAST_WINDOWS = 500_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def filled(text: str | Column = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def words_of(text: str | Column = "text") -> Column:
    """The words of a text in lower case; null has none."""
    return F.array_remove(F.split(F.translate(filled(text), UPPER, LOWER), f"[{BETWEEN}]+"), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """((code, size, passage, members), (members, item)): each distinct window, and the items of each set of items.

    An item with fewer words than a window is one window. Windows that the same items hold share their
    ``members``, so a phrase common to many items is stored once. Items without an id have windows but no ``item``.
    """
    items = benchmark.select("item_id", words_of().alias("words")).where(F.size("words") > 0)
    items = items.withColumn("size", F.least(F.size("words"), F.lit(window)))
    starts = items.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    found = (starts.select("item_id", "size", F.slice("words", F.col("start"), F.col("size")).alias("passage"))
             .groupBy("size", "passage").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    found = settled(found.withColumn("members", F.sha2(F.array_join("items", ","), 256)))
    return (found.select(F.xxhash64("passage").alias("code"), "size", "passage", "members"),
            found.select("members", F.explode("items").alias("item")).distinct())


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text_hash, copies, n_words, hits, items) for each distinct pair of ``doc_id`` and ``text``.

    ``hits`` are the places of words, from 0, that lie in a benchmark window, and ``items`` the ids of the items that have
    such a window, as sorted strings. ``copies`` counts equal rows. A null text has no words.
    """
    windows, members = benchmark_windows(benchmark, window)
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect()) or [window]
    windows, _ = broadcast_if_small(windows, BROADCAST_WINDOWS)
    members, _ = broadcast_if_small(members, BROADCAST_WINDOWS)

    key = ["doc_id", "text_hash"]
    words = docs.select("doc_id", F.xxhash64(filled()).alias("text_hash"), words_of().alias("words"))
    places = words.withColumn("n_words", F.size("words")).withColumn("place", F.explode(F.sequence(F.lit(-1), F.col("n_words") - 1)))
    # Place -1 stands for the document itself, so that one without hits keeps its row.
    itself = F.col("place") < 0
    if len(sizes) > 1:
        places = places.withColumn("length", F.explode(F.when(itself, F.array(F.lit(0))).otherwise(F.array(*map(F.lit, sizes)))))
    else:
        places = places.withColumn("length", F.lit(sizes[0]))
    places = places.where(itself | (F.col("place") + F.col("length") <= F.col("n_words")))
    passage = F.slice("words", F.greatest("place", F.lit(0)) + 1, F.col("length"))
    looked_up = places.withColumn("own_code", F.when(itself, F.col("text_hash")).otherwise(F.xxhash64(passage)))
    # Written as a range, the comparison of words is no join key, so only the hash is looked up for each window.
    same = (F.col("own_code") == F.col("code")) & (F.col("place") >= 0) & passage.between(F.col("passage"), F.col("passage"))
    hit = F.col("code").isNotNull()
    found = (looked_up.join(windows, same, "left").where(hit | itself).groupBy(*key).agg(
        F.count_if(itself).alias("copies"), F.max("n_words").alias("n_words"),
        F.collect_set(F.when(hit, F.struct("place", "size"))).alias("windows"), F.collect_set("members").alias("members")))

    covered = F.flatten(F.transform("windows", lambda w: F.sequence(w["place"], w["place"] + w["size"] - 1)))
    found = found.select(*key, "copies", "n_words", F.array_distinct(covered).alias("hits"), F.explode_outer("members").alias("members"))
    return found.join(members, "members", "left").groupBy(*key).agg(
        F.first("copies").alias("copies"), F.first("n_words").alias("n_words"), F.first("hits").alias("hits"),
        F.array_sort(F.collect_set("item")).alias("items"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, window: int = WINDOW) -> DataFrame:
    """``docs`` without the words of benchmark passages, or without every document that holds one.

    A removed word takes along what stands between it and the word before. Other texts stay as they are, nulls included.
    """
    found = find_passages(docs, benchmark, window).where(F.size("hits") > 0).select("doc_id", "text_hash", "hits")
    hits, _ = broadcast_if_small(settled(found), BROADCAST_WINDOWS)
    same = F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.xxhash64(filled("d.text")) == F.col("h.text_hash"))
    if whole_documents:
        return docs.alias("d").join(hits.alias("h"), same, "left_anti")
    parts = F.regexp_extract_all("d.text", F.lit(f"[{BETWEEN}]*+[^{BETWEEN}]++"), F.lit(0))
    end = F.regexp_extract("d.text", f"[{BETWEEN}]*$", 0)
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("h.hits"))
    cleaned = F.concat(F.array_join(F.transform(kept, lambda place: F.get(parts, place)), ""), end)
    text = F.when(F.col("h.hits").isNull(), F.col("d.text")).otherwise(cleaned)
    return docs.alias("d").join(hits.alias("h"), same, "left").select(
        *[text.alias(name) if name == "text" else F.col(f"d.`{name}`") for name in docs.columns])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of words, of words in benchmark passages, and the items that these come from."""
    found = find_passages(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
