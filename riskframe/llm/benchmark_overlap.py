"""Find passages of benchmark items in documents, so that models are not trained on their tests.

A document is searched in windows of as many words as an item has.  Each window and
item gets a 64-bit fingerprint (SimHash: each word votes on every bit), which differs
in few bits if most words are the same.  Cut into one block more than the bits that
may differ, two such fingerprints have an equal block, so an item's blocks are an
index to all windows within that radius.  These are then compared exactly, by the
weighted similarity of their word shingles.

Windows are laid only where they can be similar enough.  One as similar as asked
shares most of the item's shingles, so it holds at least one of any few of them.
Those with the longest words are chosen, as long words are rare, and all windows
that hold one are tried.

All work is done by Spark expressions and joins.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.workspace import materialize

SHINGLE = 5
BITS = 64
#: Similar passages can differ in many bits: of 0.8 and more, all in the tests lie within this radius.
RADIUS = 24


def words_of(text: Column) -> Column:
    """Words in lower case; all but letters and digits separates them.  Null has none."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    return F.split(F.trim(plain), " ")


def shingles(words: Column) -> Column:
    """Hashes of every run of five words; fewer words are one run, which matches no item."""
    last = F.greatest(F.size(words) - SHINGLE + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))


def fingerprint(words: Column) -> Column:
    """A bit is set if it is set in the hashes of more than half of the words."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def vote(fingerprint: Column, bit: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
        return fingerprint.bitwiseOR(F.when(ones * 2 > F.size(words), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"), vote)


def blocks(fingerprint: Column, radius: int) -> Column:
    """The fingerprint cut into ``radius`` + 1 blocks, each numbered; within the radius, two fingerprints share one."""
    cuts = [i * BITS // (radius + 1) for i in range(radius + 2)]
    return F.array(*(
        F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << high - low) - 1)) + F.lit(i << 32)
        for i, (low, high) in enumerate(pairwise(cuts))))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of shingle arrays: a shingle weighs as often as it occurs."""

    def count(values: Column, value: Column) -> Column:
        return F.size(F.filter(values, lambda x: x == value))

    shared = F.array_intersect(a, b)
    # If a repeats no shingle, each shared one weighs 1.
    both = F.when(F.size(F.array_distinct(a)) == F.size(a), F.size(shared)).otherwise(
        F.aggregate(shared, F.lit(0), lambda n, s: n + F.least(count(a, s), count(b, s))))
    return both / (F.size(a) + F.size(b) - both)


def _anchors(items: DataFrame, threshold: float) -> DataFrame:
    """Shingles of each item of which a similar window holds at least one.

    A window that holds none of these misses more weight than the threshold allows.
    ``word`` is the longest word of the shingle, ``in_shingle`` its place there, and
    ``in_item`` the shingle's place in the item.
    """
    enough = F.floor(F.size("item_shingles") * (1 - threshold) + 1e-9).cast("int") + 1

    def anchor(shingle: Column, i: Column) -> Column:
        run = F.slice("item_words", i + 1, SHINGLE)
        longest = F.array_max(F.transform(run, lambda w, k: F.struct(F.length(w).alias("length"), w.alias("word"), k.alias("k"))))
        return F.struct(
            (-longest["length"]).alias("rarity"), longest["word"].alias("word"),
            i.alias("in_item"), longest["k"].alias("in_shingle"), shingle.alias("shingle"))

    chosen = F.slice(F.array_sort(F.transform("item_shingles", anchor)), 1, enough)
    return items.select("item_key", "length", F.inline(chosen)).drop("rarity").distinct()


def _places(held: DataFrame, anchors: DataFrame, most_broadcast: int) -> DataFrame:
    """Where documents hold anchors of an item: ``doc_id``, ``item_key``, ``length`` and ``hits`` (first, in_item).

    Few anchors are sent to all tasks, which then look at the words around an
    anchor's word only.  Otherwise all shingles of the documents are joined to them.
    """
    if anchors.count() <= most_broadcast:
        found = held.select("doc_id", "words", F.posexplode("words").alias("at", "word")).join(F.broadcast(anchors), "word")
        found = found.withColumn("first", F.col("at") - F.col("in_shingle"))
        run = F.slice("words", F.greatest("first", F.lit(0)) + 1, SHINGLE)
        found = found.filter(F.xxhash64(run) == F.col("shingle"))
    else:
        found = held.select("doc_id", F.posexplode(shingles(F.col("words"))).alias("first", "shingle")).join(anchors, "shingle")
    return found.groupBy("doc_id", "item_key", "length").agg(F.collect_set(F.struct("first", "in_item")).alias("hits"))


def _windows(held: DataFrame, places: DataFrame) -> DataFrame:
    """Every window that holds an anchor of an item, or the first that equals the item, as nothing is more similar."""
    last = F.greatest(F.size("words") - F.col("length"), F.lit(0))

    def window(start: Column) -> Column:
        return F.slice("words", start + 1, F.col("length"))

    aligned = F.transform("hits", lambda hit: F.greatest(F.least(hit["first"] - hit["in_item"], last), F.lit(0)))
    equal = F.array_min(F.filter(aligned, lambda start: F.xxhash64(window(start)) == F.col("item_key")))
    around = F.flatten(F.transform("hits", lambda hit: F.sequence(
        F.greatest(F.least(hit["first"] + SHINGLE - F.col("length"), last), F.lit(0)), F.least(hit["first"], last))))
    starts = F.when(F.col("equal").isNotNull(), F.array("equal")).otherwise(F.array_distinct(around))
    return held.join(places, "doc_id").withColumn("equal", equal).withColumn("start", F.explode(starts)).select(
        "doc_id", "item_key", "length", "start", window(F.col("start")).alias("window"))


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, radius: int = RADIUS, most_broadcast: int = 200_000
) -> DataFrame:
    """Passages of ``documents`` (doc_id, text) that are much like an item of ``benchmark`` (item_id, text).

    Returns doc_id, item_id, the passage's first word (from 0), its number of
    words, the number of bits by which the fingerprints differ (at most ``radius``), and
    the similarity: the best passage for each document and item, the first of equal
    ones.  Items of fewer than five words say too little to be recognised and match
    nothing; nor do documents without an id.
    """
    words = words_of(F.col("text"))
    items = benchmark.select("item_id", words.alias("item_words")).filter(F.size("item_words") >= SHINGLE)
    items = materialize(items.select(
        "item_id", F.xxhash64("item_words").alias("item_key"), "item_words", F.size("item_words").alias("length"),
        shingles(F.col("item_words")).alias("item_shingles"), fingerprint(F.col("item_words")).alias("item_print"),
    ).withColumn("item_blocks", blocks(F.col("item_print"), radius)), "benchmark-items")
    anchors = materialize(_anchors(items, threshold), "benchmark-anchors")

    held = documents.filter(F.col("doc_id").isNotNull()).select("doc_id", words.alias("words"))
    places = materialize(_places(held, anchors, most_broadcast), "window-places")
    windows = _windows(held, places).withColumn("print", fingerprint(F.col("window")))
    # Written once: its fingerprints are used several times.
    windows = materialize(windows, "document-windows").withColumn("blocks", blocks(F.col("print"), radius))
    near = windows.join(items.drop("item_words"), ["item_key", "length"]).filter(
        F.arrays_overlap("blocks", "item_blocks")
    ).withColumn("bits", F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))).filter(F.col("bits") <= radius)
    pairs = near.withColumn("similarity", similarity(shingles(F.col("window")), F.col("item_shingles"))).filter(
        F.col("similarity") >= threshold)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("first"), "length", "bits")).alias("best")
    return pairs.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.first")).alias("start"), "best.length", "best.bits", "best.similarity")


def remove_overlapping(documents: DataFrame, benchmark: DataFrame, **limits: float) -> DataFrame:
    """``documents`` without those that hold a passage of the benchmark."""
    leaked = materialize(find_overlaps(documents, benchmark, **limits).select("doc_id").distinct(), "leaked-documents")
    return documents.join(leaked, "doc_id", "left_anti").select(documents.columns)
