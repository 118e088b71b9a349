r"""Group words with their likely misspellings.

Two words are near if one edit turns one into the other: a character put in,
left out or replaced.  They are found by turning words around.  A mark ends each
word; turned so that the edited character comes last, near words read the same up
to there::

    colour$  ->  r$colo|u     (its u is the edited character)
    colobr$  ->  r$colo|b     (replaced: the same start)
    color$   ->  r$colo|      (left out: it is the start, and nothing follows)

Once all rotations are sorted, each group with one start holds at most one word that
ends there, and one for each character that can follow, so groups are small.  A
scan gives every word the number of its near words and the most frequent of
them, without listing pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskframe.workspace import materialize

WORD = "[A-Za-zÀ-ÿ]++"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Ends a word; no word holds it.
MARK = "$"


def words_of(text: Column) -> Column:
    """Runs of Latin letters, with A to Z in lower case; null has none."""
    small = F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL)
    return F.regexp_extract_all(small, F.lit(WORD), F.lit(0))


def count_words(documents: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and how often it occurs, ``n``, in the arrays ``words`` of ``documents``; rare and short ones are left out."""
    return (
        documents.select(F.explode("words").alias("word")).filter(F.length("word") >= min_length)
        .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)
    )


def _rotations(counts: DataFrame) -> DataFrame:
    """Every start of a rotation that near words can share, with its ``word`` and ``n``.

    A rotation that is ``whole`` ends there; of the others one character was left out.
    Leaving out either of two equal neighbours gives one and the same word; ``counted``
    is true for the last of them only.
    """

    def start(before: Column, after: Column) -> Column:
        return F.concat(F.substr("word", after), F.lit(MARK), F.substr("word", F.lit(1), before))

    def without(i: Column) -> Column:
        differs = F.substr("word", i, F.lit(1)) != F.substr("word", i + 1, F.lit(1))
        return F.struct(start(i - 1, i + 1).alias("start"), F.lit(False).alias("whole"), differs.alias("counted"))

    def whole(i: Column) -> Column:
        return F.struct(start(i - 1, i).alias("start"), F.lit(True).alias("whole"), F.lit(False).alias("counted"))

    one_less = F.transform(F.sequence(F.lit(1), F.length("word")), without)
    all_of_it = F.transform(F.sequence(F.lit(1), F.length("word") + 1), whole)
    return counts.select("word", "n", F.inline(F.concat(one_less, all_of_it)))


def near_words(counts: DataFrame) -> DataFrame:
    """For each ``word`` of ``counts`` (word, n) that has near words: their number ``n_near`` and the most frequent.

    ``best`` has that word and its count, ``n``; of equally frequent ones it is the
    first in code-point order.
    """
    group = Window.partitionBy("start")
    by_count = group.orderBy(F.desc("n"), "word")
    # All words of a group are near each other, so the most frequent is the best for all but itself.
    member = F.struct((-F.col("n")).alias("less"), "word")
    scanned = _rotations(counts).select(
        "word", "whole", "counted",
        F.lead(member).over(by_count).alias("next"),
        F.first(member).over(by_count).alias("first"),
        F.row_number().over(by_count).alias("place"),
        F.count("*").over(group).alias("size"),
        F.max("whole").over(group).alias("has_whole"),
        F.sum(F.col("counted").cast("int")).over(group).alias("one_longer"),
    ).filter("size > 1")
    near = F.when(F.col("whole"), F.col("one_longer")).otherwise(
        F.col("size") - 1 - (F.col("has_whole") & ~F.col("counted")).cast("int"))
    best = F.when(F.col("place") == 1, F.col("next")).otherwise(F.col("first"))
    found = scanned.groupBy("word").agg(F.sum(near).alias("n_near"), F.min(best).alias("best"))
    return found.select("word", "n_near", F.struct(F.col("best.word").alias("word"), (-F.col("best.less")).alias("n")).alias("best"))


def _follow(forms: DataFrame, most_steps: int) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, in rounds that each double the steps taken."""
    links = materialize(forms.select("word", F.col("form").alias("root")), "spelling-links")
    for _ in range(math.ceil(math.log2(max(most_steps, 1)))):
        onward = links.toDF("at", "next")
        links = materialize(
            links.join(onward, F.col("root") == F.col("at"), "left").select("word", F.coalesce("next", "root").alias("root")),
            "spelling-links",
        )
    return links


def group_variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word of ``counts`` (word, n; each word once) with the word that it is likely a misspelling of.

    That is its ``form``: the most frequent near word, if it occurs at least ``ratio``
    (2 or more) times as often; ``form_n`` says how often.  Following forms to the last gives ``root``,
    the same for all variants of a word; a word without a form is its own.  ``n_near``
    is the number of near words.  Null words are left out.
    """
    counts = materialize(counts.filter(F.col("word").isNotNull()), "word-counts")
    near = near_words(counts)
    is_form = F.col("best.n") >= ratio * F.col("n")
    judged = materialize(
        counts.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, F.col("best.n")).alias("form_n")),
        "near-words",
    )
    # Each step multiplies the count by the ratio at least, which bounds a chain's length.
    most = counts.agg(F.max("n")).first()[0] or 1
    roots = _follow(judged.filter(F.col("form").isNotNull()), int(math.log(most, ratio)) + 1)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
