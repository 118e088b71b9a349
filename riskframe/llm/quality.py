"""Score documents for quality by pairwise ranking.

A Bradley-Terry model gives each document a strength, here a weighted sum of
text features, such that the better of two documents wins with the logistic of
the difference.  The weights come from pairs of a good and a bad labelled
document, by logistic loss on the pair's feature differences.  Strengths become
scores between 0 and 1 by a threshold: the quantile of the labelled documents'
strengths that splits them as the labels do.

Most features describe how a text is written.  One is learned: how much more common
the text's words and word endings are in good documents than in bad ones.  Words
are counted by hash, so what is learned has a fixed size.  A labelled document's own words
don't count as evidence for it; that comes from the other half of the labels.

No language, source or id is a feature.  All are computed by Spark expressions over
the whole text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.spans import let
from riskframe.operators.ordering import global_position
from riskframe.workspace import materialize

#: Share of characters of each kind, as regular expressions.
CHARACTER_KINDS = {
    "upper": r"\p{Lu}", "digit": "[0-9]", "stop": "[.]", "comma": "[,;:]", "shout": "[!?]",
    "symbol": r"[#$%&*|<>{}\[\]\\^~=_@+/-]", "line": "\n",
}
FEATURES = [*CHARACTER_KINDS, "length", "word_length", "distinct_words", "long_words", "distinct_lines", "familiar_words"]
#: Words and endings share this many places.
WORD_PLACES = 4096
#: Words rarer than this share of a text say little.
RARE_WORD = 1e-4
#: Hashed ids of labelled documents are marked among so many bits, 8 MB.
ID_BITS = 2**26


def word_places(word: Column) -> tuple[Column, Column]:
    """Where a word and its last three characters are counted, from 0."""
    return tuple(
        F.pmod(F.xxhash64(part, F.lit(kind)), F.lit(WORD_PLACES)).cast("int")
        for kind, part in (("word", word), ("ending", F.right(word, F.lit(3)))))


def packed_places(text: Column) -> Column:
    """Both places of every word of a text, in one int a word."""

    def pack(word: Column) -> Column:
        whole, ending = word_places(word)
        return whole * WORD_PLACES + ending

    return F.transform(F.split(F.lower(text), " "), pack)


def unpacked(places: Column) -> tuple[Column, Column]:
    return F.floor(places / WORD_PLACES).cast("int"), places % WORD_PLACES


def mean_evidence(words: Column, places: Callable[[Column], tuple[Column, Column]], evidence: list[float]) -> Column:
    """Mean evidence of ``words`` and their endings, which count at their ``places``."""
    # One text for all numbers, which Spark turns into an array before it runs anything.
    known = F.split(F.lit(",".join(map(str, evidence))), ",").cast("array<double>")

    def add(total: Column, word: Column) -> Column:
        return sum((F.get(known, place) for place in places(word)), total)

    return F.aggregate(words, F.lit(0.0), add) / F.size(words)


def familiar_words(text: Column, evidence: list[float]) -> Column:
    """Mean evidence of a text's words and their endings."""
    return let(F.split(F.lower(text), " "), lambda words: mean_evidence(words, word_places, evidence))


def learn_words(labelled: DataFrame) -> Callable[[tuple[int, ...]], list[float]]:
    """Evidence of every place by the halves of ``labelled`` (half, quality, places) to learn from.

    It is the logarithm of how much more of a good text than of a bad one falls there.
    """
    shares = (
        labelled.select("half", "quality", (1.0 / F.size("places")).alias("share"), "places")  # before the words are apart
        .select("half", "quality", "share", F.explode("places").alias("both"))
        .select("half", "quality", "share", F.explode(F.array(*unpacked(F.col("both")))).alias("place"))
        .groupBy("half", "quality", "place").agg(F.sum("share").alias("share")).collect()
    )  # at most four rows a place

    def evidence(halves: tuple[int, ...]) -> list[float]:
        found = {0: [0.0] * WORD_PLACES, 1: [0.0] * WORD_PLACES}
        for r in shares:
            if r["half"] in halves:
                found[r["quality"]][r["place"]] += r["share"]
        # Each text adds 1 for its words and 1 for their endings.
        bad, good = (sum(found[quality]) / 2 for quality in (0, 1))
        if not bad or not good:
            return [0.0] * WORD_PLACES
        return [log((g / good + RARE_WORD) / (b / bad + RARE_WORD)) for b, g in zip(found[0], found[1], strict=True)]

    return evidence


def written_features(text: Column) -> Column:
    """How a text is written, as an array of doubles: all features but the learned one."""
    size = F.length(text) + 1.0
    shares = [F.sqrt(F.regexp_count(text, F.lit(kind)) / size) for kind in CHARACTER_KINDS.values()]

    def of_words(words: Column) -> Column:
        n = F.size(words) + 0.0
        return F.array(
            *shares,
            F.log(size) / 10,
            F.log(size / n),
            F.size(F.array_distinct(words)) / n,
            F.size(F.filter(words, lambda w: F.length(w) > 12)) / n,
        )

    def of_lines(lines: Column) -> Column:
        return F.array(F.size(F.array_distinct(lines)) / (F.size(lines) + 0.0))

    return F.concat(let(F.split(text, " "), of_words), let(F.split(text, "\n"), of_lines))


@dataclass(frozen=True)
class QualityModel:
    weights: list[float]
    evidence: list[float]
    threshold: float
    score_at_threshold: float

    def features(self, text: Column) -> Column:
        """The features of a text; null counts as empty."""
        return let(F.coalesce(text, F.lit("")), lambda text: F.concat(
            written_features(text), F.array(familiar_words(text, self.evidence))))

    def strength(self, features: Column) -> Column:
        return sum((features[i] * w for i, w in enumerate(self.weights)), F.lit(0.0))

    def score(self, features: Column) -> Column:
        """Between 0 and 1; ``score_at_threshold`` for a document at the threshold."""
        odds = self.score_at_threshold / (1 - self.score_at_threshold)
        return 1 / (1 + F.exp(self.threshold - self.strength(features)) / odds)


def quantile(values: DataFrame, column: str, share: float, rows: int) -> float:
    """The exact quantile of ``column``, which has ``rows`` values, as a number between two of them if need be.

    Only the values near it, about a five-hundredth of all, come together in one task.
    """
    near = 0.001 + 1 / rows
    low, high = values.agg(F.percentile_approx(
        column, [max(0.0, share - near), min(1.0, share + near)], 10_000)).first()[0]
    below = values.filter(F.col(column) < low).count()
    inside = values.filter(F.col(column).between(low, high))
    others = inside.count() - 1
    return inside.agg(F.percentile(column, (share * (rows - 1) - below) / others if others else 0.0)).first()[0]


def likely_labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without most of those whose doc_id isn't in ``labels``.

    A bit stands for each hashed id, so what every task gets to know of the labels has a
    fixed size.  Ids are compared as texts.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(ID_BITS))
    marked = labels.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col("bits"), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (F.bitmap_bucket_number(place) == F.col("bucket")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return documents.join(F.broadcast(marked), found, "left_semi")


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, score_at_threshold: float = 0.3, pairs_per_document: int = 4,
) -> QualityModel:
    """Fit on all ``labels`` (doc_id, quality 0 or 1) of ``documents`` (doc_id, text).

    Other labels and ids that are null are left out.  With labels of one kind only
    there is nothing to rank: every document then gets the same score, above the
    threshold.
    """
    chosen = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    # Labels meet what is needed of a text, which is smaller than the text.
    text = F.coalesce("text", F.lit(""))
    read = likely_labelled(documents.select("doc_id", "text"), chosen).select(
        "doc_id", let(text, written_features).alias("written"), packed_places(text).alias("places"))
    texts = materialize(read.join(chosen, "doc_id").withColumn("half", half), "labels-texts")
    evidence = learn_words(texts)
    by_other_half = F.when(F.col("half") == 0, mean_evidence(F.col("places"), unpacked, evidence((1,)))).otherwise(
        mean_evidence(F.col("places"), unpacked, evidence((0,))))
    labelled = materialize(
        texts.select("doc_id", "quality", F.concat("written", F.array(by_other_half)).alias("features")), "labels-features")
    sizes = {r["quality"]: r["count"] for r in labelled.groupBy("quality").count().collect()}
    good, bad = sizes.get(1, 0), sizes.get(0, 0)
    if not good or not bad:
        return QualityModel([0.0] * len(FEATURES), evidence(()), -1.0, score_at_threshold)

    # Documents meet in draws.  Each kind is dealt out in turn, in the order of a hash, so that
    # every draw has a few of the rarer kind and every document meets some of the other.
    draws = max(1, min(good, bad) // pairs_per_document)
    dealt = global_position(labelled.withColumn("order", F.xxhash64("doc_id", F.lit("draw"))), ["quality", "order", "doc_id"])
    drawn = dealt.withColumn("draw", F.col("seq") % draws)
    better = drawn.filter("quality = 1").select("draw", "doc_id", F.col("features").alias("better"))
    worse = drawn.filter("quality = 0").select("draw", F.col("features").alias("worse"))
    # The first of a pair wins in half of the pairs, so that both outcomes occur.
    first_wins = F.pmod(F.xxhash64("doc_id", "worse"), F.lit(2))
    sign = first_wins * 2 - 1
    pairs = better.join(worse, "draw").select(
        first_wins.cast("double").alias("label"),
        array_to_vector(F.zip_with("better", "worse", lambda b, w: (b - w) * sign)).alias("features"),
    )
    parts = max(8, max(good, bad) * pairs_per_document // 500_000)
    fitted = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=50).fit(pairs.coalesce(parts))
    model = QualityModel([float(w) for w in fitted.coefficients], evidence((0, 1)), 0.0, score_at_threshold)
    strengths = labelled.select(model.strength(F.col("features")).alias("strength"))
    return replace(model, threshold=float(quantile(strengths, "strength", bad / (good + bad), good + bad)))


def score_documents(documents: DataFrame, model: QualityModel, name: str = "quality_score") -> DataFrame:
    """``documents`` with the score as last column; empty and null texts get one too.

    Where the documents have a column ``name`` already, that one stays as it is, and the
    score's name ends in as many underscores as it takes to differ.
    """
    taken = {column.lower() for column in documents.columns}
    while name.lower() in taken:
        name += "_"
    return documents.select("*", model.score(model.features(F.col("text"))).alias(name))
