r"""Find and hide personal data, and the words that give it away.

Identifiers (mail and network addresses, payment cards, phone numbers) have
fixed forms.  Other words can reveal them: if a word occurs almost only beside
one person's address, it tells a reader whose address was hidden.  How much a
word tells of an identifier is their pointwise mutual information, estimated
from all documents; what is there to tell is the identifier's own information::

    disclosure = log(p(both) / (p(word) p(identifier))) / -log(p(identifier))

It is 1 if the word never occurs without the identifier.  Words above one
limit are generalised and words above a higher one removed, in every document.

All work is done by Spark expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.spans import Pattern, as_text, count_kind, find_all, find_spans
from riskframe.workspace import materialize


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(card: Column) -> Column:
    """From the right, every second digit counts double, less 9 if over 9; the sum ends in 0."""
    padded = F.lpad(_digits(card), 20, "0")
    doubled = F.translate(F.regexp_replace(padded, "(.)(.)", "$1"), "0123456789", "0246813579")
    plain = F.regexp_replace(padded, "(.)(.)", "$2")
    digits = F.split(F.concat(doubled, plain), "")
    return F.aggregate(digits, F.lit(0), lambda total, d: total + F.coalesce(d.try_cast("int"), F.lit(0))) % 10 == 0


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_LOCAL = "[A-Za-z0-9._%+-]"

IDENTIFIERS = [
    # A search starts where a run of characters starts or the last match ended: from within
    # the run it could only find what it finds from there.
    Pattern("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Pattern(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda ip: ip.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    ),
    Pattern(
        "card", "[0-9](?:[ -]?[0-9]){13,}+",
        lambda card: (F.length(_digits(card)) <= 19) & _passes_luhn(card),
    ),
    Pattern(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]",
        lambda phone: F.length(_digits(phone)).between(10, 15),
    ),
]
WORD = r"\p{L}{3,}+"


#: What the method does with a disclosing word, and the kind of its spans.
HINT, CLUE = "hint", "clue"


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def _beside(text: Column, span: Column, reach: int) -> Column:
    """Whole words within ``reach`` characters on either side of a span, in its line.

    One more character is read on each side: if it is a letter, it takes the rest of its cut word with it.
    """
    start = F.greatest(span["start"] - reach - 1, F.lit(0))
    before = F.substring(text, start + 1, span["start"] - start)
    before = F.when(span["start"] > reach, F.regexp_replace(before, r"^\p{L}+", "")).otherwise(before)
    after = F.substring(text, span["end"] + 1, F.lit(reach + 1))
    after = F.when(F.length(after) > reach, F.regexp_replace(after, r"\p{L}+\z", "")).otherwise(after)
    return _words(F.concat(F.substring_index(before, "\n", -1), F.lit(" "), F.substring_index(after, "\n", 1)))


def disclosing_words(
    documents: DataFrame, reach: int = 60, min_texts: int = 3, generalise: float = 0.9, remove: float = 0.99
) -> DataFrame:
    """Words that reveal an identifier: ``word``, ``disclosure`` and ``kind``.

    A word counts as evidence only if it stands within ``reach`` characters of
    the identifier in ``min_texts`` different texts: a word seen once always
    seems to reveal what it was seen with.  The kind is hint for words above the
    limit ``generalise`` and clue for those above ``remove``.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    total = texts.count()

    def known(span: Column) -> Column:
        return F.xxhash64(span["kind"], F.lower(span["value"]))

    def pairs(span: Column) -> Column:
        return F.transform(
            _beside(F.col("text"), span, reach),
            lambda word: F.struct(known(span).alias("identifier"), word.alias("word")),
        )

    evidence = materialize(
        texts.withColumn("spans", find_all(F.col("text"), IDENTIFIERS)).filter(F.size("spans") > 0).select(
            F.xxhash64("text").alias("copy_of"),
            F.array_distinct(F.transform("spans", known)).alias("identifiers"),
            F.array_distinct(F.flatten(F.transform("spans", pairs))).alias("pairs"),
        ),
        "identifier-evidence",
    )
    beside = (
        evidence.select("copy_of", F.inline("pairs"))
        .groupBy("identifier", "word", "copy_of").agg(F.count("*").alias("documents"))
        .groupBy("identifier", "word").agg(F.count("*").alias("texts"), F.sum("documents").alias("both"))
        .filter(F.col("texts") >= min_texts)
    )
    with_identifier = evidence.select(F.explode("identifiers").alias("identifier")).groupBy("identifier").agg(
        F.count("*").alias("with_identifier"))
    beside = materialize(beside.join(with_identifier, "identifier"), "words-beside")
    with_word = texts.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(
        F.count("*").alias("with_word"))
    told = F.log(F.col("both") * total / (F.col("with_word") * F.col("with_identifier")))
    to_tell = F.log(F.lit(total) / F.col("with_identifier"))
    return (
        beside.join(with_word, "word").filter(F.col("with_identifier") < total)
        .groupBy("word").agg(F.max(told / to_tell).alias("disclosure"))
        .filter(F.col("disclosure") >= generalise)
        .withColumn("kind", F.when(F.col("disclosure") >= remove, CLUE).otherwise(HINT))
    )


def find_private_data(documents: DataFrame, **limits: float) -> DataFrame:
    """Each document as struct ``row``, its ``text`` (null: empty) and its ``spans``.

    Spans of fixed form come first in a place, then hints and clues, which may
    overlap them.  Identical texts get identical spans, whatever their ids.
    """
    disclosing = materialize(disclosing_words(documents, **limits), "disclosing-words")
    text = F.coalesce("text", F.lit(""))
    held = (
        documents.select(F.xxhash64(text).alias("copy_of"), F.explode(_words(text)).alias("word"))
        .join(disclosing.select("word", "kind"), "word")
        .groupBy("copy_of").agg(*(
            F.collect_set(F.when(F.col("kind") == kind, F.col("word"))).alias(kind) for kind in (HINT, CLUE)
        ))
    )
    found = documents.select(F.struct("*").alias("row"), text.alias("text"), F.xxhash64(text).alias("copy_of"))

    def holds(kind: str) -> Pattern:
        return Pattern(kind, WORD, lambda word: F.array_contains(kind, F.lower(word)))

    fixed = find_all(F.col("text"), IDENTIFIERS)
    return found.withColumn("fixed", fixed).join(materialize(held, "words-held"), "copy_of", "left").select(
        "row", "text",
        F.when(F.col(HINT).isNull(), F.col("fixed")).otherwise(F.array_sort(F.concat(
            "fixed", *(find_spans(F.col("text"), holds(kind), len(IDENTIFIERS) + i) for i, kind in enumerate((HINT, CLUE)))
        ))).alias("spans"),
    )


def hide_private_data(documents: DataFrame, **limits: float) -> DataFrame:
    """``documents`` with identifiers replaced by their kind, hints by ``[WORD]`` and clues removed.

    Texts without any of them, and null texts, stay as they are.
    """

    def hide(state: Column, span: Column) -> Column:
        mark = F.when(span["kind"] == CLUE, "").when(span["kind"] == HINT, "[WORD]").otherwise(
            F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        before = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            # A span that begins inside the last one is already hidden as far as that reaches.
            F.when(span["start"] < state["at"], state["parts"])
            .otherwise(F.concat(state["parts"], F.array(before, mark))).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    hidden = F.aggregate("spans", start, hide, lambda state: F.array_join(
        F.concat(state["parts"], F.array(F.substring(F.col("text"), state["at"] + 1, F.length("text")))), ""))
    text = F.when(F.size("spans") > 0, hidden).otherwise(F.col("row.text"))
    return find_private_data(documents, **limits).select(
        F.col("row").withField("text", text).alias("row")).select("row.*")


def private_data_report(documents: DataFrame, **limits: float) -> DataFrame:
    """Per document: how many identifiers of each kind, a digest of their places, and all spans."""
    kinds = [p.kind for p in IDENTIFIERS]
    fixed = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return find_private_data(documents, **limits).select(
        F.col("row.doc_id").alias("doc_id"),
        *(count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(as_text(fixed), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )
