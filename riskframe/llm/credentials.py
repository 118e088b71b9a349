r"""Find leaked credentials, including those that only their surroundings give away.

Some secrets have a telling form: a value assigned to a name like password, an
access identifier, a long hexadecimal string.  A random-looking string alone
is weak evidence; most are harmless.  But a credential is used in parts: an
access identifier, a secret, an endpoint to use them at.  A weak candidate is
reported only if a complementary part stands close by.

Each access identifier and endpoint opens a scope that reaches a number of
characters to both sides; a weak candidate that overlaps a scope is reported.
One pass over the parts of a text in their order finds these, however long a
candidate is and however many parts a text holds.  All work is done by Spark
expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskframe.llm.spans import PLACE, Pattern, as_text, count_kind, find_all, places
from riskframe.workspace import materialize

STRONG = [
    Pattern(
        "assign",
        "(?i:password|passwd|secret|token|api_?key)[\"']?+\\x20*+[:=]\\x20*+[\"']?+[A-Za-z0-9+/_.=-]++",
        # The value is what follows the name, the first sign and what may stand around it.
        lambda found: F.length(F.regexp_extract(
            found, "^[A-Za-z_]+[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)$", 1)) >= 6,
    ),
    Pattern("access", "AKIA[A-Z0-9]++", lambda found: F.length(found) >= 20),
    Pattern("hex", "[0-9a-f]{24,}+"),
]
ENDPOINT = Pattern("endpoint", r"(?i:https?|ftp|jdbc:[a-z]++|postgres|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]++")
#: Random-looking strings: 20 or more characters with a digit, a small and a capital letter.
WEAK = Pattern(
    "weak", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+",
    lambda found: found.rlike("[0-9]") & found.rlike("[a-z]") & found.rlike("[A-Z]"),
)


def linked_candidates(parts: DataFrame, reach: int) -> DataFrame:
    """Weak candidates of ``parts`` (copy_of, span) that overlap a scope of their text, once each."""
    weak = F.col("span.kind") == WEAK.kind
    opens = F.col("span.kind").isin("access", "endpoint")
    # Of the scopes that begin before a candidate ends, one overlaps it if the farthest reaches its start.
    at = F.when(opens, F.col("span.start") - reach).otherwise(F.col("span.end"))
    so_far = Window.partitionBy("copy_of").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        parts.filter(weak | opens).withColumn("at", at)
        .withColumn("farthest", F.max(F.when(opens, F.col("span.end") + reach)).over(so_far))
        .filter(weak & (F.col("farthest") >= F.col("span.start"))).select("copy_of", "span")
    )


def find_credentials(documents: DataFrame, reach: int = 200) -> DataFrame:
    """Each document as struct ``row`` and its ``spans``; null texts count as empty.

    Identical texts get identical spans, whatever their ids.
    """
    text = F.coalesce("text", F.lit(""))
    strong_kinds = [p.kind for p in STRONG]
    found = materialize(
        documents.select(
            F.struct(*(c for c in documents.columns if c != "text")).alias("row"),
            F.xxhash64(text).alias("copy_of"), places(find_all(text, [*STRONG, WEAK, ENDPOINT])).alias("all_spans"),
        ),
        "credential-parts",
    )
    texts = found.filter(F.exists("all_spans", lambda s: s["kind"] == WEAK.kind)).groupBy("copy_of").agg(
        F.first("all_spans").alias("all_spans"))
    parts = materialize(texts.select("copy_of", F.explode("all_spans").alias("span")), "credential-texts")
    linked = linked_candidates(parts, reach).groupBy("copy_of").agg(F.collect_list("span").alias("linked"))
    strong = F.filter("all_spans", lambda s: s["kind"].isin(*strong_kinds))
    return found.join(materialize(linked, "linked-credentials"), "copy_of", "left").select(
        "row", F.array_sort(F.concat(strong, F.coalesce("linked", F.array().cast(f"array<{PLACE}>")))).alias("spans"))


def credential_report(documents: DataFrame, reach: int = 200) -> DataFrame:
    """Per document: how many strong finds of each kind, a digest of their places, and all spans."""
    kinds = [p.kind for p in STRONG]
    strong = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return find_credentials(documents.select("doc_id", "text"), reach).select(
        F.col("row.doc_id").alias("doc_id"),
        *(count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(as_text(strong), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )
