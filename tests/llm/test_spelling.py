"""Near words and their forms against a search through all possible edits."""

import random

from pyspark.sql import functions as F

from riskframe.llm.spelling import count_words, group_variants, words_of


def variants(n: dict[str, int]) -> dict[str, tuple]:
    signs, form, near = set("".join(n)), {}, {}
    for w in n:
        left_out = {w[:i] + w[i + 1:] for i in range(len(w))}
        put_in = {w[:i] + a + w[i:] for i in range(len(w) + 1) for a in signs}
        replaced = {w[:i] + a + w[i + 1:] for i in range(len(w)) for a in signs}
        near[w] = ((left_out | put_in | replaced) & n.keys()) - {w}
        best = min(near[w], key=lambda v: (-n[v], v), default=w)
        if n[best] >= 10 * n[w]:
            form[w] = best

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


def test_near_words_match_brute_force(spark):
    rng = random.Random(8)
    # Few letters, so that words are often near and letters often repeat.
    words = {"".join(rng.choices("abü", k=rng.randint(1, 7))) for _ in range(900)}
    n = {w: int(10 ** rng.uniform(0, 5)) for w in words}
    table = spark.createDataFrame([*n.items(), (None, 5)], "word string, n long")
    found = {r.word: tuple(r)[1:] for r in group_variants(table).collect()}
    assert found == variants(n)
    assert group_variants(table.limit(0)).count() == 0


def test_chains_lead_to_their_last_word(spark):
    n = {"a" * (12 - i): 10 ** i for i in range(11)}
    found = group_variants(spark.createDataFrame(list(n.items()), "word string, n long")).collect()
    assert {r.root for r in found} == {"aa"}


def test_words_are_counted_over_all_documents(spark):
    rows = [("Ärger ÄRGER ärger naïve-Naïve x1naïve",), (None,), ("",), ("naïve " * 1000,), ("İstanbul",)]
    table = spark.createDataFrame(rows, "text string").select(words_of(F.col("text")).alias("words"))
    found = {r.word: r.n for r in count_words(table, min_length=5, min_count=1).collect()}
    # Only A to Z are put in lower case, so the first two are one word.
    assert found == {"Ärger": 2, "ärger": 1, "naïve": 1003, "stanbul": 1}
