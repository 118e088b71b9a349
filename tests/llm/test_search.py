"""Searches and joins against brute force over small tables."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from riskframe.llm.benchmark_overlap import find_overlaps, remove_overlapping
from riskframe.llm.components import connected_groups
from riskframe.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from riskframe.llm.vector_search import integer_vectors, top_products

RNG = np.random.default_rng(11)
WORDS = [f"{a}{b}" for a in ("al", "be", "co", "du", "em") for b in ("ran", "sil", "tor", "vex", "wim", "zon")]


def text(n: int) -> list[str]:
    return [str(w) for w in RNG.choice(WORDS, n)]


def test_vectors_match_brute_force(spark):
    values = np.repeat(RNG.normal(size=(60, 6)), 5, axis=0)  # ties: each vector five times
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    odd = [(1000, None), (1020, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1040, [float("nan")] * 6), (1060, [float("inf")] * 6), (1080, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = top_products(integer_vectors(table), F.col("vec_id") % 20 == 0, k=7, block_rows=40, query_rows=4)
    whole = np.floor(64 * values).astype(int)
    want = set()
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        want |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == want
    assert top_products(integer_vectors(table.limit(0)), F.col("vec_id") % 20 == 0).count() == 0


def test_long_vectors_are_ordered_exactly(spark):
    # Products of up to 2^61, of which many differ in their last digits only.
    whole = RNG.integers(2**27, 2**27 + 40, size=(200, 8)) * 2
    table = spark.createDataFrame([(i, [x / 64 for x in v]) for i, v in enumerate(whole.tolist())], "vec_id long, embedding array<double>")
    want = set()
    for q in range(0, 200, 20):
        scores = [sum(a * b for a, b in zip(v, whole[q].tolist(), strict=True)) for v in whole.tolist()]
        best = sorted((i for i in range(200) if i != q), key=lambda i: (-scores[i], i))[:5]
        want |= {(q, rank + 1, i, scores[i]) for rank, i in enumerate(best)}
    found = top_products(integer_vectors(table), F.col("vec_id") % 20 == 0, k=5, block_rows=60)
    assert {tuple(r) for r in found.collect()} == want


def test_chains_and_stars_are_connected(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    groups = {r.node: r.group for r in connected_groups(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert groups == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 160)}


def test_near_duplicates_match_brute_force(spark):
    rows, base = [], text(80)
    for i in range(40):
        changed = list(base)
        changed[int(RNG.integers(80))] = f"new{i}"
        rows.append((i, " ".join(changed)))
    rows += [(100 + i, " ".join(text(60))) for i in range(30)]
    rows += [(200, rows[45][1]), (201, rows[45][1].upper() + "!"), (202, None), (203, ""), (204, "one two"), (205, "One, two"), (None, "x")]
    sets = {i: {tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} if (w := "".join(
        c if c.isalnum() else " " for c in (t or "").lower()).split()) else set() for i, t in rows if i is not None}

    def similar(a: set, b: set) -> bool:
        return a == b or bool(a | b) and len(a & b) >= 0.8 * len(a | b)

    links = {i: sum(similar(s, t) for j, t in sets.items() if j != i) for i, s in sets.items()}
    table = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, unit string")
    for small in (2048, 8):
        found = {r.doc_id: r for r in group_near_duplicates(table, small=small, block_rows=16).collect()}
        assert {i: r.n_links for i, r in found.items()} == links
        assert {found[i].class_id for i in (105, 200, 201)} == {105}
    kept = [r.doc_id for r in drop_near_duplicates(table).collect()]
    assert kept.count(None) == 1 and 200 not in kept and 105 in kept
    assert group_near_duplicates(table.limit(0)).count() == 0


def test_benchmark_passages_are_found(spark):
    items = [(i, " ".join(text(30 + i))) for i in range(6)] + [(6, "tiny item"), (7, None), (8, ""), (0, "")]
    edited = items[2][1].split()
    edited[1] = "edited"
    rows = [
        (1, "Before. " + items[1][1].upper() + " after it"), (2, " ".join(["x", *edited, "y"])), (3, " ".join(text(300))),
        (4, " ".join(items[3][1].split()[:12])), (5, "a tiny, item"), (6, None), (7, ""), (None, items[1][1]), (8, items[5][1]),
    ]
    table = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, length int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {(1, 1), (2, 2), (8, 5)}
    for most in (1000, 0):  # both ways to search for anchors
        found = find_overlaps(table, benchmark, most_broadcast=most).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want
        assert next(r.start for r in found if r.doc_id == 1) == 1
    assert {r.doc_id for r in remove_overlapping(table, benchmark).collect()} == {3, 4, 5, 6, 7, None}
    assert find_overlaps(table, benchmark.limit(0)).count() == 0


def test_passages_with_another_end_are_found(spark):
    item = [f"word{i}" for i in range(24)]
    ends = [[f"end{i}of{k}" for k in range(2)] for i in range(300)]  # 18 of 22 shingles stay
    table = spark.createDataFrame([(i, " ".join([*item[:22], *end])) for i, end in enumerate(ends)], "doc_id long, text string")
    # The same text under several ids, one of them null, is found for each.
    benchmark = spark.createDataFrame([(1, " ".join(item)), (None, " ".join(item))], "item_id long, text string")
    found = find_overlaps(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, item_id) for i in range(300) for item_id in (1, None)}
    assert {r.start for r in found} == {0}
    assert {r.similarity for r in found} == {18 / 22}
    assert max(r.bits for r in found) > 11


def test_edited_passages_are_found_like_by_trying_all_windows(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = {i: rng.choices(vocabulary, k=rng.randint(20, 70)) for i in range(30)}
    documents = {}
    for doc_id in range(900):
        passage = list(rng.choice(items))
        for _ in range(rng.randint(0, 3)):
            at, edit = rng.randrange(len(passage)), rng.choice(["put in", "leave out", "replace", "move"])
            if edit == "move":
                passage = passage[at:] + passage[:at]
            else:
                passage[at: at + (edit != "put in") * rng.randint(1, 3)] = rng.choices(vocabulary, k=(edit != "leave out") * rng.randint(1, 3))
        documents[doc_id] = rng.choices(vocabulary, k=rng.randint(0, 40)) + passage + rng.choices(vocabulary, k=rng.randint(0, 40))

    def weights(words: list[str]) -> Counter:
        return Counter(tuple(words[i: i + 5]) for i in range(len(words) - 4))

    want = {}
    for doc_id, words in documents.items():
        for item_id, item in items.items():
            if not set(item) & set(words):
                continue
            own = weights(item)
            for start in range(max(len(words) - len(item), 0) + 1):
                other = weights(words[start: start + len(item)])
                both = (own & other).total()
                if both >= 0.8 * (own.total() + other.total() - both):
                    best = both / (own.total() + other.total() - both)
                    want[doc_id, item_id] = max(want.get((doc_id, item_id), (0, 0)), (best, -start))
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in documents.items()], "doc_id long, text string")
    found = find_overlaps(docs, spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id): (r.similarity, -r.start) for r in found.collect()} == want
    assert len(want) > 250
