"""The Merkle manifest, the search by impact and the repair of turns against plain versions."""

import hashlib
import random

import numpy as np
from fleetlens.llm import impact_search, merkle, turn_repair
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(digests):
    while len(digests) > 1:
        digests = [sha("".join(digests[i:i + 3])) for i in range(0, len(digests), 3)]
    return digests[0]


def plain_digest(doc_id, text, source, lang, n_chars):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def test_manifest_matches_plain_trees(spark):
    # Made up: one large source, small ones, a null source, an empty one, odd texts.
    sizes = {"b": 2300, "a": 1, "é": 4, None: 3, "": 9, "c": 729}
    rows = [(i, random.Random(i).choice(["", "x\ny", None, "wörd"]), s, "en", 5, "extra")
            for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, tree string")
    leaves = docs.select("doc_id", "source", "tree", merkle.document_digest().alias("digest"),
                         merkle.document_digest(F.regexp_replace("text", "\n", "")).alias("presented"))
    found = merkle.add_witnesses(leaves).withColumns({
        "same": merkle.fold("digest"), "changed": merkle.fold("presented")}).collect()
    trees = {}
    for r in sorted(rows):
        trees.setdefault(r[2], []).append(plain_digest(*r[:5]))
    subroots = {s: plain_root(t) for s, t in trees.items()}
    root = plain_root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    assert len(found) == len(rows) and {r.tree for r in found} == {"extra"}
    assert all(r.root == r.same == root and r.subroot == subroots[r.source] for r in found)
    texts = {r[0]: r[1] for r in rows}
    assert all((r.changed == root) == ("\n" not in (texts[r.doc_id] or "")) for r in found)


def test_manifest_of_few_documents(spark):
    docs = lambda rows: merkle.add_witnesses(spark.createDataFrame(rows, "doc_id long, source string, digest string"))
    assert docs([]).collect() == []
    one = docs([(7, None, sha("a"))]).first()
    assert one.root == one.subroot == sha("a") and one.witness == []


def plain_search(vectors, queries, k):
    found = []
    for q in queries:
        scores = sorted(((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q))[:k]
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return sorted(found)


def test_search_matches_plain_search(spark):
    draw = np.random.RandomState(3)
    vectors = {i: [int(x) for x in draw.normal(0, 40, 12)] for i in range(700)}
    vectors |= {i: vectors[5] for i in range(700, 760)} | {800: [0] * 12, 801: [], 802: [10 ** 9] * 3, 803: [5] * 20}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, values array<long>")
    queries = [i for i in vectors if i % 7 == 0 or i > 790]
    index = impact_search.build_index(df, block_vectors=150)
    some = df.where(F.col("vec_id").isin(queries)).withColumnRenamed("vec_id", "query_id")
    got = impact_search.search(index, some, 5, slice_queries=40).collect()
    assert sorted(map(tuple, got)) == plain_search(vectors, queries, 5)


def test_search_leaves_out_vectors_without_numbers(spark):
    rows = [(0, [0.5, 0.1]), (1, [0.4, None]), (2, None), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [-0.001, 0.3]), (50, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = impact_search.nearest_vectors(df, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 5, 128 * -1 + 25 * 76), (0, 2, 50, 0), (50, 1, 0, 0), (50, 2, 5, 0)]
    assert impact_search.nearest_vectors(df.limit(0), F.lit(True)).collect() == []


def plain_repair(turns):
    """Cheapest edits by trying all, from the last turn back."""
    n, best = len(turns) // 2, {}
    for at in range(n, -1, -1):
        ways = {last: [(0, "")] if at == n and last in (0, 3) else [] for last in range(4)}
        if at < n:
            for last in range(4):
                ways[last] = [(c + best[at + 1, after][0], e + best[at + 1, after][1])
                              for before, after, c, e in turn_repair._edits(*turns[2 * at:2 * at + 2])
                              if before == last and (at + 1, after) in best]
        for _ in range(4):  # one more inserted turn each time
            for last, after in turn_repair.ADDED.items():
                ways[last] += [(c + 3, "I" + e) for c, e in ways[after]]
                ways[last] = sorted(set(ways[last]))[:8]
        best |= {(at, last): min(found) for last, found in ways.items() if found}
    return best[0, 0]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["u ", "a ", "s ", "- ", "ut", "at", "ux", "ax"]), max_size=9))
def test_repair_is_cheapest_and_least(turns):
    assert turn_repair.cheapest_edits("".join(turns)) == plain_repair("".join(turns))


def test_long_conversation_is_repaired():
    turns = "".join(random.Random(k).choice(["u ", "a ", "a ", "ut", "sx", "- "]) for k in range(3000))
    assert turn_repair.cheapest_edits(turns) == plain_repair(turns)


def test_conversations_with_faults(spark):
    # Turns made up for the test.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (2, None, None, None), (2, 4, "user", "Hi"), (2, 4, "user", "Hi"),
            (2, 9, "tool", "x!"), (None, 1, "system", "Be kind. ")]
    df = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string").withColumn("talk", F.lit(0))
    found = {r.conv_id: r for r in turn_repair.repair_conversations(df).collect()}
    assert found[1][1:8] == (0, 0, 0, 0, 0, 0, "KK") and len(found[1].repaired) == 2
    assert found[2][1:8] == (4, 1, 1, 1, 3, 4 + 3 + 4 + 3, "DKDR")
    assert [tuple(t) for t in found[2].repaired] == [("user", "Hi"), ("assistant", "x!")]
    assert found[None].audit == "D" and found[None].repaired == []
    assert turn_repair.repair_conversations(df.limit(0)).collect() == []
