import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.sequence import with_carried, with_neighbour, with_running_max_before, with_running_sum


def _rows(seed):
    rnd = random.Random(seed)
    rows = []
    for seq in range(400):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 6)}"
        value = rnd.choice([None, rnd.randint(0, 50)])
        rows.append((key, rnd.randint(0, 200), seq, value))
    return rows


def _brute(rows):
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    prev, nxt, carry, runmax, runsum = {}, {}, {}, {}, {}
    for items in by_key.values():
        last, best, total = None, None, 0
        for i, r in enumerate(items):
            prev[r[2]] = items[i - 1][3] if i else "none"
            nxt[r[2]] = items[i + 1][3] if i + 1 < len(items) else "none"
            if r[3] is not None:
                last = r[3]
            carry[r[2]] = last
            runmax[r[2]] = best
            best = r[1] if best is None else max(best, r[1])
            total += r[1]
            runsum[r[2]] = total
    return prev, nxt, carry, runmax, runsum


@pytest.mark.parametrize("block_width", [1, 7, 50, 1000])
def test_helpers_match_brute_force(spark, block_width):
    rows = _rows(block_width)
    df = spark.createDataFrame(rows, "k string, t int, seq int, v int").withColumn(
        "blk", F.floor(F.col("t") / block_width).cast("long"))
    prev, nxt, carry, runmax, runsum = _brute(rows)
    p = with_neighbour(df, "k", ["t", "seq"], ["v"], "blk", "prev", "nb")
    got = {r["seq"]: ("none" if r["nb"] is None else r["nb"]["v"]) for r in p.collect()}
    assert got == prev
    n = with_neighbour(df, "k", ["t", "seq"], ["v"], "blk", "next", "nb")
    got = {r["seq"]: ("none" if r["nb"] is None else r["nb"]["v"]) for r in n.collect()}
    assert got == nxt
    c = with_carried(df, "k", ["t", "seq"], "v", "blk", "c")
    assert {r["seq"]: r["c"] for r in c.collect()} == carry
    rm = with_running_max_before(df, "k", ["t", "seq"], "t", "blk", "m")
    assert {r["seq"]: r["m"] for r in rm.collect()} == runmax
    rs = with_running_sum(df, "k", ["t", "seq"], "t", "blk", "s")
    assert {r["seq"]: r["s"] for r in rs.collect()} == runsum
