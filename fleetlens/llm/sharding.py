"""Cut a corpus into shards of nearly equal bytes without separating equal texts.

Texts are dealt by hash into a fixed number of ordered atomic groups, so equal texts share a group. The
shards are runs of consecutive groups: a binary search finds the smallest capacity with which filling
shards greedily uses no more shards than asked for, and the runs are cut at that capacity. Groups too
large to share a shard, such as a text with very many copies, get a shard of their own first.

Everything is DataFrame functions. The search works on one row that holds the sizes of the groups; its
length is the number of groups, whatever the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import Scratch

#: Bytes that a row needs besides its text.
ROW_BYTES = 16


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus the bytes of its row; a null text has none of its own."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def _fill(sizes: Column, capacity: Column, keep_cuts: bool) -> Column:
    """Fill shards greedily with the groups of the array `sizes` (group_no, bytes).

    Returns the number of shards used, or the first group of every shard but the first.
    """
    first = F.struct(F.lit(1).alias("n"), F.lit(0).cast("long").alias("used"),
                     F.array().cast("array<long>").alias("cuts"))

    def add(state: Column, group: Column) -> Column:
        used = state["used"] + group["bytes"]
        cuts = F.array_append(state["cuts"], group["group_no"]) if keep_cuts else state["cuts"]
        return F.when(used <= capacity, F.struct(state["n"].alias("n"), used.alias("used"), state["cuts"].alias("cuts"))
                      ).otherwise(F.struct((state["n"] + 1).alias("n"), group["bytes"].alias("used"), cuts.alias("cuts")))

    return F.aggregate(sizes, first, add, lambda state: state["cuts" if keep_cuts else "n"])


def smallest_capacity(sizes: Column, shards: int) -> Column:
    """Smallest capacity with which greedy filling needs at most `shards` shards, by binary search.

    It lies between the larger of mean shard and largest group and the sum of both.
    """
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda s, g: s + g["bytes"])
    largest = F.array_max(F.transform(sizes, lambda g: g["bytes"]))
    mean = F.ceil(total / shards)
    bounds = F.struct(F.greatest(mean, largest).alias("low"), (mean + largest).alias("high"))

    def halve(b: Column, _: Column) -> Column:
        middle = F.floor((b["low"] + b["high"]) / 2)
        enough = _fill(sizes, middle, False) <= shards
        return F.when(b["low"] >= b["high"], b).when(
            enough, F.struct(b["low"].alias("low"), middle.alias("high"))).otherwise(
            F.struct((middle + 1).alias("low"), b["high"].alias("high")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), bounds, halve, lambda b: b["high"])


def cut_groups(groups: DataFrame, shards: int) -> tuple[dict[int, int], list[int]]:
    """Divide ordered groups (group_no, bytes) among `shards` shards.

    Returns the groups that fill a shard alone with their shard, and for the others the first group of
    every further run. A group is alone if it holds at least the mean of what it and all smaller groups
    leave to the shards that remain.
    """
    ranked = Window.orderBy(F.col("bytes").desc(), "group_no")
    smallest_first = Window.orderBy("bytes", F.desc("group_no")).rowsBetween(Window.unboundedPreceding, 0)
    sized = groups.withColumns({"_place": F.row_number().over(ranked), "_rest": F.sum("bytes").over(smallest_first)}
                               ).where(F.col("_place") < shards)
    fits = F.col("bytes") * (shards - F.col("_place") + 1) < F.col("_rest")
    first_shared = sized.where(fits).agg(F.min("_place")).first()[0] or shards
    alone = {r["group_no"]: r["_place"] - 1 for r in sized.where(F.col("_place") < first_shared).collect()}

    others = groups.where(~F.col("group_no").isin(list(alone))) if alone else groups
    line = others.agg(F.sort_array(F.collect_list(F.struct("group_no", "bytes"))).alias("line")).where(F.size("line") > 0)
    found = line.select(smallest_capacity(F.col("line"), shards - len(alone))).first()
    if not found:
        return alone, []
    return alone, list(line.select(_fill(F.col("line"), F.lit(found[0]), True)).first()[0])


def assign_shards(docs: DataFrame, shards: int, groups: int = 65536, slice_rows: int = 1024) -> DataFrame:
    """Shard and slot of every row of `docs` (doc_id, text).

    Returns doc_id, size (UTF-8 bytes plus 16), text_crc32, shard (0 to `shards` - 1) and slot, the
    place in the shard, from 0 without gaps. Equal texts, and all null texts, stay in one shard; apart
    from a text whose copies exceed a shard's fair part, shards differ by a few of the `groups` atomic
    groups. Repeated rows count each. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    rows = scratch.table(docs.select(
        "doc_id", text_bytes(F.col("text")).alias("size"), F.crc32("text").alias("text_crc32"),
        F.pmod(F.xxhash64("text"), F.lit(groups)).alias("group_no")), "rows")
    sizes = scratch.table(rows.groupBy("group_no").agg(F.sum("size").alias("bytes")), "groups")
    alone, cuts = cut_groups(sizes, shards)
    shard = F.lit(len(alone)) + F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"),
                                                lambda cut: cut <= F.col("group_no")))
    for group, place in alone.items():
        shard = F.when(F.col("group_no") == group, place).otherwise(shard)

    # Slots are counted per slice of a shard first, so that no task numbers a whole shard.
    slices = max(1, rows.count() // (shards * slice_rows))
    placed = rows.withColumns({"shard": shard.cast("int"), "_slice": F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slices))})
    ahead = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "_slice").agg(F.count("*").alias("_n"))
               .select("shard", "_slice", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy("shard", "_slice").orderBy("group_no", "text_crc32", "doc_id")
    return (placed.withColumn("_row", F.row_number().over(inside) - 1).join(offsets, ["shard", "_slice"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_row") + F.col("_offset")).alias("slot")))
