"""Mix sources to target weights with a low-discrepancy schedule of equal-token blocks.

Each source is shuffled by hash and laid out as one stream of words, cut into blocks of equal length.
The schedule has one slot per block to take: slot i falls on the i-th golden-ratio point of [0, 1),
and the source whose share of the interval holds the point supplies the slot. A slot's rank among the
slots of its source names the block; past the last block the source starts over. Any stretch of the
schedule therefore holds the sources in nearly their target proportions.

Everything is DataFrame functions. Running totals are summed per chunk of the hash order first, so no
task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import Scratch
from .text import unused, word_count

#: Golden-ratio points are multiples of this odd number modulo 2^31.
GRID = 1 << 31
GOLDEN_STEP = 1327217885
#: Cells of [0, 1) by which slots find the source that covers them.
CELLS = 4096


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the rows of `sources` (source) the weights in turn, by code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    return sources.select("source", turn.cast("double").alias("weight"))


def source_targets(sizes: DataFrame, max_repeats: float) -> DataFrame:
    """Words to take per source: rows (source, source_size, weight) gain `target`.

    The targets add up to all words. A source gets its share by weight but at most `max_repeats` times
    its size; what it cannot use goes to the others by weight. That is min(limit, level * weight) with
    one level for all, found by running sums over the sources in the order in which they fill up.
    Sources with weight 0 or null get nothing.
    """
    limit = F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(max_repeats))).otherwise(0.0)
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0)
    rows = sizes.withColumns({"_limit": limit, "_weight": weight})
    rows = rows.withColumn("_full_at", F.when(F.col("_weight") > 0, F.col("_limit") / F.col("_weight")).otherwise(0.0))
    everything = Window.partitionBy()
    order = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    last_first = Window.orderBy(F.desc("_full_at"), F.col("source").desc_nulls_first())
    left = F.sum("_weight").over(last_first.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("_level", F.when(left > 0, (F.sum("source_size").over(everything) - before) / left))
    open_level = F.when(F.col("_level") < F.col("_full_at"), F.col("_level"))
    level = F.max(open_level).over(everything)
    target = F.least(F.col("_limit"), F.coalesce(level * F.col("_weight"), F.col("_limit")))
    return rows.withColumn("target", target).drop("_limit", "_weight", "_full_at", "_level")


def _source_key(source: Column) -> Column:
    """The source as a join key in which null equals null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _row_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def mix(docs: DataFrame, weights: DataFrame | None = None, max_repeats: int = 3, block_words: int = 2048,
        blocks_per_source: int = 200, seed: int = 17, chunk_rows: int = 4096) -> tuple[DataFrame, DataFrame]:
    """Plan the mix of `docs` (doc_id, source, text) by `weights` (source, weight; default 1, 2, 3 in turn).

    Returns (documents, pieces). `documents` has each input row once: doc_id, row_key (a hash of doc_id
    and text), source, size, source_size, target and `taken`, the words the mix takes of it, repeats
    counted. `pieces` has the mix itself:
    slot, source, repeat (0 for the first pass), doc_id, from_word and n_words, so that reading it by
    slot gives the training order.

    Blocks have `block_words` words, fewer where a source would otherwise have under
    `blocks_per_source`. All of a source's blocks are used before one repeats. The taken words of a
    source differ from its target by a few blocks at most, and no document is taken more than
    `max_repeats` times. Null and empty texts have size 0 and are never taken; null is a source like
    any other; repeated rows count each. The result depends only on the rows and `seed`.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "mixing")
    sized = scratch.table(docs.select(
        "doc_id", "source", _source_key(F.col("source")).alias("_source"), word_count(F.col("text")).alias("size"),
        _row_key(seed).alias("row_key")), "sized")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = cyclic_weights(sizes) if weights is None else weights.groupBy("source").agg(F.max("weight").alias("weight"))
    weights = weights.select(_source_key(F.col("source")).alias("_source"), "weight")
    sizes = sizes.withColumn("_source", _source_key(F.col("source"))).join(weights, "_source", "left")
    block = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("source_size") / blocks_per_source)))
    plan = (source_targets(sizes, max_repeats).withColumn("_block", block.cast("long"))
            .withColumn("_blocks", F.ceil(F.col("source_size") / F.col("_block")))
            .withColumn("_slots", F.col("target") / F.col("_block")))
    upto = F.sum("_slots").over(Window.orderBy("_source"))
    share = lambda x: F.floor(F.coalesce(x / F.sum("_slots").over(Window.partitionBy()), F.lit(0.0)) * GRID).cast("long")
    plan = scratch.table(plan.withColumns({"_from": share(upto - F.col("_slots")), "_to": share(upto)}), "sources")

    rows, slots = sized.count(), plan.agg(F.sum("_slots")).first()[0]
    schedule = _schedule(spark, plan, int(round(slots or 0)), max_repeats)
    layout = _layout(sized, plan, rows, chunk_rows)
    first, last = F.floor(F.col("_start") / F.col("_block")), F.floor((F.col("_start") + F.col("size") - 1) / F.col("_block"))
    spans = layout.where("size > 0").select(
        "*", F.explode(F.sequence(first, last)).alias("_at"))
    start = F.greatest(F.col("_start"), F.col("_at") * F.col("_block"))
    end = F.least(F.col("_start") + F.col("size"), (F.col("_at") + 1) * F.col("_block"))
    spans = spans.select("_source", "_at", "_chunk", "_row", "source", "doc_id", (start - F.col("_start")).alias("from_word"),
                         (end - start).alias("n_words"))
    pieces = (spans.join(schedule, ["_source", "_at"])
              .select("slot", "source", "repeat", "doc_id", "from_word", "n_words"))
    times = schedule.groupBy("_source", "_at").agg(F.count("*").alias("_times"))
    taken = (spans.join(times, ["_source", "_at"]).groupBy("_source", "_chunk", "_row")
             .agg(F.sum(F.col("n_words") * F.col("_times")).alias("taken")))
    documents = layout.join(taken, ["_source", "_chunk", "_row"], "left").select(
        "doc_id", "row_key", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    return documents, pieces


def _layout(sized: DataFrame, plan: DataFrame, rows: int, chunk_rows: int) -> DataFrame:
    """Each document with the position of its first word in its source's shuffled stream."""
    bits = max(0, (rows // chunk_rows).bit_length())
    chunk = F.shiftright("row_key", 64 - bits) if bits else F.lit(0).cast("long")
    chunked = sized.withColumn("_chunk", chunk)
    ahead = Window.partitionBy("_source").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (chunked.groupBy("_source", "_chunk").agg(F.sum("size").alias("_words"))
               .select("_source", "_chunk", F.coalesce(F.sum("_words").over(ahead), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy("_source", "_chunk").orderBy("row_key", "doc_id", "size")
    before = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = chunked.withColumns({"_row": F.row_number().over(inside), "_before": before})
    return (numbered.join(offsets, ["_source", "_chunk"])
            .join(plan.select("_source", "source_size", "target", "_block"), "_source")
            .withColumn("_start", F.col("_offset") + F.col("_before")))


def _schedule(spark, plan: DataFrame, slots: int, max_repeats: int, chunk_slots: int = 65536) -> DataFrame:
    """The slots with their source, block and repeat."""
    cell = GRID // CELLS
    cover = plan.where("_to > _from").select(
        "_source", "_from", "_to", "_blocks",
        F.explode(F.sequence(F.floor(F.col("_from") / cell), F.floor((F.col("_to") - 1) / cell))).alias("_cell"))
    point = (F.col("id") % GRID) * GOLDEN_STEP % GRID
    placed = (spark.range(slots).select(F.col("id").alias("slot"), point.alias("_point"))
              .withColumn("_cell", F.floor(F.col("_point") / cell)).join(cover, "_cell")
              .where("_point >= _from AND _point < _to")
              .select("slot", "_source", "_blocks", F.floor(F.col("slot") / chunk_slots).alias("_part")))
    ahead = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_source", "_part").agg(F.count("*").alias("_n"))
               .select("_source", "_part", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy("_source", "_part").orderBy("slot")
    ranked = (placed.withColumn("_rank", F.row_number().over(inside) - 1).join(offsets, ["_source", "_part"])
              .withColumn("_rank", F.col("_rank") + F.col("_offset")))
    # The points may give a source a slot or two more than its limit allows.
    return ranked.where(F.col("_rank") < F.col("_blocks") * max_repeats).select(
        "slot", "_source", (F.col("_rank") % F.col("_blocks")).alias("_at"),
        F.floor(F.col("_rank") / F.col("_blocks")).alias("repeat"))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, max_repeats: int = 3,
                    **options) -> DataFrame:
    """The rows of `docs`, each as often as the mix takes it, with all their columns.

    A document of which the mix takes a part is kept whole if that part is half of it or more; this
    concerns about one document per source. Repeated rows share evenly. Texts without words are not in a
    mix.
    """
    seed = options.setdefault("seed", 17)
    key, times = unused(docs, "row_key"), unused(docs, "times")
    documents, _ = mix(docs, weights, max_repeats, **options)
    copies = (documents.where("size > 0").groupBy(F.col("row_key").alias(key))
              .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias(times)).where(F.col(times) > 0))
    return (docs.withColumn(key, _row_key(seed)).join(copies, key)
            .withColumn(times, F.explode(F.sequence(F.lit(1), times))).select(*docs.columns))
