"""Group near-duplicate documents by MinHash.

A document is the set of its distinct word shingles. One hash per shingle fills all bins of its
signature: the hash names the bin, and the smallest hash in a bin is its value. An empty bin borrows
from the first filled one in an order of its own that is the same for all documents. Bands of bins are
buckets; documents that share a bucket may be near duplicates.

Within a bucket, every document is compared with a centre only, so the pairs grow with the number of
documents and not with its square. The signatures sort out unlikely pairs, and the full shingle sets
decide about the rest. As two documents may be similar to each other and not to their centre, what is
still apart in a bucket is then compared block by block within tasks, which return only links that join
groups, so no link is lost and no list of all pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import Scratch
from .text import encoded, lower_ascii, unused

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD],
                    np.uint64)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ values >> np.uint64(32)) * _FACTORS[0]
    values = (values ^ values >> np.uint64(29)) * _FACTORS[1]
    return values ^ values >> np.uint64(32)


class _WordHashes(dict):
    """64-bit hash of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        if len(self) > 200_000:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the `width`-word shingles of a text in lower case (A-Z only).

    Fewer words count as one shingle; no words give none.
    """
    words = lower_ascii(encoded(text)).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = _mix(total + hashes[k:len(hashes) - width + 1 + k])
    return np.unique(total)


@dataclass(frozen=True)
class Signatures:
    """Layout of the signatures: `bands` times `rows` bins.

    With 25 bands of 4 bins, documents of similarity 0.8 miss each other in all bands with a chance of
    2 in a million.
    """

    bands: int = 25
    rows: int = 4

    @property
    def bins(self) -> int:
        return self.bands * self.rows

    def orders(self) -> np.ndarray:
        """For every bin, the order in which it looks for a filled one."""
        draw = np.random.default_rng(11)
        return np.array([np.concatenate([[i], draw.permutation(np.delete(np.arange(self.bins), i))]) for i in range(self.bins)])

    def values(self, hashes: np.ndarray, orders: np.ndarray) -> np.ndarray:
        """The bins of a signature. Sorted hashes lie in ascending bins, so a bin's first is its least."""
        at = (hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)
        first = np.flatnonzero(np.diff(at, prepend=np.uint64(self.bins)))
        filled = np.zeros(self.bins, bool)
        values = np.zeros(self.bins, np.uint64)
        filled[at[first]] = True
        values[at[first]] = hashes[first]
        return values if filled.all() else values[orders[np.arange(self.bins), filled[orders].argmax(1)]]

    def buckets(self, values: np.ndarray) -> np.ndarray:
        """One hash per band."""
        total = np.arange(1, self.bands + 1, dtype=np.uint64)
        for column in values.reshape(self.bands, self.rows).T:
            total = _mix(total + column)
        return total.view(np.int64)


def _prints(docs: DataFrame, width: int, layout: Signatures) -> DataFrame:
    """Shingle count, set hash, buckets, signature bytes and 32-bit shingle hashes of each document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        orders = layout.orders()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sizes, nodes, buckets, faces, sets = [], [], [], [], []
                for text in batch.column("text"):
                    hashes = shingle_hashes(text.as_py(), width)
                    values = layout.values(hashes, orders) if len(hashes) else None
                    sizes.append(len(hashes))
                    nodes.append(xxh3_64_intdigest(hashes.tobytes()) - (1 << 63))
                    buckets.append(layout.buckets(values) if len(hashes) else [])
                    faces.append((values & np.uint64(255)).astype(np.uint8).tobytes() if len(hashes) else b"")
                    sets.append(np.unique(hashes.astype(np.uint32)).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                     pa.array(buckets, pa.list_(pa.int64())), pa.array(faces, pa.binary()), pa.array(sets, pa.binary())],
                    names=["doc_id", "n_shingles", "node", "buckets", "face", "shingles"])
        _hashes.clear()

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(describe, "doc_id long, n_shingles long, node long, buckets array<long>, face binary, shingles binary")


#: Share of bins in which signatures must agree for a full comparison; over seven standard deviations
#: below 0.8.
LIKELY = 0.5


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree in enough bins."""
    for batch in batches:
        if batch.num_rows:
            sides = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("fa", "fb")]
            yield batch.filter(pa.array((sides[0] == sides[1]).mean(1) >= LIKELY)).select(["a", "b"])


def _linked(a: bytes, b: bytes, percent: int) -> bool:
    """Whether two sets of shingle hashes have `percent` percent of their union in common."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.sort(np.frombuffer(a + b, np.uint32))
    common = np.count_nonzero(both[1:] == both[:-1])
    return 100 * common >= percent * (len(both) - common)


def _similar(percent: int):
    """Keep pairs whose shingle sets have at least `percent` percent of their union in common."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_linked(a.as_py(), b.as_py(), percent) for a, b in zip(batch.column("sa"), batch.column("sb"))]
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    return confirm


def _compare_blocks(percent: int):
    """Links between groups within blocks: rows of a block stand together, and each block is compared
    with itself (side 0 only) or with another one (sides 0 and 1)."""

    def link(rows: list[dict]) -> Iterator[tuple[int, int]]:
        home: dict[int, int] = {}

        def root(group: int) -> int:
            while (above := home.get(group, group)) != group:
                group = above
            return group

        other = [r for r in rows if r["side"]] or rows
        faces = np.frombuffer(b"".join(r["face"] for r in other), np.uint8).reshape(len(other), -1)
        groups = np.array([r["component"] for r in other])
        for k, row in enumerate(r for r in rows if not r["side"]):
            alike = (faces == np.frombuffer(row["face"], np.uint8)).sum(1) >= LIKELY * faces.shape[1]
            near = np.flatnonzero(alike & (groups != row["component"]))
            for j in near[near > k] if other is rows else near:
                a, b = root(row["component"]), root(other[j]["component"])
                if a != b and _linked(row["shingles"], other[j]["shingles"], percent):
                    home[max(a, b)] = min(a, b)
                    yield row["node"], other[j]["node"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, block in groupby(rows, key=lambda r: (r["bucket"], r["one"], r["two"])):
            found = list(link(list(block)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], names=["a", "b"])

    return compare


def _rest(placed: DataFrame, cards: DataFrame, percent: int, block_rows: int = 256) -> DataFrame:
    """Links that centres missed: all pairs of different groups that still share a bucket."""
    apart = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
             .where("low < high AND n > 2").select("bucket", F.ceil(F.col("n") / block_rows).alias("blocks")))
    rows = placed.join(apart, "bucket").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.select("bucket", "node", "component", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("two"),
                       (F.col("own") > F.col("with")).alias("side"))
    return (rows.join(cards, "node").repartition("bucket", "one", "two").sortWithinPartitions("bucket", "one", "two", "side", "node")
            .mapInArrow(_compare_blocks(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, layout: Signatures = Signatures()) -> DataFrame:
    """Groups of near duplicates in `docs` (doc_id, text).

    Documents are linked when the intersection of their sets of `width`-word shingles holds at least
    `percent` percent of the union. Returns doc_id, n_shingles, component_id (smallest doc_id that links
    lead to, itself included) and kept (doc_id = component_id), one row per input row. Equal sets are one
    document with several ids and are never compared with each other. Texts without words, null ones
    included, link to nothing. Null ids are ignored in favour of others.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    prints = scratch.table(_prints(docs, width, layout).withColumn("row", F.monotonically_increasing_id()), "prints")
    nodes = prints.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least_id"), F.min("row").alias("row"))
    nodes = scratch.table(nodes, "nodes")
    links = _find_links(prints, nodes, percent, scratch)
    groups = nodes.select("node", "least_id").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = scratch.table(groups, "groups")
    heads = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    members = scratch.table(groups.join(heads, "component").select("node", "component_id"), "members")
    rows = scratch.table(prints.select("doc_id", "n_shingles", "node"), "rows")
    for name in ("prints", "nodes", "groups"):
        scratch.drop(name)
    rows = rows.withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node")))
    component = F.coalesce("component_id", "doc_id")
    return rows.join(members, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _find_links(prints: DataFrame, nodes: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Components (node, component) of the nodes that have links.

    `nodes` names one row of `prints` for each node, so that copies of a popular text meet in no task.
    """
    buckets = prints.join(nodes.select("row"), "row", "left_semi").select("node", F.explode("buckets").alias("bucket"))
    buckets = scratch.table(buckets, "all-buckets")
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = scratch.table(buckets.join(shared.select("bucket"), "bucket"), "buckets")
    scratch.drop("all-buckets")
    rows = nodes.join(members.select("node").distinct(), "node", "left_semi").select("row")
    cards = scratch.table(prints.join(rows, "row", "left_semi").select("node", "face", "shingles"), "cards")
    faces = lambda side: cards.select(F.col("node").alias(side), F.col("face").alias(f"f{side}"))
    sets = lambda side: cards.select(F.col("node").alias(side), F.col("shingles").alias(f"s{side}"))

    luck = F.xxhash64("node", "bucket")
    centres = members.groupBy("bucket").agg(F.array_distinct(F.array(
        F.max_by("node", luck), F.min_by("node", luck))).alias("centres"))
    pairs = (members.join(centres, "bucket").withColumn("centre", F.explode("centres")).where("node <> centre")
             .select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b")).distinct())
    likely = pairs.join(faces("a"), "a").join(faces("b"), "b").select("a", "b", "fa", "fb").mapInArrow(_likely, "a long, b long")
    close = likely.join(sets("a"), "a").join(sets("b"), "b").select("a", "b", "sa", "sb").mapInArrow(_similar(percent), "a long, b long")
    links = scratch.table(close, "links")
    groups = connected_components(links, scratch, "groups")
    placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    missed = scratch.table(_rest(placed, cards, percent), "missed-links")
    if not missed.isEmpty():
        groups = connected_components(links.unionAll(missed), scratch, "all-groups")
    scratch.drop("buckets")
    scratch.drop("cards")
    return groups


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one row of each group of near duplicates, all columns kept.

    The document with the group's smallest doc_id stays. Ids are taken to name documents: rows that repeat
    a kept id stay with it. Rows without words or without a doc_id all stay.
    """
    key = unused(docs, "doc_key")
    gone = near_duplicates(docs, width, percent).where("n_shingles > 0 AND NOT kept").select(F.col("doc_id").alias(key)).distinct()
    return docs.join(gone, docs["doc_id"] == gone[key], "left_anti")
