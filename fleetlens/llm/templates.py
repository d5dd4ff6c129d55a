"""Drop lines that follow a template found in many documents.

Lines are sorted into a log-template tree of fixed depth: first by their number of words, then by their
leading words, then by the words that do not vary. Words with digits are variable fields from the start.
Other fields are found by leaving out every third word, in three ways: lines that differ only in words
left out meet in the same leaf. A leaf that lines of many different texts reach is a recurring template.

Fields at any other places, side by side or in front, are found by counts. Lines of equal length that share
a stretch of words with many texts stand in one node. A word that far fewer lines of the node have at its
place than the line's other words is a field; the other words name the leaf.

In a large corpus ordinary sentences recur too, so the number of texts that a template needs grows with the
corpus. The longer a line, the less likely it recurs by chance, so long lines need fewer texts: two are enough
for a passage of over 50 words. Lines of code recur as a matter of course and are left alone. What only a few texts share, and any such passage, is content that was copied
and not a template of a site, so one occurrence stays.

Leaves are counted with partial sums, so a line that a third of all documents share costs no task more
than its part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import Scratch
from .text import encoded, unused

_DIGIT = re.compile(rb"[0-9]")
FIELD = b"<*>"
#: Lines up to the first number of words need `min_texts` texts; lines over the second are passages and need two.
SHORT, PASSAGE = 10, 50


#: How a line of code begins or ends.
_CODE = re.compile(rb"[ \t]|.*[:;{}()\[\],=\\][ \t\r]*\Z", re.S)


def is_code(line: bytes) -> bool:
    """Whether a line of at most 50 words looks like code: indented, or ending with a sign that code lines end with."""
    return _CODE.match(line) is not None and len(line.split()) <= PASSAGE


def texts_needed(words: Column, min_texts: int) -> Column:
    """In how many different texts a line of so many words has to occur to count as recurring.

    From lines of 10 words to passages the number falls by the same factor with each word.
    """
    least = min(2, min_texts)
    share = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (PASSAGE + 1 - words) / (PASSAGE + 1 - SHORT)))
    return F.ceil(least * F.pow(F.lit(min_texts / least), share) - 1e-9)


def leaves(line: bytes, leading: int, least_words: int) -> list[int]:
    """The leaves of the template tree that a line reaches; none for empty lines.

    Lines under `least_words` words have one leaf, that of their exact words with numbers as fields. Numbers
    alone are no template and stay as they are.
    """
    from xxhash import xxh3_64_intdigest

    words = line.split()
    if not words:
        return []
    if _DIGIT.search(line):
        general = [FIELD if _DIGIT.search(word) else word for word in words]
        words = general if len(words) >= least_words or any(word != FIELD for word in general) else words
    if len(words) < least_words:
        return [xxh3_64_intdigest(b"%d " % len(words) + b" ".join(words)) - (1 << 63)]
    head, rest = words[:leading], words[leading:]
    found = []
    for left_out in range(3):
        kept = rest.copy()
        kept[left_out::3] = [FIELD] * len(kept[left_out::3])
        found.append(xxh3_64_intdigest(b"%d %d " % (len(words), left_out) + b" ".join(head + kept)) - (1 << 63))
    return found


def stretches(words: list[bytes]) -> list[int]:
    """Hashes of up to five stretches of two words or more that make up a line, with places and line length."""
    from xxhash import xxh3_64_intdigest

    n, parts = len(words), min(5, len(words) // 2)
    cuts = [n * k // parts for k in range(parts + 1)]
    return [xxh3_64_intdigest(b"%d %d " % (n, a) + b" ".join(words[a:b])) - (1 << 63) for a, b in zip(cuts, cuts[1:])]


def counted_leaves(body: DataFrame, min_texts: int, least_words: int, scratch: Scratch) -> DataFrame:
    """Leaves (leaf, key, line, words) of the lines in `body` (key, body) whose fields are found by counts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh32_intdigest

        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch, rows = whole.slice(at, 500), []
                for key, text in zip(batch.column("key").to_pylist(), batch.column("body")):
                    for number, line in enumerate(encoded(text.as_py()).split(b"\n")):
                        words = line.split()
                        if max(4, least_words) <= len(words) <= PASSAGE and not is_code(line):
                            if _DIGIT.search(line):
                                words = [FIELD if _DIGIT.search(word) else word for word in words]
                            rows.append((key, number, stretches(words), [xxh32_intdigest(w) - (1 << 31) for w in words]))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds)],
                                                 names=["key", "line", "parts", "ids"])

    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    lines = scratch.table(body.mapInArrow(read, "key long, line long, parts array<long>, ids array<int>")
                          .groupBy("key", "line").agg(F.first("parts").alias("parts"), F.first("ids").alias("ids")), "lines")
    parts = lines.select("key", "line", F.explode("parts").alias("part"))
    common = parts.groupBy("part").agg(F.count("*").alias("n")).where(F.col("n") >= min_texts)
    nodes = parts.join(common, "part").groupBy("key", "line").agg(F.max(F.struct("n", "part")).alias("node"))
    placed = scratch.table(lines.join(nodes, ["key", "line"]).select(
        "key", "line", F.col("node.part").alias("node"), F.posexplode("ids").alias("at", "id")), "placed-words")
    counts = placed.groupBy("node", "at", "id").agg(F.count("*").alias("n"))
    rows = placed.join(counts, ["node", "at", "id"]).groupBy("key", "line").agg(
        F.array_sort(F.collect_list(F.struct("at", "id", "n"))).alias("row"))
    usual = F.get(F.array_sort("row.n"), F.floor(F.size("row") / 2).cast("int"))
    fixed = F.filter("row", lambda word: 2 * word["n"] > F.col("usual"))
    return rows.withColumn("usual", usual).select(
        F.xxhash64(F.size("row"), F.transform(fixed, lambda word: F.struct(word["at"], word["id"]))).alias("leaf"), "key", "line",
        F.size("row").cast("long").alias("words"))


def drop_templates(docs: DataFrame, min_texts: int = 10, leading: int = 2, least_words: int = 6, text: str = "text",
                   min_share: float = 0.002) -> DataFrame:
    """`docs` without the lines whose template occurs in at least `min_texts` different texts and in `min_share`
    of all different texts, or in fewer for lines of over 10 words, down to two for lines of over 50.

    All columns stay; `text` loses the lines, and two columns say what happened: n_lines, and n_dropped.
    One occurrence stays of lines of over 50 words and of lines in fewer than `min_texts` texts, that in the
    text with the smallest hash. Copies of one text count once, so a text that occurs often keeps its own lines. Lines under
    `least_words` words have no fields but numbers. Lines that look like code stay. Null texts stay null, with no lines.
    Columns of `docs` named n_lines or n_dropped are replaced.
    """
    scratch = Scratch(docs.sparkSession, "templates")
    docs = docs.drop("n_lines", "n_dropped")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch, rows = whole.slice(at, 500), []
                for key, body in zip(batch.column("key").to_pylist(), batch.column("body")):
                    for number, line in enumerate(encoded(body.as_py()).split(b"\n")):
                        if not is_code(line) and (found := leaves(line, leading, least_words)):
                            words = len(line.split())
                            rows += [(leaf, key, number, words) for leaf in found]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 4)],
                                                 names=["leaf", "key", "line", "words"])

    body = docs.select(F.xxhash64(text).alias("key"), F.col(text).alias("body")).where("body IS NOT NULL")
    texts = body.agg(F.approx_count_distinct("key", 0.02)).first()[0]
    min_texts = max(min_texts, round(min_share * texts))
    counted = counted_leaves(body, min_texts, least_words, scratch)
    reached = scratch.table(body.mapInArrow(read, "leaf long, key long, line long, words long").unionAll(counted), "leaves")
    for name in ("lines", "placed-words"):
        scratch.drop(name)
    recurring = (reached.groupBy("leaf", "key").agg(F.min("line").alias("line"), F.first("words").alias("words"))
                 .groupBy("leaf").agg(F.count("*").alias("n"), F.first("words").alias("words"), F.min(F.struct("key", "line")).alias("first"))
                 .where(F.col("n") >= texts_needed(F.col("words"), min_texts))
                 .select("leaf", F.when((F.col("words") > PASSAGE) | (F.col("n") < min_texts), F.col("first")).alias("stays")))
    key, lines, gone = (unused(docs, name) for name in ("text_key", "lines", "gone"))
    drops = scratch.table(reached.join(recurring, "leaf")
                          .where(~F.struct("key", "line").eqNullSafe(F.col("stays"))).groupBy(F.col("key").alias(key))
                          .agg(F.collect_set(F.col("line").cast("int")).alias(gone)), "drops")
    scratch.drop("leaves")
    # The drops grow with the documents: both sides are always dealt out by text.
    marked = docs.withColumn(key, F.xxhash64(text)).join(drops.hint("merge"), key, "left").withColumn(lines, F.split(text, "\n", -1))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
    cleaned = F.when(F.col(gone).isNull(), F.col(text)).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col(lines), i)), "\n"))
    return marked.withColumns({
        "n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"),
        "n_dropped": F.when(F.col(gone).isNull() | F.col(text).isNull(), 0).otherwise(F.size(gone)).cast("long"),
        text: cleaned}).select(*docs.columns, "n_lines", "n_dropped")
