"""Find benchmark passages in documents by Wu-Manber search over words.

A pattern is a window of 13 consecutive words of a benchmark item, or a whole item of fewer words. The
search looks at blocks of two words. A table tells for every block how far the search may move on
without missing a pattern; a block that occurs in no pattern allows the longest step. Where the table
allows none, the block may end a pattern. The block and a hash of all words then select the patterns that
are compared word by word. Patterns of different lengths are searched separately, so that a short item does
not shorten the steps for all others.

The tables are arrays over numbered words, about 20 bytes for each word of the benchmark. A benchmark of any
size is searched in parts whose tables fit into memory.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ..session import Scratch
from .text import encoded, unused, with_field

WINDOW = 13

#: Bytes other than ASCII letters and digits and non-ASCII characters part words; A-Z become a-z.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def item_words(text: str | None) -> list[bytes]:
    """Lower-case words of a text, made of letters, digits and non-ASCII characters."""
    return encoded(text).translate(_WORDS).split()


#: Odd factor that spreads word numbers over the shift table and over pattern hashes.
_FACTOR = 0x9E3779B1


class WuManber:
    """Patterns of one length, in words, with the shift table of their blocks of up to two words.

    `texts` holds the word numbers of each item; every run of `length` words in one is a pattern.
    """

    def __init__(self, length: int, items: list, texts: list[np.ndarray]):
        self.length, self.items = length, items
        self.block = min(2, length)
        self.words = np.concatenate(texts)
        sizes = np.array([len(t) for t in texts])
        self.first = np.cumsum(sizes) - sizes
        at = np.arange(len(self.words)) - np.repeat(self.first, sizes)
        self.mask = (1 << max(8, min(25, int(len(at)).bit_length() + 2))) - 1

        # A block's last word ends a pattern unless the item has too few words before it.
        slots = self._slots(self.words[:-1], self.words[1:]) if self.block == 2 else self._slots(0, self.words)
        steps, inside = np.clip(length - 1 - at, 0, 255), at >= self.block - 1
        shift = np.full(self.mask + 1, min(255, length - self.block + 1), np.uint8)
        ends = np.flatnonzero(inside)
        np.minimum.at(shift, slots[ends - self.block + 1], steps[ends].astype(np.uint8))
        self.shift = shift.tobytes()

        starts = np.flatnonzero(at <= np.repeat(sizes, sizes) - length)
        total = np.zeros(len(starts), np.int64)
        for k in range(length):
            total = (total * _FACTOR + self.words[starts + k] + 1) & 0x3FFFFFFF
        keys = slots[starts + length - self.block] << 30 | total
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts = array("q", keys[order].tobytes()), starts[order].astype(np.int32)

    def _slots(self, a, b):
        """Place of a block in the shift table."""
        return (a * np.int64(_FACTOR) + b) * 31 >> 3 & self.mask

    def search(self, words: list[bytes], numbers: dict[bytes, int]) -> Iterator[tuple[int, list]]:
        """Start and items of every occurrence of a pattern in `words`. Words skipped are never looked up."""
        length, block, mask, shift, number = self.length, self.block, self.mask, self.shift, numbers.get
        longest, back = length - block + 1, length - block
        at, last = back, len(words) - block
        while at <= last:
            a, b = number(words[at]) if block == 2 else 0, number(words[at + block - 1])
            if a is None or b is None:
                at += longest
                continue
            slot = (a * _FACTOR + b) * 31 >> 3 & mask
            if shift[slot]:
                at += shift[slot]
                continue
            items = self._confirm(slot, list(map(number, words[at - back:at + block])))
            if items:
                yield at - back, items
            at += 1

    def _confirm(self, slot: int, window: list[int | None]) -> list:
        """Items that hold exactly the words of `window`."""
        if None in window:
            return []
        total = 0
        for word in window:
            total = (total * _FACTOR + word + 1) & 0x3FFFFFFF
        key = slot << 30 | total
        low = bisect_left(self.keys, key)
        if low == len(self.keys) or self.keys[low] != key:
            return []
        starts = self.starts[low:bisect_right(self.keys, key, low)]
        same = (self.words[starts[:, None] + np.arange(self.length)] == window).all(1)
        return [self.items[i] for i in np.unique(self.first.searchsorted(starts[same], side="right") - 1)]


class Patterns:
    """Search tables for items given as (item_id, text), one for each length of pattern."""

    def __init__(self, items, window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        by_length: dict[int, tuple[list, list]] = {}
        for item, text in items:
            words = item_words(text)
            if words:
                ids, texts = by_length.setdefault(min(window, len(words)), ([], []))
                ids.append(item)
                texts.append(np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words], np.int32))
        self.tables = [WuManber(length, *by_length[length]) for length in sorted(by_length)]

    def mark(self, words: list[bytes], hit: bytearray, items: set) -> None:
        """Set `hit` for words that lie in an occurrence of a pattern, and add the items with such patterns."""
        for table in self.tables:
            for start, found in table.search(words, self.numbers):
                hit[start:start + table.length] = b"\x01" * table.length
                items.update(found)


def build_patterns(items, window: int = WINDOW) -> Patterns:
    """Search tables for items given as (item_id, text)."""
    return Patterns(items, window)


def find_hits(words: list[bytes], patterns: Patterns) -> tuple[int, set]:
    """Words that lie in an occurrence of a pattern, and the items those patterns belong to."""
    hit, items = bytearray(len(words)), set()
    patterns.mark(words, hit, items)
    return sum(hit), items


def _parts(items: Iterator, part_words: int) -> Iterator[list]:
    """Items in lists of at most `part_words` words; an item with more has a list of its own. At least one list."""
    part, size = [], 0
    for item, text in items:
        n = len(item_words(text))
        if part and size + n > part_words:
            yield part
            part, size = [], 0
        part.append((item, text))
        size += n
    yield part


_HITS = pa.struct([("hit", pa.binary()), ("items", pa.list_(pa.string()))])
_MARK = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("contaminated", pa.bool_())])


def _search(patterns: Broadcast, hits: str, first: bool, mark: str | None, least_percent: int):
    """Search texts for one part of the benchmark.

    Each part but the `first` takes the hits of earlier ones from column `hits` and adds its own. The last part
    replaces them with the verdict, named `mark`.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            earlier = [{"hit": None, "items": ()}] * batch.num_rows if first else batch.column(hits).to_pylist()
            for text, known in zip(batch.column("text"), earlier):
                words = item_words(text.as_py())
                hit, items = bytearray(known["hit"] or len(words)), set()
                patterns.value.mark(words, hit, items)
                n_hit, items = sum(hit), sorted({*known["items"], *map(str, items)})
                found.append({"hit": bytes(hit), "items": items} if not mark else {
                    "n_words": len(words), "n_hit": n_hit, "items": items,
                    "contaminated": n_hit > 0 and 100 * n_hit >= least_percent * len(words)})
            kept = batch.num_columns - (not first)
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], pa.array(found, _MARK if mark else _HITS)],
                                             names=[*batch.schema.names[:kept], mark or hits])

    return search


def mark_contamination(docs: DataFrame, benchmark: DataFrame, mark: str = "contamination",
                       window: int = WINDOW, least_percent: int = 5, part_words: int = 10_000_000) -> DataFrame:
    """`docs` (with a text column) and a struct column `mark` about benchmark passages in each text.

    The struct holds n_words, n_hit (words inside a passage), items (item_ids with passages, as sorted
    strings) and contaminated: there are hits, and they make up at least `least_percent` of all words.
    `benchmark` (item_id, text) is searched in parts of `part_words` words, whose tables every task holds in
    memory (about 200 MB); each further part reads the documents once more. Null and empty texts have no words
    on either side and match nothing. A column of `docs` named like `mark` is replaced.
    """
    docs = docs.drop(mark)
    spark, plain, hits = docs.sparkSession, docs, unused(docs, "hits")
    items = benchmark.select("item_id", "text").distinct().toLocalIterator()
    parts = [spark.sparkContext.broadcast(Patterns(part, window)) for part in _parts(items, part_words)]
    scratch = Scratch(spark, "contamination")
    for i, part in enumerate(parts[:-1]):
        found = docs.mapInArrow(_search(part, hits, i == 0, None, least_percent),
                                with_field(plain, hits, "struct<hit: binary, items: array<string>>"))
        docs = scratch.table(found, f"part-{i}")
    return docs.mapInArrow(_search(parts[-1], hits, len(parts) == 1, mark, least_percent), with_field(
        plain, mark, "struct<n_words: long, n_hit: long, items: array<string>, contaminated: boolean>"))
