"""Reject repetitive and incompressible texts by how far zstandard shrinks them.

The ratio of a text's bytes to its compressed bytes grows with its length, as a longer text offers more
to refer back to. Each length band therefore has limits of its own. The whole text is held against the
band of its length, and every full chunk of fixed size against the chunk limits, so that a noisy or
repetitive stretch inside a long text is found as well.

The limits come from the corpus itself: most texts of one length shrink nearly alike, so a text far from
the median of its band is unusual. Bands with too few texts to tell have fixed, wide limits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, log2
from statistics import median

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch
from .text import encoded

_SPACE_AND_TAILS = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Bands:
    """Limits of bytes / compressed bytes.

    `whole` lists (bytes up to, lowest ratio, highest ratio) in ascending order. A document fails on its
    chunks when more than `bad_chunks` of its full chunks lie outside `chunk`.
    """

    whole: tuple[tuple[float, float, float], ...] = (
        (256, 1.1, 2.2), (512, 1.25, 2.4), (1024, 1.4, 2.6), (2048, 1.45, 2.8), (8192, 1.5, 3.2), (65536, 1.5, 4.0),
        (float("inf"), 1.5, 5.0))
    chunk_bytes: int = 2048
    chunk: tuple[float, float] = (1.45, 3.0)
    bad_chunks: float = 0.2
    level: int = 3


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found at least twice in the text."""
    n = len(words)
    if n < 4:
        return 0
    last = dict(zip(words, range(n)))
    ids = np.fromiter(map(last.__getitem__, words), np.int64, n)
    pairs = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= again
    return int(covered.sum())


def base_counts(data: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and repeated words of a text."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (len(words), len(data.translate(None, _SPACE_AND_TAILS)), len(data) - len(data.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def ratios(data: bytes, compressor, chunk_bytes: int) -> tuple[float, list[float]]:
    """Compression ratio of the whole text and of each of its full chunks; 1 for an empty text."""
    ratio = lambda part: len(part) / len(compressor.compress(part)) if part else 1.0
    return ratio(data), [ratio(data[i:i + chunk_bytes]) for i in range(0, len(data) - chunk_bytes + 1, chunk_bytes)]


def within_bands(size: int, whole: float, chunks: list[float], bands: Bands) -> bool:
    """Whether the ratios of a text of `size` bytes respect the limits."""
    _, low, high = next(band for band in bands.whole if size <= band[0])
    outside = sum(not bands.chunk[0] <= ratio <= bands.chunk[1] for ratio in chunks)
    return low <= whole <= high and outside <= bands.bad_chunks * len(chunks)


#: Learned bands per doubling of the length.
STEPS = 4
#: Distance of the limits from the median, in standard deviations. Short and varied texts reach further down.
BELOW, ABOVE = 4.5, 3.0
#: Standard deviations between the lowest tenth and the median of a normal distribution.
_TENTH = 1.2816


def learn_bands(measured: DataFrame, bands: Bands = Bands(), least: int = 50) -> Bands:
    """`bands` with the limits that the texts of `measured` (copy, band, ratio, chunks, base_failed) suggest.

    The deviation is taken from the lower half of the ratios, which repetitive texts do not widen. Copies
    of a text count once. Each limit is the median over up to five neighbouring bands, so that many
    similar texts of one length do not narrow it. Where fewer than `least` texts or chunks are known, the
    limits of `bands` stay.
    """
    texts = measured.where("NOT base_failed").dropDuplicates(["copy"])
    spread = lambda ratio: (F.percentile_approx(ratio, [0.1, 0.5]).alias("at"), F.count("*").alias("n"))
    limits = lambda at: (at[1] - BELOW * (at[1] - at[0]) / _TENTH, at[1] + ABOVE * (at[1] - at[0]) / _TENTH)
    known = {r["band"]: limits(r["at"]) for r in texts.groupBy("band").agg(*spread("ratio")).where(F.col("n") >= least).collect()}
    whole = []
    for band in range(min(known, default=0), max(known, default=-1) + 1):
        size = 2 ** (band / STEPS)
        low, high = next(b[1:] for b in bands.whole if size <= b[0])
        if band in known:
            reach = next(k for k in (2, 1, 0) if all(band + i in known for i in range(-k, k + 1)))
            low, high = (median(known[band + i][side] for i in range(-reach, reach + 1)) for side in (0, 1))
        whole.append((size, low, high))
    if whole:
        before = 2 ** ((min(known) - 1) / STEPS)
        low, high = next(b[1:] for b in bands.whole if before <= b[0])
        whole = [b for b in bands.whole if b[0] < before] + [(before, low, high)] + whole
        whole += [b for b in bands.whole if b[0] > whole[-1][0]]
    chunk = texts.select(F.explode("chunks").alias("ratio")).agg(*spread("ratio")).first()
    return replace(bands, whole=tuple(whole) or bands.whole, chunk=limits(chunk["at"]) if chunk["n"] >= least else bands.chunk)


def compression_quality(docs: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """Judge every text of `docs` (doc_id, text) by base counts and the compression bands of the corpus.

    `bands` holds the limits for lengths of which `docs` has too few texts.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ratio, bad_chunks,
    base_failed (under 50 words, or over half of them in repeated 3-word windows) and kept. Null and
    empty texts have no words and fail; repeated rows are judged each.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from xxhash import xxh3_64_intdigest

        compressor = zstandard.ZstdCompressor(level=bands.level, write_content_size=False)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                data = encoded(text.as_py())
                counts = base_counts(data)
                failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
                rows.append((*counts, *ratios(data, compressor, bands.chunk_bytes), failed, len(data),
                             ceil(STEPS * log2(max(1, len(data)))), xxh3_64_intdigest(data) - (1 << 63)))
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             names=["doc_id", *names, "size", "band", "copy"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = batch.column("chunks").to_pylist()
            bad = [sum(not learned.chunk[0] <= ratio <= learned.chunk[1] for ratio in row) for row in chunks]
            kept = [not failed and within_bands(size, whole, row, learned) for failed, size, whole, row in zip(
                *(batch.column(c).to_pylist() for c in ("base_failed", "size", "ratio")), chunks)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", *names[:6])), pa.array(bad, pa.int64()), batch.column("base_failed"),
                 pa.array(kept, pa.bool_())], names=["doc_id", *names[:6], "bad_chunks", "base_failed", "kept"])

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "chunks", "base_failed"]
    kinds = [pa.int64()] * 5 + [pa.float64(), pa.list_(pa.float64()), pa.bool_()] + [pa.int64()] * 3
    docs = docs.select("doc_id", "text")
    counts = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, "
              "n_dup_lines long, n_repeat_words long, ratio double")
    measured = Scratch(docs.sparkSession, "compression").table(docs.mapInArrow(
        measure, f"{counts}, chunks array<double>, base_failed boolean, size long, band long, copy long"), "measured")
    learned = learn_bands(measured, bands)
    return measured.mapInArrow(judge, f"{counts}, bad_chunks long, base_failed boolean, kept boolean")
