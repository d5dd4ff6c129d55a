"""Write a corpus as token files that can be searched without unpacking them, and read them back.

Documents are sorted by doc_id and encoded. Each file holds some consecutive documents: their ids, the
place where each one starts, and all their token ids as a wavelet matrix. Files are NumPy archives
(`.npz`). They are written through Arrow's file systems, so the folder may be any store those reach.
"""

from __future__ import annotations

import io
import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .wavelet import WaveletMatrix

END_ID = 0


#: Kinds of bytes: letters and digits (with all of non-ASCII), full stop and comma, white space, the rest.
_KINDS = bytes(
    ord("a" if chr(b).isalnum() or b >= 128 else "." if b in b".," else "n" if b == 10 else " " if b == 32 else
        "t" if chr(b).isspace() else "p") for b in range(256))


class _Numbers(dict):
    """Numbers pieces in order of appearance and lists the new ones. None is the end of a document."""

    def __init__(self, known: dict[str | None, int]):
        super().__init__(known)
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        self.new.append(piece)
        return number


class Encoder:
    """Token ids of many texts, encoding every distinct piece of text once.

    Byte-level BPE vocabularies split a text before they look up tokens: before a space with a word behind
    it, around a line break, and between a letter or digit and a full stop or comma. A text cut at such
    places has the tokens of its pieces. Other tokenizers, texts that hold a special token's string, which is
    encoded as that token, and texts with longer runs of white space, whose parting depends on what follows, are
    encoded whole.
    """

    def __init__(self, path: str, max_pieces: int = 700_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.max_pieces = max_pieces
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        split = config.get("pre_tokenizer") or {}
        self.by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
                         and not config.get("normalizer") and all(t["special"] for t in config.get("added_tokens", [])))
        self.special = [t["content"] for t in config.get("added_tokens", [])]
        # A byte-level vocabulary writes every byte as one character.
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.widths[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.pieces = _Numbers({"": 0, None: 1})
        self.tokens = np.array([END_ID], np.uint32)
        self.starts = np.zeros(2, np.int64)
        self.sizes = np.array([0, 1], np.int64)

    def _learn(self) -> None:
        """Encode the new pieces and remember their tokens.

        Pieces that start with a space can stand in one string, whose tokens are told apart by their
        bytes; that saves most of the time for short pieces.
        """
        new, self.pieces.new = self.pieces.new, []
        joins = np.array([self.by_piece and p[0] == " " and not p[-1].isspace() for p in new], bool)
        joined = [new[i] for i in np.flatnonzero(joins)]
        runs = [joined[i:i + 500] for i in range(0, len(joined), 500)]
        texts = ["".join(run) for run in runs] + [new[i] for i in np.flatnonzero(~joins)]
        ids = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = [np.zeros(0, np.int64)]
        for run, tokens in zip(runs, ids):
            ends = np.cumsum([len(p) if p.isascii() else len(p.encode()) for p in run])
            counts.append(np.diff(np.searchsorted(np.cumsum(self.widths[tokens]), ends, side="right"), prepend=0))
        counts = np.concatenate([*counts, np.array([len(tokens) for tokens in ids[len(runs):]], np.int64)])
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        sizes, starts = np.empty(len(new), np.int64), np.empty(len(new), np.int64)
        sizes[order] = counts
        starts[order] = len(self.tokens) + np.cumsum(counts) - counts
        self.sizes, self.starts = np.concatenate([self.sizes, sizes]), np.concatenate([self.starts, starts])
        self.tokens = np.concatenate([self.tokens, *ids])

    def _cut(self, text: str) -> list[str]:
        """The text in pieces whose tokens do not depend on each other."""
        if not self.by_piece or "\0" in text or any(token in text for token in self.special):
            return [text]
        kinds = text.encode("utf-8", "replace").translate(_KINDS)
        if b"  " in kinds or b" n" in kinds or b" t" in kinds or b"nnn" in kinds or b"nn " in kinds or b"t" in kinds or kinds[-1:] in b" n":
            return [text]
        others = set() if text.isascii() else {c for c in set(text) if c > "\x7f"}
        if any(map(str.isspace, others)):
            return [text]
        text = text.replace("\n", "\0\n\0").replace(" ", "\0 ")
        if all(map(str.isalpha, others)) and not (b"p." in kinds or b".." in kinds or b" ." in kinds):
            text = text.replace(",", "\0,").replace(".", "\0.")
        return text.split("\0")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, each followed by the end id, and the number of ids of each text."""
        if len(self.pieces) > self.max_pieces:
            self._forget()
        parts = []
        for text in texts:  # one by one, while the pieces are in the processor's cache
            pieces = self._cut(text)
            pieces.append(None)
            parts.append(np.fromiter(map(self.pieces.__getitem__, pieces), np.int64, len(pieces)))
        index = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        ends = np.cumsum([len(part) for part in parts], dtype=np.int64) - 1
        if self.pieces.new:
            self._learn()
        taken = self.sizes[index]
        after = np.cumsum(taken)
        ids = self.tokens[np.repeat(self.starts[index] - (after - taken), taken) + np.arange(after[-1] if len(after) else 0)]
        return ids, np.diff(after[ends], prepend=0)


def _qualified(spark: SparkSession, folder: str) -> str:
    """The folder with its file system: a path without one means the same to Arrow as to Spark then."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path in it for a qualified path."""
    return (fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")) if uri.startswith("file:") else fs.FileSystem.from_uri(uri)


def _save(folder: str, name: str, doc_ids: list, sizes: np.ndarray, ids: np.ndarray) -> str:
    """Write one token file and return its path."""
    buffer = io.BytesIO()
    np.savez(buffer, doc_ids=np.array([0 if i is None else i for i in doc_ids], np.int64),
             known=np.array([i is not None for i in doc_ids], bool), starts=np.cumsum(sizes) - sizes,
             **WaveletMatrix.build(ids).arrays())
    store, root = _store(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/{name}") as out:
        out.write(buffer.getbuffer())
    return f"{folder}/{name}"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, file_tokens: int = 8_000_000,
                      slice_chars: int = 1_000_000) -> DataFrame:
    """Encode `docs` (doc_id, text) in ascending doc_id order and write token files into `folder`.

    `tokenizer` names a tokenizers file that every executor can read. A file is closed after the document
    with which it reaches `file_tokens`. Null texts count as empty and null ids come first; each document
    ends with id 0; rows of one doc_id stand together. Returns the list of files in order: part, file_no, path,
    n_docs, n_tokens, also kept as Parquet under `folder`/files. A task that is repeated writes files of
    new names, and only those of the finished attempt are in the list.
    """
    folder = _qualified(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, attempt, files = _encoder(tokenizer), TaskContext.get().partitionId(), uuid.uuid4().hex[:8], 0
        doc_ids, sizes, parts, tokens = [], [], [], 0

        def close() -> pa.RecordBatch:
            name = f"{part:06d}-{files:05d}-{attempt}.npz"
            counts = np.concatenate(sizes)
            path = _save(folder, name, doc_ids, counts, np.concatenate(parts))
            return pa.RecordBatch.from_pydict({"part": [part], "file_no": [files], "path": [path], "n_docs": [len(doc_ids)],
                                               "n_tokens": [int(counts.sum())]})

        for keys, texts in _slices(batches, slice_chars):
            ids, counts = encoder.encode(texts)
            doc_ids += keys
            sizes.append(counts)
            parts.append(ids)
            tokens += len(ids)
            if tokens >= file_tokens:
                yield close()
                doc_ids, sizes, parts, tokens, files = [], [], [], 0, files + 1
        if doc_ids:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, "part long, file_no long, path string, n_docs long, n_tokens long").write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files").orderBy("part", "file_no")


_encoders: dict[str, Encoder] = {}


def _encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file; later tasks find its pieces."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def _slices(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[tuple[list, list[str]]]:
    """Documents in groups of about `chars` characters."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column("doc_id"), batch.column("text")):
            keys.append(key.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= chars:
                yield keys, texts
                keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def load_file(path: str) -> tuple[list, np.ndarray, WaveletMatrix]:
    """Document ids, starts and tokens of one token file."""
    store, name = _store(path)
    with store.open_input_file(name) as file:
        arrays = np.load(io.BytesIO(file.read()))
    ids = [int(i) if known else None for i, known in zip(arrays["doc_ids"], arrays["known"])]
    return ids, arrays["starts"], WaveletMatrix(*[arrays[name] for name in WaveletMatrix.FIELDS])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """What the token files of `folder` hold, per document.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (CRC-32 of the ids as
    little-endian unsigned 32-bit integers).
    """
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("part", "file_no").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset in zip(batch.column("path").to_pylist(), batch.column("offset").to_pylist()):
                doc_ids, starts, matrix = load_file(path)
                ids = matrix.to_array().astype("<u4", copy=False)
                ends = np.append(starts[1:], len(ids))
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64()), pa.array(starts + offset), pa.array(ends - starts),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.repartition(max(1, files.count()), "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
