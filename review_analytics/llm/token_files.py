"""Token files: every text as token ids, in order of doc_id, in a compact binary format.

Ids are replaced by their rank by frequency, so most fit in one byte.  A rank takes 1 to 4 bytes;
how many is said by 2 bits in separate control bytes, so a reader turns control bytes into lengths
by table lookup and gathers all values at once instead of going byte by byte.

A file is a row of blocks.  A block is a header of four 64-bit numbers (texts, control bytes, data
bytes, 0), then per text its doc_id, number of ids and number of data bytes as 64-bit numbers, then
all control bytes, then all data bytes.  The ranks' ids are in the file "ranks" beside them.
"""

from __future__ import annotations

import functools
import string
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_folder
from . import shared_files
from .tables import written
from .words import Words, find_words, text_slices

#: Words tokenized in one call; the tokenizer's own results take far more memory than the ids.
WORDS_AT_ONCE = 5_000
#: The most ids in a block of a file, which is read at once; a longer text is a block of its own.
BLOCK_IDS = 200_000
#: LENGTHS[c]: the lengths in bytes of the four values that control byte c describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
_NO_ID = -(1 << 63)


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    padded[: len(values)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.tobytes(), data.tobytes()


class TextEncoder:
    """Token ids of whole texts, each followed by the end id.

    With ``by_word`` each distinct word is tokenized once and remembered.  That gives the same ids
    for tokenizers that drop white space, since none of their tokens reaches across it.
    """

    def __init__(self, path: str, end_id: int, by_word: bool, remembered_words: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        self.by_word, self.remembered_words = by_word, remembered_words
        self.size = max(self.tokenizer.get_vocab_size(), end_id + 1)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.ignores_case = all(ids(c) == ids(c.lower()) for c in string.ascii_uppercase)
        # these are found as they are written, before letters are made lower case
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.ids, self.used = np.zeros(1 << 20, np.uint16 if self.size <= 1 << 16 else np.uint32), 0
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int32)
        # two sorted tables of word hashes with their entries; the second takes what is new
        none = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.known = [none, none]

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(texts), WORDS_AT_ONCE if self.by_word else 50):
            part = texts[at : at + (WORDS_AT_ONCE if self.by_word else 50)]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, counts[-1].sum()))
        return np.concatenate(ids), np.concatenate(counts)

    def _entries(self, hashes: np.ndarray) -> np.ndarray:
        """The words' entries; -1 for new ones."""
        out = np.full(len(hashes), -1, np.int64)
        for names, entries in self.known:
            if len(names):
                at = np.minimum(np.searchsorted(names, hashes), len(names) - 1)
                out = np.where(names[at] == hashes, entries[at], out)
        return out

    def _learn(self, words: Words, hashes: np.ndarray, where: np.ndarray) -> None:
        ids, counts = self._encode(words.strings(where))
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids) // 2, len(ids)), self.ids.dtype)])
        self.ids[self.used : self.used + len(ids)] = ids
        entries = np.arange(len(self.starts), len(self.starts) + len(hashes), dtype=np.int32)
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts.astype(np.int32)])
        self.used += len(ids)
        self.known[1] = self._merged(self.known[1], (hashes, entries))
        if len(self.known[1][0]) > 100_000 + len(self.known[0][0]) // 4:
            self.known = [self._merged(*self.known), (hashes[:0], entries[:0])]

    @staticmethod
    def _merged(*tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        names, entries = map(np.concatenate, zip(*tables))
        order = np.argsort(names, kind="stable")
        return names[order], entries[order]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of each text's."""
        if not self.by_word:
            ids, counts = self._encode(texts.to_pylist())
        else:
            if len(self.starts) > self.remembered_words:
                self._forget()
            words = find_words(texts, self.ignores_case)
            raw = words.data.tobytes()
            if self.ignores_case and any(token in raw for token in self.added):
                words = find_words(texts, lower=False)
            hashes, where, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            new = self._entries(hashes) < 0
            if new.any():
                self._learn(words, hashes[new], where[new])
            which = self._entries(hashes)[which]
            per_word = self.counts[which]
            to = np.concatenate([[0], np.cumsum(per_word)])
            ids = self.ids[np.repeat(self.starts[which] - to[:-1], per_word) + np.arange(to[-1])]
            counts = np.diff(to[words.first])
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1


@functools.lru_cache(1)
def _encoder(*settings) -> TextEncoder:
    return TextEncoder(*settings)


def _tokenize(settings: tuple) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(*settings)
        for batch in batches:
            for rows, texts in text_slices(batch):
                ids, counts = encoder(texts)
                raw, to = ids.astype(encoder.ids.dtype), np.cumsum(counts)
                ends = np.concatenate([[0], to]) * raw.itemsize
                column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(to), [None, pa.py_buffer(ends), pa.py_buffer(raw)])
                yield pa.RecordBatch.from_arrays([rows.column(0), column.cast(pa.binary())], ["doc_id", "ids"])
    return run


def _ids(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column in a row, and where each text's begin and end."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    size = np.dtype(dtype).itemsize
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(dtype), (ends - ends[0]) // size


def _count_ids(dtype: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            if len(batch):
                more = np.bincount(_ids(batch.column(0), dtype)[0], minlength=len(counts))
                more[: len(counts)] += counts
                counts = more
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], ["id", "n"])
    return run


def _encode_texts(rank: np.ndarray, bounds: np.ndarray, dtype: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                ids, ends = _ids(rows.column(1), dtype)
                ranks, doc_ids = rank[ids], rows.column(0).fill_null(_NO_ID)
                coded = [encode_values(ranks[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(np.searchsorted(bounds, doc_ids.to_numpy(), "left").astype(np.int32)),
                     pa.array(np.diff(ends).astype(np.int64)), pa.array([c for c, _ in coded], pa.binary()),
                     pa.array([d for _, d in coded], pa.binary())], ["doc_id", "file", "n", "control", "data"])
    return run


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive texts that make up a block."""
    to = np.cumsum(batch.column(2).to_numpy())
    at = 0
    while at < len(to):
        end = max(at + 1, int(np.searchsorted(to, (to[at - 1] if at else 0) + BLOCK_IDS, "right")))
        yield batch.slice(at, end - at)
        at = end


def _write_files(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, number, docs, ids = f"{folder}/{uuid.uuid4().hex}.tokens", None, 0, 0, 0
        for batch in chain.from_iterable(map(_blocks, batches)):
            file = file or shared_files.create(path)
            number = batch.column(1)[0].as_py()
            control, data = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            sizes = np.array([len(d) for d in data], np.int64)
            file.write(np.array([len(batch), sum(map(len, control)), sizes.sum(), 0], "<i8").tobytes())
            for column in batch.column(0).to_numpy(), batch.column(2).to_numpy(), sizes:
                file.write(column.astype("<i8").tobytes())
            file.write(b"".join(control)), file.write(b"".join(data))
            docs, ids = docs + len(batch), ids + int(batch.column(2).to_numpy().sum())
        if file:
            file.close()
            yield pa.RecordBatch.from_pylist([{"file": number, "path": path, "docs": docs, "ids": ids}])
    return run


def read_blocks(raw: bytes, id_of: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of a file: the doc_ids, the number of ids of each text, and all ids."""
    at = 0
    while at < len(raw):
        docs, controls, datas, _ = np.frombuffer(raw, "<i8", 4, at)
        doc_ids, counts, sizes = np.frombuffer(raw, "<i8", 3 * docs, at + 32).reshape(3, -1)
        at += 32 + 24 * docs
        control = np.frombuffer(raw, np.uint8, controls, at)
        data = np.frombuffer(raw, np.uint8, datas, at + controls)
        at += controls + datas
        # every text begins a control byte of its own; the rest of its last one is skipped
        lengths = LENGTHS[control].ravel()
        groups = -(-counts // 4)
        slots = np.repeat((np.cumsum(groups) - groups) * 4 - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        lengths = lengths[slots]
        begin = np.cumsum(lengths) - lengths
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        values = padded[begin].astype(np.uint32)
        for byte in 1, 2, 3:
            more = np.flatnonzero(lengths > byte)
            values[more] |= padded[begin[more] + byte].astype(np.uint32) << np.uint32(8 * byte)
        yield doc_ids, counts, id_of[values]


def _read_files(ranks: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_of = np.frombuffer(shared_files.read(ranks), "<u4")
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                for doc_ids, counts, ids in read_blocks(shared_files.read(row["path"]), id_of):
                    to = np.cumsum(counts)
                    raw, begin = ids.astype("<u4").tobytes(), to - counts
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, mask=doc_ids == _NO_ID), pa.array(start + begin), pa.array(counts),
                         pa.array([raw[4 * a : 4 * b] for a, b in zip(begin, to)], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])
                    start += int(to[-1])
    return run


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
                      by_word: bool = True, ids_per_file: int = 4_000_000,
                      remembered_words: int = 3_000_000) -> tuple[DataFrame, str]:
    """Write the token ids of all texts; returns the list of files and their folder.

    ``docs`` has an integer doc_id and text; other columns are ignored.  A null or empty text is the
    end id alone.  Rows go by doc_id, null first; rows with the same doc_id keep no order among
    themselves.  An empty table gives no files.  ``by_word``: see TextEncoder; a
    worker starts afresh after ``remembered_words`` words, about 40 bytes each.

    Texts are tokenized once, into a table of plain ids.  From it the ids are counted, one row per id
    and task, and every text goes, already compact, to the file that its doc_id falls in.
    """
    from tokenizers import Tokenizer

    folder = folder or scratch_folder(docs.sparkSession, "tokens")
    dtype = "<u2" if max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _tokenize((tokenizer, end_id, by_word, remembered_words)), "doc_id long, ids binary")
    texts = written(texts, "token-ids", compression="zstd")
    # one row per id of the vocabulary at most
    counted = texts.select("ids").mapInArrow(_count_ids(dtype), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counted = counted.sort_values(["n", "id"], ascending=[False, True])
    id_of = counted["id"].to_numpy("uint32")
    rank = np.zeros(int(id_of.max()) + 1 if len(id_of) else 1, np.uint32)
    rank[id_of] = np.arange(len(id_of), dtype=np.uint32)
    with shared_files.create(f"{folder}/ranks") as file:
        file.write(id_of.astype("<u4").tobytes())
    files = 1 + int(counted["n"].sum()) // ids_per_file
    cuts = texts.agg(F.percentile_approx("doc_id", [i / files for i in range(1, files)], 100 * files)).first()[0] if files > 1 else []
    bounds = np.unique(np.array(cuts or [], np.int64))
    placed = texts.mapInArrow(_encode_texts(rank, bounds, dtype), "doc_id long, file int, n long, control binary, data binary")
    listed = (placed.repartitionById(len(bounds) + 1, F.col("file")).sortWithinPartitions("doc_id")
              .mapInArrow(_write_files(folder), "file long, path string, docs long, ids long"))
    return written(listed, "token-file-list"), folder


def read_token_files(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """The texts of token files: doc_id, start (ids before it), n_tokens and ids (32-bit, little-endian)."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    return (placed.select("path", "start").repartition(max(1, files.count()), "path")
            .mapInArrow(_read_files(f"{folder}/ranks"), "doc_id long, start long, n_tokens long, ids binary"))
