"""An interpolated modified Kneser-Ney model of three words, counted in Spark and scored from mapped files.

Tokens are the words of a text, A-Z in lower case, and one end after the last.  The probability of a
token after the two before it is the discounted share of that triple, plus what the discounts leave
over times its probability after one word.  That is made alike from the pairs, and then from the
words.  A pair counts as often as different words come before it, and a word as often as different
words do; nothing comes before a text's start, so pairs that begin there count as often as they occur.

Counts move as blocks of sorted arrays.  The cuts form a grid by the hashes of a triple's words, so
the triples of a very frequent word or pair are spread over many cuts.  Each cut then sends on one sum
per pair, and the cuts of pairs send on one per word.  The texts are read once for each column of last
words, so only one column's triples are on their way at a time.  The model is kept as files of hashes
with their counts.  Workers map these files and look tokens up by binary search, so the model can be
larger than their memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_folder
from . import shared_files
from .tables import written
from .words import find_words, mix, text_slices

#: Words go by the leading 48 bits of their hashes.
_KEPT = np.uint64(0xFFFFFFFFFFFF0000)
_START, _END = np.uint64(0x53544152540000), np.uint64(0x454E440000)
#: Triples that a task gathers before it sorts them and adds up equal ones.
GATHERED_TRIPLES = 2_500_000
#: Sums kept for each context, a word or a pair: the counts of all that follow it, and how many
#: different ones follow that count once, twice and more often.
_CONTEXT = 4
#: A word has two more: how often it occurs, and how many different words come before it.
_SUMS = _CONTEXT + 2
#: The numbers of 10 bits with a 0 put before each bit.
_EVERY_OTHER = np.array([int(f"{n:b}", 4) for n in range(1 << 10)], np.uint64)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes whose leading bits are the words' own in turn, so any number of them cuts a grid.

    The first word's next bits follow, which keeps its pairs together within a cut.
    """
    grid = _EVERY_OTHER[first >> np.uint64(54)] << np.uint64(1) | _EVERY_OTHER[second >> np.uint64(54)]
    near = first << np.uint64(10) >> np.uint64(50) << np.uint64(30)
    return grid << np.uint64(44) | near | mix(first * np.uint64(0x9E3779B97F4A7C15) + second) >> np.uint64(34)


def triple_hashes(contexts: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes that begin with two bits of the last word's, then the leading ones of the context's."""
    both = mix(contexts * np.uint64(0x9E3779B97F4A7C15) + last) >> np.uint64(30)
    return last >> np.uint64(62) << np.uint64(62) | contexts >> np.uint64(36) << np.uint64(34) | both


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' tokens in a row, each text after a start mark; and where the texts begin."""
    words = find_words(texts)
    row = np.insert(words.hashes & _KEPT, np.repeat(words.first[1:], 2)[:-1],
                    np.tile([_END, _START], len(texts))[:-1].astype(np.uint64))
    return (np.concatenate([[_START], row]).astype(np.uint64),
            words.first[:-1] + 2 * np.arange(len(texts)))


def _cut(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, an index of each, and the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[begins], order[begins], np.add.reduceat(counts[order], begins) if len(keys) else counts[:0]


def _context_sums(contexts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct contexts, and the sums of each over the counts of what follows it."""
    kinds = np.stack([counts, counts == 1, counts == 2, counts > 2], axis=1).astype(np.int64)
    contexts, _, sums = _add_up(contexts, kinds)
    return contexts, sums


def _six_bytes(words: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(words, "<u8").view(np.uint8).reshape(-1, 8)[:, 2:]


def _parts(cuts: np.ndarray, *columns: np.ndarray) -> Iterator[dict]:
    """One row per cut, with that part of each column as bytes; the cuts are ascending."""
    edges = np.flatnonzero(np.concatenate([[True], cuts[1:] != cuts[:-1], [True]])) if len(cuts) else []
    for a, b in zip(edges[:-1], edges[1:]):
        yield {"cut": int(cuts[a])} | {f"c{i}": c[a:b].tobytes() for i, c in enumerate(columns)}


_BLOCKS = pa.schema([("cut", pa.int64()), ("c0", pa.binary()), ("c1", pa.binary()), ("c2", pa.binary()),
                     ("c3", pa.binary()), ("stats", pa.list_(pa.int64()))])
_BLOCKS_SQL = "cut long, c0 binary, c1 binary, c2 binary, c3 binary, stats array<long>"
#: Instead of a cut, rows of overall counts say what they are of.
_TRIPLE_STATS, _PAIR_STATS = -1, -2


def _count_triples(bits: int, columns: int, column: int) -> Callable:
    """Blocks of the triples whose last words' leading ``columns`` bits are ``column``."""
    def added(gathered: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        first, second, last = map(np.concatenate, zip(*gathered))
        triples, index, counts = _add_up(triple_hashes(pair_hashes(second, first), last), np.ones(len(first), np.int64))
        return pa.RecordBatch.from_pylist(
            list(_parts(_cut(triples, bits), *[_six_bytes(w[index]) for w in (first, second, last)], counts)), _BLOCKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for _, texts in text_slices(batch):
                tokens, _ = _tokens(texts)
                at = np.flatnonzero((tokens != _START) & (_cut(tokens, columns) == column))
                second, last = tokens[at - 1], tokens[at]
                # nothing comes before a start; the last word in that place spreads these over the cuts
                gathered.append((np.where(second == _START, last, tokens[at - 2]), second, last))
                size += len(at)
                if size > GATHERED_TRIPLES:
                    yield added(gathered)
                    gathered, size = [], 0
        if size:
            yield added(gathered)
    return run


def _column(table: pa.Table, name: str, dtype) -> np.ndarray:
    return np.concatenate([np.frombuffer(b, dtype) for b in table[name].to_pylist()])


def _word_column(table: pa.Table, name: str) -> np.ndarray:
    raw = _column(table, name, np.uint8).reshape(-1, 6)
    words = np.zeros((len(raw), 8), np.uint8)
    words[:, 2:] = raw
    return words.view("<u8")[:, 0]


def _how_many(counts: np.ndarray) -> list[int]:
    """How many counts there are of 1, 2, 3 and 4, how many in all, and their sum."""
    return [int((counts == n).sum()) for n in (1, 2, 3, 4)] + [len(counts), int(counts.sum())]


def _once(width: int) -> np.ndarray:
    """What most keys hold: they occur once, and as a context one thing follows, once."""
    return np.array([1, 1, 0, 0, 1, 1][:width])


def _write(folder: str, cut: int, name: str, keys: np.ndarray, values: np.ndarray) -> None:
    """Keys and their values in one file: keys alone for what occurs once, else with values of one byte, or of eight."""
    values = values if values.ndim == 2 else values[:, None]
    once = (values == _once(values.shape[1])).all(axis=1)
    large = (values > 255).any(axis=1)
    small = ~large & ~once
    parts = [keys[once], keys[small], keys[large], values[large].astype(np.int64), values[small].astype(np.uint8)]
    with shared_files.create(f"{folder}/{name}-{cut}") as file:
        file.write(np.array([part.nbytes for part in parts], np.int64).tobytes())
        for part in parts:
            file.write(part.tobytes())


#: The parts of a file, in their order; single bytes come last, so that the others are aligned.
_PARTS = ["once", "", "large", "large-counts", "counts"]


def _read(path: str) -> dict[str, np.ndarray]:
    raw = shared_files.memory_map(path, np.uint8)
    head = 8 * len(_PARTS)
    return dict(zip(_PARTS, np.split(raw[head:], np.cumsum(raw[:head].view(np.int64))[:-1])))


def _write_triples(folder: str, bits: int) -> Callable:
    """Writes a cut's triples and the sums of their contexts; returns the sums of the pairs that end them."""
    def run(table: pa.Table) -> pa.Table:
        cut = table["cut"][0].as_py()
        first, second, last = (_word_column(table, name) for name in ("c0", "c1", "c2"))
        contexts = pair_hashes(second, first)
        triples, index, counts = _add_up(triple_hashes(contexts, last), _column(table, "c3", np.int64))
        contexts, second, last = contexts[index], second[index], last[index]
        inner = second != _START
        _write(folder, cut, "triples", triples[inner], counts[inner])
        _write(folder, cut, "contexts", *_context_sums(contexts[inner], counts[inner]))
        pairs, index, sums = _add_up(pair_hashes(second, last), np.stack([np.where(inner, 1, counts), counts], axis=1))
        rows = list(_parts(_cut(pairs, bits), _six_bytes(second[index]), _six_bytes(last[index]), sums))
        return pa.Table.from_pylist(rows + [{"cut": _TRIPLE_STATS, "stats": [cut, *_how_many(counts[inner])]}], _BLOCKS)
    return run


def _write_pairs(folder: str, bits: int) -> Callable:
    """Writes a cut's pairs; returns the sums of their words."""
    def run(table: pa.Table) -> pa.Table:
        cut = table["cut"][0].as_py()
        if cut < 0:
            return table
        first, second = _word_column(table, "c0"), _word_column(table, "c1")
        pairs, index, both = _add_up(pair_hashes(first, second), _column(table, "c2", np.int64).reshape(-1, 2))
        counts, first, second = both[:, 0], first[index], second[index]
        _write(folder, cut, "pairs", pairs, counts)
        begins, following = _context_sums(first, counts)
        ends, _, ended = _add_up(second, np.stack([both[:, 1], np.ones(len(second), np.int64)], axis=1))
        words = np.union1d(begins, ends)
        sums = np.zeros((len(words), _SUMS), np.int64)
        sums[np.searchsorted(words, begins), :_CONTEXT] = following
        sums[np.searchsorted(words, ends), _CONTEXT:] = ended
        rows = list(_parts(_cut(words, bits), _six_bytes(words), sums))
        return pa.Table.from_pylist(rows + [{"cut": _PAIR_STATS, "stats": [cut, *_how_many(counts)]}], _BLOCKS)
    return run


def _write_words(folder: str) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        words, _, sums = _add_up(_word_column(table, "c0"), _column(table, "c1", np.int64).reshape(-1, _SUMS))
        cut = table["cut"][0].as_py()
        _write(folder, cut, "words", words, sums)
        # the start of a text is no token: it ends no pair
        company = sums[sums[:, -1] > 0, -1]
        return pa.table({"stats": pa.array([[cut, *_how_many(company), int(sums[:, _CONTEXT].sum())]], pa.list_(pa.int64()))})
    return run


def discounts(stats: list[int]) -> np.ndarray:
    """What to take off a count of 0, 1, 2, and 3 or more, from how many counts are 1, 2, 3 and 4.

    Where a small corpus lacks one of them, the discount is the part n / (n + 1) of the count.
    """
    n = stats[:4]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0
    found = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] and n[k] and n[0] else k / (k + 1) for k in (1, 2, 3)]
    return np.array([0.0, *[min(max(d, 0.05), k - 0.05) for k, d in zip((1, 2, 3), found)]])


def _spare(sums: np.ndarray, off: np.ndarray) -> np.ndarray:
    """The share that the discounts leave over in each context; all of it in unknown ones."""
    return np.where(sums[:, 0] > 0, sums[:, 1:_CONTEXT] @ off[1:] / np.maximum(sums[:, 0], 1), 1.0)


def _share(counts: np.ndarray, off: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.maximum(counts - off[np.minimum(counts, 3)], 0) / np.maximum(totals, 1)


@dataclass
class WordModel:
    """A model on disk: its folder, the number of leading bits that cut it, and its overall counts."""

    folder: str
    bits: int
    triples: list[int]
    pairs: list[int]
    words: list[int]  # the last is the number of tokens
    triple_cuts: set[int]
    cuts: set[int]
    word_cuts: set[int]
    _files: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_files": {}}

    def _file(self, name: str, cut: int, dtype) -> np.ndarray:
        name, _, part = name.partition("-")
        if (name, cut) not in self._files:
            self._files[name, cut] = _read(f"{self.folder}/{name}-{cut}")
        return self._files[name, cut][part].view(dtype)

    def _look_up(self, keys: np.ndarray, name: str, there: set[int], width: int = 1, cuts: np.ndarray | None = None) -> np.ndarray:
        """What the files hold for ascending keys; 0 for unknown ones."""
        out = np.zeros((len(keys), width), np.int64)
        cuts = _cut(keys, self.bits) if cuts is None else cuts
        edges = np.flatnonzero(np.concatenate([[True], cuts[1:] != cuts[:-1], [True]])) if len(keys) else []
        for a, b in zip(edges[:-1], edges[1:]):
            cut = int(cuts[a])
            if cut not in there:
                continue
            left = np.arange(a, b)
            for kind, dtype in ("-once", None), ("", np.uint8), ("-large", np.int64):
                known = self._file(f"{name}{kind}", cut, np.uint64)
                if len(known) and len(left):
                    at = np.minimum(np.searchsorted(known, keys[left]), len(known) - 1)
                    hit = known[at] == keys[left]
                    out[left[hit]] = (self._file(f"{name}{kind}-counts", cut, dtype).reshape(-1, width)[at[hit]] if dtype
                                      else _once(width))
                    left = left[~hit]
        return out

    def _context_sums(self, contexts: np.ndarray) -> np.ndarray:
        """The sums of ascending pairs as contexts, over the columns of last words."""
        columns = min(2, self.bits)
        rest = self.bits - columns
        # a triple's hash has two bits of the last word before the context's
        cuts = _cut(contexts, rest)
        return sum(self._look_up(contexts, "contexts", self.triple_cuts, _CONTEXT, cuts + (column << rest))
                   for column in range(1 << columns))

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per text: tokens, known tokens, log10 of its probability with each token alone, and in context."""
        row, begin = _tokens(texts)
        names, which = np.unique(row, return_inverse=True)
        sums = self._look_up(names, "words", self.word_cuts, _SUMS)
        seen, company = sums[:, _CONTEXT], sums[:, _CONTEXT + 1]
        tokens, kinds = self.words[6], self.words[4]
        alone = np.log10((seen + 0.5) / (tokens + 0.5 * (kinds + 1)))
        # continuation, with an even share for words never seen
        off = discounts(self.words)
        all_company = max(self.words[5], 1)
        n = self.words
        left = (off[1] * n[0] + off[2] * n[1] + off[3] * (n[4] - n[0] - n[1])) / all_company if n[4] else 1.0
        single = _share(company, off, all_company) + left / (kinds + 1)
        off = discounts(self.pairs)
        first, second = which[:-1], which[1:]
        pairs, at = np.unique(pair_hashes(row[:-1], row[1:]), return_inverse=True)
        counts = self._look_up(pairs, "pairs", self.cuts)[at, 0]
        chance = _share(counts, off, sums[first, 0]) + _spare(sums, off)[first] * single[second]
        # a text's first token has the start alone before it
        inner = np.flatnonzero((row[1:-1] != _START) & (row[2:] != _START))
        off = discounts(self.triples)
        contexts = pair_hashes(row[1:-1][inner], row[:-2][inner])
        triples, at = np.unique(triple_hashes(contexts, row[2:][inner]), return_inverse=True)
        counts = self._look_up(triples, "triples", self.triple_cuts)[at, 0]
        contexts, at = np.unique(contexts, return_inverse=True)
        before = self._context_sums(contexts)
        chance[inner + 1] = _share(counts, off, before[at, 0]) + _spare(before, off)[at] * chance[inner + 1]
        is_token = row[1:] != _START
        values = np.stack([is_token, is_token & (seen[second] > 0), is_token * alone[second], is_token * np.log10(chance)])
        return tuple(np.add.reduceat(values, begin, axis=1))


@contextmanager
def _shuffles_end_with_their_query(spark: SparkSession) -> Iterator[None]:
    """Files of a shuffle are deleted by Spark as soon as its query has ended."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def train(docs: DataFrame, folder: str | None = None, pairs_per_cut: int = 1_000_000) -> WordModel:
    """Count the word triples of all texts of ``docs`` and write the model's files.

    Each task adds up its own equal triples before they are sent.  The number of cuts follows the size
    of the texts, so that one has about ``pairs_per_cut`` pairs whatever the input.
    """
    spark = docs.sparkSession
    folder = folder or scratch_folder(spark, "word-model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(20, max(0, math.ceil(math.log2(1 + size / 6 / pairs_per_cut))))
    # every cut, of triples or of pairs, lies within one column
    columns = min(2, bits // 2)
    sums = []
    with _shuffles_end_with_their_query(spark):
        for column in range(1 << columns):
            triples = docs.select("text").mapInArrow(_count_triples(bits, columns, column), _BLOCKS_SQL)
            pairs = triples.groupBy("cut").applyInArrow(_write_triples(folder, bits), _BLOCKS_SQL)
            sums.append(written(pairs.groupBy("cut").applyInArrow(_write_pairs(folder, bits), _BLOCKS_SQL), "word-sums"))
        sums = reduce(DataFrame.unionAll, sums)
        stats = sums.where("cut < 0").select("cut", "stats").collect()
        words = sums.where("cut >= 0").groupBy("cut").applyInArrow(_write_words(folder), "stats array<long>").collect()
    triples, pairs = ([r for r in stats if r.cut == kind] for kind in (_TRIPLE_STATS, _PAIR_STATS))
    add = lambda rows: np.sum([r.stats[1:] for r in rows], axis=0).tolist() if rows else [0] * 7
    return WordModel(folder, bits, *map(add, (triples, pairs, words)),
                     *({r.stats[0] for r in rows} for rows in (triples, pairs, words)))


def score_texts(docs: DataFrame, model: WordModel) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every text.

    base_score takes each token by itself, with half a count added; score is the model's log10
    probability of the text.  A null or empty text is its end alone; repeated rows score alike.
    perplexity is 10 to the power of -score per token.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                tokens, known, alone, chance = model.score(texts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(tokens.astype(np.int64)), pa.array(known.astype(np.int64)),
                     pa.array(np.full(len(texts), model.words[6], np.int64)), pa.array(alone), pa.array(chance),
                     pa.array(10 ** (-chance / tokens))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double")
