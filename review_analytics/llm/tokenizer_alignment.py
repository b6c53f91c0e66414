"""How the tokens of two tokenizers correspond: which ones cover the same bytes, text by text.

Both tokenizers cut a text into tokens that end at certain bytes.  The list with fewer ends drives a
galloping search into the other: each end starts from a guess, doubles its steps until it has passed
its place, and halves the range that is left.  Ends that both lists have cut the tokens into groups,
and the differences between neighbouring places say which tokens overlap.

The links between overlapping tokens are counted per pair of ids over all texts.  There can't be more
pairs than the two vocabularies allow.  Their counts are kept in sorted files that workers map, so
the texts are scored without sending their links to other machines.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_folder
from . import shared_files
from .tables import written
from .words import text_slices

#: Words given to a tokenizer as one text, which costs half as much as each on its own, and such texts
#: in one call; the tokenizers' own results take far more memory than the ids.
WORDS_JOINED, GROUPS_AT_ONCE = 32, 64
#: Words whose ids a worker remembers before it starts anew, and how many ids they may have.
REMEMBERED_WORDS, REMEMBERED_IDS = 500_000, 4_000_000
#: Links that a task gathers before it adds up equal ones.
GATHERED_LINKS = 4_000_000
#: Files that the counts are cut into, by the second tokenizer's id.
CUTS = 64
_SPLIT = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
_IN_WHITE_SPACE = re.compile(r"\s \s")


def _byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write visible bytes as themselves, and the others as U+0100 onwards."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level tokenizer file of the tokenizers library; a space is put before the text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        in_bytes = _byte_characters()
        self.tokens = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            plain = all(c in in_bytes for c in token)
            self.tokens[i] = bytes(in_bytes[c] for c in token) if plain else token.encode()

    def __call__(self, texts: list[str]) -> list[list[int]]:
        found = self.tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)
        return [e.ids for e in found]


class PieceTokenizer:
    """A sentencepiece model file that writes a space as U+2581 and puts one before the text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(pieces)]

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@functools.lru_cache(4)
def _tokenizer(path: str) -> ByteTokenizer | PieceTokenizer:
    return (ByteTokenizer if path.endswith(".json") else PieceTokenizer)(path)


def split_words(text: str) -> list[str]:
    """The text cut at spaces, so that the words have the tokens of the whole text.

    No token of either tokenizer reaches from a word over the space behind it, and both put a space
    before what they get.  Spaces that follow white space may be part of a token with it.
    """
    if "  " in text or text[:1] == " " or text[-1:] == " " or _IN_WHITE_SPACE.search(text):
        return _SPLIT.split(text)
    return text.split(" ")


class WordIds:
    """Both tokenizers' ids of whole texts; each distinct word is tokenized once and remembered."""

    def __init__(self, paths: tuple[str, str]):
        self.tokenizers = [_tokenizer(p) for p in paths]
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.spelled = np.zeros(0, bool)
        # for each tokenizer the ids of all words in a row, and where each word's begin
        self.ids = [np.zeros(0, _id_type(t)) for t in self.tokenizers]
        self.first = [np.zeros(1, np.int64) for _ in self.tokenizers]

    def _learn(self, words: list[str]) -> None:
        # a word that ends in white space may have other tokens when another word follows
        alone = [w for w in words if not w or w[-1].isspace()]
        apart = set(alone)
        words = [w for w in words if w not in apart]
        groups = [words[a : a + WORDS_JOINED] for a in range(0, len(words), WORDS_JOINED)] + [[w] for w in alone]
        spelled = np.ones(len(words) + len(alone), bool)
        for side, tokenizer in enumerate(self.tokenizers):
            parts = []
            for a in range(0, len(groups), GROUPS_AT_ONCE):
                some = groups[a : a + GROUPS_AT_ONCE]
                parts.append(_take_apart(tokenizer, some, tokenizer([" ".join(g) for g in some])))
            counts, ids = map(np.concatenate, zip(*parts))
            spelled &= counts > 0
            self.ids[side] = np.concatenate([self.ids[side], ids])
            self.first[side] = np.concatenate([self.first[side], self.first[side][-1] + np.cumsum(counts)])
        self.place.update(zip(chain(words, alone), range(len(self.place), len(self.place) + len(spelled))))
        self.spelled = np.concatenate([self.spelled, spelled])

    def __call__(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Each text's ids as bytes; none if either tokenizer's tokens don't spell the text."""
        texts = [split_words(t) if t else [] for t in texts]
        words = set().union(*texts)
        new = words.difference(self.place)
        if len(self.place) + len(new) > REMEMBERED_WORDS or len(self.ids[0]) > REMEMBERED_IDS:
            self._forget()
            new = words
        if new:
            self._learn(list(new))
        ends = np.cumsum([0, *map(len, texts)])
        which = np.fromiter(map(self.place.__getitem__, chain.from_iterable(texts)), np.int64, ends[-1])
        wrong = np.concatenate([[0], np.cumsum(~self.spelled[which])])[ends]
        wrong = wrong[1:] > wrong[:-1]
        out = []
        for ids, first in zip(self.ids, self.first):
            begin, count = first[which], first[which + 1] - first[which]
            to = np.concatenate([[0], np.cumsum(count)])
            held = ids[np.repeat(begin - to[:-1], count) + np.arange(to[-1])].tobytes()
            cuts = (to[ends] * ids.itemsize).tolist()
            out.append([b"" if w else held[a:b] for w, a, b in zip(wrong, cuts, cuts[1:])])
        return list(zip(*out))


def _take_apart(tokenizer: ByteTokenizer | PieceTokenizer, groups: list[list[str]],
                found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """How many ids each word has, 0 if they don't spell it, and all ids; ``found`` has those of each group."""
    words = list(chain.from_iterable(groups))
    spelling = list(map(tokenizer.tokens.__getitem__, chain.from_iterable(found)))
    if b"".join(spelling) == b" " + " ".join(words).encode():
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        token_ends = np.cumsum(list(map(len, spelling)))
        last = np.searchsorted(token_ends, ends)
        if np.array_equal(token_ends[last], ends):
            return np.diff(last, prepend=-1), np.fromiter(chain.from_iterable(found), _id_type(tokenizer))
    if len(words) == 1:
        return np.zeros(1, np.int64), np.zeros(0, _id_type(tokenizer))
    if len(groups) == 1:
        groups, found = [[w] for w in words], tokenizer(words)
    parts = [_take_apart(tokenizer, [g], [f]) for g, f in zip(groups, found)]
    return tuple(map(np.concatenate, zip(*parts)))


@functools.lru_cache(1)
def _word_ids(paths: tuple[str, str]) -> WordIds:
    return WordIds(paths)


def _encode(paths: tuple[str, str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                ids = _word_ids(paths)(texts.to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *[pa.array(column, pa.binary()) for column in zip(*ids)]], ["doc_id", "first", "second"])
    return run


def _id_type(tokenizer: ByteTokenizer | PieceTokenizer) -> np.dtype:
    return np.dtype(np.uint16 if len(tokenizer.tokens) <= 1 << 16 else np.uint32)


def gallop(sought: np.ndarray, among: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """For each sought value how many of the ascending values ``among`` are smaller.

    All searches take their steps together.  One takes about twice the logarithm of the distance
    between its guess and its place, however long the lists are.
    """
    # among[low] < sought <= among[high]; -1 and the length stand for values outside
    low, high = guess - 1, guess.copy()
    go, step = np.flatnonzero(low >= 0), 1
    while len(go := go[among[low[go]] >= sought[go]]):
        high[go] = low[go]
        low[go] = np.maximum(low[go] - step, -1)
        go, step = go[low[go] >= 0], step * 2
    go, step = np.flatnonzero(high < len(among)), 1
    while len(go := go[among[high[go]] < sought[go]]):
        low[go] = high[go]
        high[go] = np.minimum(high[go] + step, len(among))
        go, step = go[high[go] < len(among)], step * 2
    while len(go := np.flatnonzero(high - low > 1)):
        middle = (low[go] + high[go]) // 2
        less = among[middle] < sought[go]
        low[go[less]], high[go[~less]] = middle[less], middle[~less]
    return high


@dataclass
class Alignment:
    """Two lists of tokens over the same bytes; text i has the tokens firsts[i] to firsts[i + 1] of each."""

    firsts: tuple[np.ndarray, np.ndarray]
    cuts: tuple[np.ndarray, np.ndarray]  # how many tokens of each list the groups up to each one have
    links: tuple[np.ndarray, np.ndarray]  # places of overlapping tokens in each list, by text

    @property
    def links_by_text(self) -> np.ndarray:
        return np.searchsorted(self.links[0], self.firsts[0])


def align(sizes: tuple[np.ndarray, np.ndarray], firsts: tuple[np.ndarray, np.ndarray]) -> Alignment:
    """Align tokens by their sizes in bytes; each text has as many bytes in both lists."""
    swapped = len(sizes[0]) > len(sizes[1])
    (short, long), (first_short, first_long) = [pair[::-1] if swapped else pair for pair in (sizes, firsts)]
    counts, others = np.diff(first_short), np.diff(first_long)
    text = np.repeat(np.arange(len(counts)), counts)
    # where the token would be if both lists had their tokens evenly spread
    guess = first_long[text] + (np.arange(len(short)) - first_short[text]) * others[text] // counts[text]
    short, long = np.cumsum(short), np.cumsum(long)
    place = gallop(short, long, guess)
    common = long[place] == short if len(short) else np.zeros(0, bool)
    begin = np.concatenate([[0], (place + common)[:-1]]).astype(np.int64)[: len(short)]
    overlaps = place - begin + 1
    one = np.repeat(np.arange(len(short)), overlaps)
    other = np.arange(len(one)) - np.repeat(np.cumsum(overlaps) - overlaps - begin, overlaps)
    cuts, links = (np.flatnonzero(common) + 1, place[common] + 1), (one, other)
    return Alignment(firsts, *[pair[::-1] if swapped else pair for pair in (cuts, links)])


@functools.lru_cache(4)
def _written_ids(size: int) -> np.ndarray:
    """Each id as text with each of the signs that may follow it; shorter ones end in zeros."""
    return np.array([[f"{i}{sign}" for i in range(size)] for sign in ",|;"], "S").view(np.uint8).reshape(3, size, -1)


def write_groups(ids: tuple[np.ndarray, np.ndarray], vocabularies: tuple[int, int], found: Alignment) -> list[str]:
    """Each text's groups, as "1,2|3;4|5,6": ids of the first tokenizer, then of the second."""
    width = max(_written_ids(size).shape[2] for size in vocabularies)
    rows = np.zeros((len(ids[0]) + len(ids[1]), width), np.uint8)
    for side in 0, 1:
        own, other = found.cuts[side], found.cuts[1 - side]
        group = np.searchsorted(own, np.arange(len(ids[side])), "right")
        # the first tokenizer's tokens come before the second's of their own group
        ahead = np.concatenate([[0], other])[group + side]
        sign = np.zeros(len(ids[side]), np.int64)
        sign[own - 1] = side + 1
        texts = _written_ids(vocabularies[side])[sign, ids[side]]
        rows[np.arange(len(ids[side])) + ahead, : texts.shape[1]] = texts
    ends = np.concatenate([[0], np.cumsum((rows > 0).sum(1))])[found.firsts[0] + found.firsts[1]]
    written_out = rows[rows > 0].tobytes().decode("ascii")
    return [written_out[a : max(b - 1, a)] for a, b in zip(ends[:-1], ends[1:])]


def _aligned(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[tuple]:
    """Slices of rows with both lists of ids and their alignment."""
    types = [_id_type(_tokenizer(p)) for p in paths]
    sizes = [np.array([len(t) for t in _tokenizer(p).tokens]) for p in paths]
    for batch in batches:
        for rows, _ in text_slices(batch, "first"):
            ids, firsts = [], []
            for name, dtype in zip(("first", "second"), types):
                parts = rows.column(rows.schema.get_field_index(name)).to_pylist()
                ids.append(np.frombuffer(b"".join(parts), dtype).astype(np.int64))
                firsts.append(np.cumsum([0, *map(len, parts)]) // dtype.itemsize)
            yield rows, ids, align(tuple(s[i] for s, i in zip(sizes, ids)), tuple(firsts))


def _count_links(paths: tuple[str, str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def added() -> pa.RecordBatch:
            pairs, counts = np.unique(np.concatenate(gathered), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(counts)],
                                              ["second", "first", "n"])
        gathered, size = [], 0
        for _, ids, found in _aligned(batches, paths):
            gathered.append(ids[1][found.links[1]] << 32 | ids[0][found.links[0]])
            size += len(gathered[-1])
            if size > GATHERED_LINKS:
                yield added()
                gathered, size = [], 0
        if size:
            yield added()
    return run


def _write_counts(folder: str) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        pairs = table["second"].to_numpy() << 32 | table["first"].to_numpy()
        order = np.argsort(pairs)
        cut = table["cut"][0].as_py()
        for name in "pairs", "n", "leads":
            values = pairs if name == "pairs" else table[name].to_numpy()
            with shared_files.create(f"{folder}/{name}-{cut}") as file:
                file.write(values[order].astype(np.int64).tobytes())
        return pa.table({"cut": [cut]})
    return run


@functools.lru_cache(3 * CUTS)
def _counts_file(folder: str, name: str, cut: int) -> np.ndarray:
    return shared_files.memory_map(f"{folder}/{name}-{cut}", np.int64)


def _look_up(folder: str, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counts of ascending pairs that all have one, and whether they lead their second id's."""
    cuts = (pairs >> 32) % CUTS
    counts, leads = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    order = np.argsort(cuts, kind="stable")
    edges = np.searchsorted(cuts[order], np.arange(CUTS + 1))
    for cut in np.flatnonzero(np.diff(edges)).tolist():
        here = order[edges[cut] : edges[cut + 1]]
        at = np.searchsorted(_counts_file(folder, "pairs", cut), pairs[here])
        counts[here], leads[here] = _counts_file(folder, "n", cut)[at], _counts_file(folder, "leads", cut)[at]
    return counts, leads


def _score(paths: tuple[str, str], folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = tuple(len(_tokenizer(p).tokens) for p in paths)
        for rows, ids, found in _aligned(batches, paths):
            pairs, which = np.unique(ids[1][found.links[1]] << 32 | ids[0][found.links[0]], return_inverse=True)
            counts, leads = _look_up(folder, pairs)
            ends = found.links_by_text
            per_text = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[which])])[ends])
            groups = np.diff(np.searchsorted(found.cuts[0], found.firsts[0], "right"))
            numbers = [*map(np.diff, found.firsts), groups, np.diff(ends), per_text(leads), per_text(counts)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *[pa.array(n.astype(np.int64)) for n in numbers],
                 pa.array(write_groups(ids, vocabularies, found), pa.string())],
                ["doc_id", "n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum", "groups"])
    return run


def align_tokenizers(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How each text's tokens under two tokenizers correspond.

    ``first`` and ``second`` are paths that every worker can read: a ``.json`` file is a byte-level
    tokenizer, any other a sentencepiece model.  Strings of special tokens in a text are plain text.
    ``docs`` has an integer doc_id and text; other columns are ignored.  Returns one row per row:

    * n_first, n_second: the tokens of each
    * n_groups: the parts that the text falls into where both have a token's end
    * n_links: pairs of overlapping tokens.  A pair of ids counts as often as it is linked in all texts.
    * n_best: the links whose pair counts most of all with that second id, ties included
    * count_sum: the sum of their pairs' counts over the links
    * groups: the ids, as "1,2|3;4|5,6"

    A null or empty text, or one that either tokenizer can't spell, has no tokens, zeros and no
    groups.  Repeated rows count each time.  An empty table gives an empty result.
    """
    paths = first, second
    ids = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _encode(paths), "doc_id long, first binary, second binary"), "token-ids")
    pairs = (ids.select("first", "second").mapInArrow(_count_links(paths), "second long, first long, n long")
             .groupBy("second", "first").agg(F.sum("n").alias("n")))
    most = F.max("n").over(Window.partitionBy("second"))
    folder = scratch_folder(docs.sparkSession, "token-links")
    (pairs.withColumn("leads", (F.col("n") == most).cast("long")).withColumn("cut", F.col("second") % CUTS)
     .groupBy("cut").applyInArrow(_write_counts(folder), "cut long").write.format("noop").mode("overwrite").save())
    return ids.mapInArrow(_score(paths, folder),
                          "doc_id long, n_first long, n_second long, n_groups long, n_links long, n_best long, "
                          "count_sum long, groups string")
