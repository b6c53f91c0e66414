"""Find texts that contain test items, by greedy string tiling.

Seeds are runs of ``seed_words`` words, compared by rolling hash.  Where the seeds that a text and an
item share could cover enough of the item, the longest match is marked, then the longest of what is
left, and so on.  The marked share of the item is its coverage.  Since every part is matched by itself, an item whose sentences were
put in another order is found as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import count_words
from .words import find_words, rolling_hashes, text_slices

SCHEMA = "doc_id long, item_id long, coverage double, tiles array<struct<text_at:long,item_at:long,words:long>>"


def tile(text: np.ndarray, item: np.ndarray, seed: int) -> list[tuple[int, int, int]]:
    """Longest matches first, none overlapping another: (place in text, place in item, words).

    The arrays hold the words' hashes, with 0 where a match can't go on.  Each longest match is found by
    Karp-Rabin: runs of one length are compared by rolling hash, and the length is searched for by
    halves.  So texts that repeat themselves take no more memory than others.  Of equally long matches
    the first in the text is taken, and of its places in the item the last.
    """
    sides = [(hashes, hashes != 0) for hashes in (text, item)]
    longest, tiles = min(len(text), len(item)), []

    def match(n: int) -> tuple[int, int] | None:
        (text_runs, text_at), (item_runs, item_at) = (rolling_hashes(hashes, free, n) for hashes, free in sides)
        hits = np.flatnonzero(np.isin(text_runs, item_runs))
        return (int(text_at[hits[0]]), int(item_at[item_runs == text_runs[hits[0]]][-1])) if len(hits) else None

    while longest >= seed and (best := match(seed)):
        low, high = seed, longest
        while low < high:
            middle = (low + high + 1) // 2
            if found := match(middle):
                low, best = middle, found
            else:
                high = middle - 1
        longest = low
        tiles.append((*best, low))
        for (_, free), at in zip(sides, best):
            free[at : at + low] = False
    return tiles


class ItemIndex:
    """The seeds of some test items, sorted by hash."""

    def __init__(self, item_ids: list[int], texts: list[str], seed: int):
        words = find_words(pa.array(texts, pa.string()))
        runs, whole = words.runs(seed)
        where = np.flatnonzero(whole)
        where = where[np.argsort(runs[where], kind="stable")]
        self.seed, self.ids, self.sizes = seed, np.array(item_ids, np.int64), np.diff(words.first)
        self.runs, self.item = runs[where], words.text_index[where]
        self.at = where - words.first[self.item]
        self.words = np.split(words.hashes, words.first[1:-1])

    def shared_seeds(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Texts and items with seeds in common: the seeds' places in the item, and the text's words.

        A seed that a text repeats counts once.  Of the text only the words of such seeds are given; 0
        stands for what lies between them.
        """
        words = find_words(texts)
        runs, whole = words.runs(self.seed)
        low = np.searchsorted(self.runs, runs)
        hit = np.flatnonzero(whole & (self.runs[np.minimum(low, len(self.runs) - 1)] == runs)) if len(self.runs) else low[:0]
        near = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(near, hit, 1)
        np.subtract.at(near, hit + self.seed, 1)
        near = np.cumsum(near[:-1]) > 0
        # one entry for each text and seed
        own = np.unique(np.stack([words.text_index[hit], low[hit]]), axis=1)
        n = np.searchsorted(self.runs, self.runs[own[1]], "right") - own[1]
        seeds = np.repeat(own[1] - np.cumsum(n) + n, n) + np.arange(n.sum())
        text, item = np.repeat(own[0], n), self.item[seeds]
        order = np.lexsort((item, text))
        text, item, at = text[order], item[order], self.at[seeds[order]]
        cuts = np.flatnonzero((np.diff(text) != 0) | (np.diff(item) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(text)]):
            if b > a:
                inside = slice(words.first[text[a]], words.first[text[a] + 1])
                yield int(text[a]), int(item[a]), at[a:b], np.where(near[inside], words.hashes[inside], 0)


def compact(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes with one 0 in place of several in a row, and the places of all that are left."""
    kept = np.flatnonzero((hashes != 0) | np.append(hashes[1:] != 0, False))
    return hashes[kept], kept


def _match(index: ItemIndex, coverage: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                found = []
                for text, item, item_at, hashes in index.shared_seeds(texts):
                    need = coverage * index.sizes[item]
                    # tiles consist of seeds, so they can't cover more of the item than the seeds do
                    reach = np.zeros(index.sizes[item] + 1, np.int64)
                    np.add.at(reach, item_at, 1)
                    np.subtract.at(reach, item_at + index.seed, 1)
                    if np.count_nonzero(np.cumsum(reach[:-1])) < need:
                        continue
                    hashes, place = compact(hashes)
                    tiles = [(int(place[t]), i, n) for t, i, n in tile(hashes, index.words[item], index.seed)]
                    marked = sum(n for _, _, n in tiles)
                    if marked >= need:
                        found.append((rows.column(0)[text].as_py(), int(index.ids[item]), marked / int(index.sizes[item]),
                                      [dict(zip(("text_at", "item_at", "words"), t)) for t in sorted(tiles)]))
                if found:
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(("doc_id", "item_id", "coverage", "tiles"), row)) for row in found],
                        pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()),
                                   ("tiles", pa.list_(pa.struct([(n, pa.int64()) for n in ("text_at", "item_at", "words")])))]))
    return run


def find_test_items(docs: DataFrame, items: DataFrame, coverage: float = 0.5, seed_words: int = 4,
                    block_words: int = 2_000_000) -> DataFrame:
    """The pairs of texts and test items where the text holds at least ``coverage`` of the item.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored.  Returns
    doc_id, item_id, coverage and the tiles (first word in the text and in the item, and length).
    Upper and lower case A-Z are the same.  Null and empty texts match nothing, nor do items of fewer
    than ``seed_words`` words, which can't be told from chance.  Repeated rows are each reported.

    The items are read in blocks of about ``block_words`` words, and every block is held against all
    texts where they lie; the texts aren't shuffled.
    """
    sized = items.select("item_id", "text", count_words(F.col("text")).alias("n")).where(F.col("n") >= seed_words)
    blocks = 1 + (sized.agg(F.sum("n")).first()[0] or 0) // block_words
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for block in range(blocks):
        rows = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = ItemIndex([r.item_id for r in rows], [r.text for r in rows], seed_words)
        matched = texts.mapInArrow(_match(index, coverage), SCHEMA)
        found = matched if found is None else found.unionByName(matched)
    return found
