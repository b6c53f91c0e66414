"""Exact n-gram Jaccard join: which texts share most of their word n-grams, through a prefix tree.

Each text is the set of its distinct n-grams.  Two texts link when
100 * |intersection| >= percent * |union|, and the result is the components of those links.

1. Texts with the same set form one class; from here on a class is one set.
2. The n-grams of a set are dealt by hash into more parts than two linked sets can have differences,
   so linked sets have a part in common.  Sets with an equal part, directly or through others, form a
   block, and every link lies inside a block.  A part mixes a few n-grams from all over the text: a
   passage that many texts share doesn't bring them together unless it is most of what they hold.
   Most texts have no part in common with others and are done.  In a large corpus, short passages
   that many texts share still chain sets into wide blocks.  The sets of such a block are brought
   together anew, by two parts at a time, which leaves blocks of texts that are really alike.
3. Each block's sets go into one prefix tree, most frequent n-grams first.  A set walks down the
   tree once, adding up the overlap that all sets below a node have in common, and leaves out
   subtrees whose remaining length can't reach the threshold.  What is found joins the component
   and isn't visited again.
4. A block of more than ``block_sets`` sets is cut into slices that are searched on their own, each
   with the block's first set.  Sets that this leaves outside that set's component are then searched
   against every slice, so no link is lost.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph_algorithms import smallest_reachable
from .tables import has_rows, written
from .words import Words, find_words, mix, text_slices


def _most_differences(a: int, b: int, percent: int) -> int:
    """The most n-grams that only one of two linked sets of a and b n-grams can have."""
    return (a + b) * (100 - percent) // (100 + percent)


@cache
def _size_levels(percent: int) -> tuple[np.ndarray, list[int]]:
    """The largest set of each level of sizes, and into how many parts the level deals its sets.

    Two sets are compared at the level of the larger one.
    """
    largest = [4]
    while largest[-1] < 1 << 40:
        largest.append(largest[-1] * 3 // 2)
    return np.array(largest), [2 + _most_differences(n, n, percent) * 5 // 4 for n in largest]


def part_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set, given as sorted hashes, of which it has one in common with every set it links with.

    Of a level's parts at most ``differ`` are unequal in two linked sets.  So a set can leave out its
    smallest parts, which say least, as long as ``differ`` + 1 stay, not counting parts without an n-gram:
    the largest part that both have is among what stays.  Only where empty parts may be all that is equal
    do they count as a key too.  Equal sets need no key.
    """
    n = len(grams)
    largest, parts_at = _size_levels(percent)
    most = n * 100 // percent
    keys = [np.zeros(0, np.uint64)]
    for level in range(int(np.searchsorted(largest, n)), int(np.searchsorted(largest, most)) + 1):
        differ = _most_differences(n, min(most, int(largest[level])), percent)
        if n == 0 or differ == 0:
            continue
        parts = parts_at[level]
        part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        spare = len(first) - differ - 1
        name = np.uint64(level << 40)
        by_size = np.argsort(np.diff(first, append=n), kind="stable")
        keys.append(mix(np.add.reduceat(mix(grams), first) + mix(part[first] + name))[by_size[max(spare, 0):]])
        if spare < 0:
            keys.append(mix(np.array([level + 1], np.uint64)))
    return np.concatenate(keys)


@cache
def _close_levels(percent: int) -> tuple[np.ndarray, list[int]]:
    """Like :func:`_size_levels`, in smaller steps and with more parts, for :func:`pair_keys`."""
    largest = [4]
    while largest[-1] < 1 << 40:
        largest.append(max(largest[-1] + 1, largest[-1] * 6 // 5))
    return np.array(largest), [2 + _most_differences(n, n, percent) * 3 // 2 for n in largest]


def pair_keys(grams: np.ndarray, percent: int, row: int = 8) -> np.ndarray:
    """Keys like those of :func:`part_keys`, each made of two parts, so that far fewer sets share one by chance.

    The parts are laid out in rows.  Where two linked sets have more equal parts than there are rows, one
    row holds two of them, and that pair is a key of both.  So a set needs its largest ``differ`` + rows + 1
    parts.  One that has fewer pairs all it has, and its single parts are keys too.
    """
    n = len(grams)
    largest, parts_at = _close_levels(percent)
    most = n * 100 // percent
    one, other = np.triu_indices(row, 1)
    keys = [np.zeros(0, np.uint64)]
    for level in range(int(np.searchsorted(largest, n)), int(np.searchsorted(largest, most)) + 1):
        differ = _most_differences(n, min(most, int(largest[level])), percent)
        if n == 0 or differ == 0:
            continue
        parts = parts_at[level]
        rows = -(-parts // row)
        part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        name = mix(np.add.reduceat(mix(grams), first) + mix(part[first] + np.uint64(level << 40)))
        by_size = np.argsort(np.diff(first, append=n), kind="stable")
        kept = by_size[max(len(first) - differ - rows - 1, 0):]
        laid, filled = np.zeros(rows * row, np.uint64), np.zeros(rows * row, bool)
        at = part[first[kept]].astype(np.int64)
        laid[at], filled[at] = name[kept], True
        laid, filled = laid.reshape(-1, row), filled.reshape(-1, row)
        keys.append(mix(laid[:, one] + laid[:, other])[filled[:, one] & filled[:, other]])
        if len(first) <= differ + rows:
            keys.append(name[by_size[max(len(first) - differ - 1, 0):]])
        if len(first) <= differ:
            keys.append(mix(np.array([level + 1], np.uint64)))
    return np.concatenate(keys)


def ngram_sets(words: Words, k: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a text of fewer than k words is one n-gram."""
    runs, whole = words.runs(k)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= k:
            sets.append(np.unique(runs[a : b - k + 1]))
        elif b > a:
            h = np.uint64(b - a)
            sets.append(mix(np.bitwise_xor.reduce(words.hashes[a:b] * (np.arange(b - a, dtype=np.uint64) * 2 + 3), keepdims=True) + h))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _set_key(grams: np.ndarray) -> int:
    return int((mix(grams + np.uint64(0x9E3779B9)).sum(dtype=np.uint64) + np.uint64(len(grams))).view(np.int64))


def _signatures(k: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for rows, texts in text_slices(batch):
                sets = ngram_sets(find_words(texts), k)
                keys = [_set_key(s) for s in sets]
                probes = []
                for key, grams in zip(keys, sets):
                    new = len(grams) > 0 and key not in seen
                    seen.add(key)
                    probes.append(part_keys(grams, percent).view(np.int64) if new else None)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()),
                     pa.array(probes, pa.list_(pa.int64()))], ["doc_id", "n", "set_key", "probes"])
    return run


def _close_signatures(k: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                # a repeated doc_id may have brought along another text
                probes = [pair_keys(s, percent).view(np.int64) if _set_key(s) == key else None
                          for key, s in zip(rows.column(0).to_pylist(), ngram_sets(find_words(texts), k))]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(probes, pa.list_(pa.int64()))], ["set_key", "probes"])
    return run


# The prefix tree ---------------------------------------------------------------------

class PrefixTree:
    """Sets of ascending numbers, stored so that sets with the same beginning share its nodes."""

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        start, end, source, parent, path = [0], [0], [order[0]], [-1], [0]
        self.leaf = np.zeros(len(sets), np.int64)
        previous = np.zeros(0, np.uint32)
        for i in order:
            grams = sets[i]
            n = min(len(previous), len(grams))
            differ = previous[:n] != grams[:n]
            common = int(differ.argmax()) if differ.any() else n
            below = -1
            while end[path[-1]] > common:
                below = path.pop()
            if end[path[-1]] < common:  # the two sets part inside a node: cut it there
                start.append(end[path[-1]]), end.append(common), source.append(source[below]), parent.append(path[-1])
                start[below], parent[below] = common, len(start) - 1
                path.append(len(start) - 1)
            start.append(common), end.append(len(grams)), source.append(i), parent.append(path[-1])
            path.append(len(start) - 1)
            self.leaf[i] = len(start) - 1
            previous = grams
        self.parent, self.end = np.array(parent), np.array(end)
        parts = [sets[s][a:b] for s, a, b in zip(source, start, end)]
        self.grams = np.concatenate(parts)
        self.length = np.array([len(p) for p in parts])
        self.at = np.cumsum(self.length) - self.length
        self.last = np.array([int(sets[s][b - 1]) if b else -1 for s, b in zip(source, end)])
        self.set_of = np.full(len(start), -1)
        self.set_of[self.leaf] = np.arange(len(sets))
        self.size = np.array([len(s) for s in sets])
        self.open = np.zeros(len(start), np.int64)  # sets below a node that are in no component yet
        self.least, self.most = np.full(len(start), 1 << 60), np.zeros(len(start), np.int64)
        for node in self._upwards(self.leaf):
            np.add.at(self.open, node[0], 1)
            np.minimum.at(self.least, node[0], self.size[node[1]])
            np.maximum.at(self.most, node[0], self.size[node[1]])
        self.children = np.argsort(self.parent, kind="stable")
        self.child_at = np.searchsorted(self.parent[self.children], np.arange(len(start) + 1))

    def _upwards(self, nodes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The nodes and their sets, then their parents and so on up to the root."""
        which = self.set_of[nodes]
        while len(nodes):
            yield nodes, which
            nodes = self.parent[nodes]
            nodes, which = nodes[nodes >= 0], which[nodes >= 0]

    def close(self, sets: np.ndarray) -> None:
        for node, _ in self._upwards(self.leaf[sets]):
            np.subtract.at(self.open, node, 1)

    def linked(self, grams: np.ndarray, member: np.ndarray, percent: int) -> np.ndarray:
        """The open sets that link with the set ``grams``; member[g]: whether it has the n-gram g."""
        found = []
        nodes, overlap = np.zeros(1, np.int64), np.zeros(1, np.int64)
        while len(nodes):
            inside = np.repeat(self.at[nodes] - np.cumsum(self.length[nodes]) + self.length[nodes], self.length[nodes])
            hits = np.concatenate([[0], np.cumsum(member[self.grams[inside + np.arange(len(inside))]])])
            to = np.cumsum(self.length[nodes])
            overlap = overlap + hits[to] - hits[to - self.length[nodes]]
            which = self.set_of[nodes]
            ends = (which >= 0) & (100 * overlap >= percent * (len(grams) + self.size[which] - overlap))
            found.append(which[ends])
            rest = np.minimum(len(grams) - np.searchsorted(grams, self.last[nodes], "right"),
                              self.most[nodes] - self.end[nodes])
            go = (self.open[nodes] > 0) & ((100 + percent) * (overlap + rest) >= percent * (len(grams) + self.least[nodes]))
            nodes, overlap = nodes[go], overlap[go]
            n = self.child_at[nodes + 1] - self.child_at[nodes]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            overlap = np.repeat(overlap, n)
            nodes = self.children[np.repeat(self.child_at[nodes], n) + step]
            go = self.open[nodes] > 0
            nodes, overlap = nodes[go], overlap[go]
        return np.concatenate(found)


def components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set of its component."""
    grams, ranks, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_count = np.empty(len(grams), np.uint32)
    by_count[np.argsort(-counts, kind="stable")] = np.arange(len(grams), dtype=np.uint32)
    cuts = np.cumsum([len(s) for s in sets])[:-1]
    sets = [np.sort(r) for r in np.split(by_count[ranks], cuts)]
    tree = PrefixTree(sets)
    label = np.full(len(sets), -1)
    member = np.zeros(len(grams), bool)
    for first in range(len(sets)):
        if label[first] >= 0:
            continue
        label[first] = first
        tree.close(np.array([first]))
        queue = deque([first])
        while queue and tree.open[0]:
            one = sets[queue.popleft()]
            member[one] = True
            found = tree.linked(one, member, percent)
            member[one] = False
            found = found[label[found] < 0]
            label[found] = first
            tree.close(found)
            queue.extend(found.tolist())
    return label


def _search(k: int, percent: int):
    """Links within each block of a task: from each set to the first of its component."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        left, right = [], []
        order = np.argsort(table["block"].to_numpy(), kind="stable")
        blocks = table["block"].to_numpy()[order]
        cuts = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1], [True]]))
        keys = table["set_key"].to_numpy()
        for a, b in zip(cuts[:-1], cuts[1:]):
            rows = pa.record_batch([table["text"].take(pa.array(order[a:b])).combine_chunks()], ["text"])
            sets = [s for _, texts in text_slices(rows) for s in ngram_sets(find_words(texts), k)]
            # a repeated doc_id may have brought along another text
            own = {keys[row]: s for row, s in zip(order[a:b], sets) if len(s) and _set_key(s) == keys[row]}
            if len(own) > 1:
                names = np.array(list(own))
                label = components(list(own.values()), percent)
                moved = label != np.arange(len(label))
                left.append(names[moved]), right.append(names[label[moved]])
        none = np.zeros(0, np.int64)
        return pa.table({"a": np.concatenate([none, *left]), "b": np.concatenate([none, *right])})
    return run


# The join ----------------------------------------------------------------------------

def _blocks(sets: DataFrame) -> DataFrame:
    """(set_key, block) of the sets that may have a partner."""
    probes = sets.select("set_key", F.explode("probes").alias("part"))
    first = (probes.groupBy("part").agg(F.min("set_key").alias("b"), F.max("set_key").alias("last"))
             .where(F.col("b") < F.col("last")).drop("last"))
    meet = probes.join(first, "part").select(F.col("set_key").alias("a"), "b").distinct()
    return smallest_reachable(meet).select(F.col("node").alias("set_key"), F.col("root").alias("block"))


def _with_size(blocks: DataFrame) -> DataFrame:
    return blocks.join(blocks.groupBy("block").agg(F.count(F.lit(1)).alias("size")), "block")


def _closer_blocks(places: DataFrame, k: int, percent: int) -> DataFrame:
    """``places`` in the blocks that pairs of parts make; sets that have no partner there are left out."""
    probes = written(places.select("set_key", "text").mapInArrow(
        _close_signatures(k, percent), "set_key long, probes array<long>"), "ngram-pairs")
    closer = _with_size(written(_blocks(probes), "ngram-blocks"))
    return written(places.drop("block", "size").join(closer, "set_key").select(places.columns), "ngram-blocks")


def jaccard_components(docs: DataFrame, k: int = 5, percent: int = 80, block_sets: int = 4000,
                       wide_sets: int = 500) -> DataFrame:
    """Components of texts whose sets of k-word n-grams have a Jaccard similarity of percent / 100.

    ``docs`` has an integer doc_id and text; other columns are ignored.  Words are compared with
    A-Z in lower case.  Returns doc_id, n_shingles (the size of the set) and component_id (the
    smallest doc_id reachable by links), one row per row of ``docs``.  A null, empty or blank text
    has an empty set and links with nothing; a text of fewer than k words is a single n-gram.
    Repeated rows link with each other; rows without a doc_id get a null component unless they
    link with one that has it.  An empty table gives an empty result.  Blocks of more than
    ``wide_sets`` sets are brought together anew by pairs of parts.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = written(texts.mapInArrow(
        _signatures(k, percent), "doc_id long, n long, set_key long, probes array<long>"), "ngram-sets")
    blocks = written(_blocks(sets), "ngram-blocks")
    keys = sets.select("doc_id", "n", "set_key")
    places = _with_size(blocks).join(keys.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), "set_key")
    places = written(places.join(texts, "doc_id"), "ngram-blocks")
    wide = F.col("size") > wide_sets
    if has_rows(places.where(wide)):
        places = places.where(~wide).unionByName(_closer_blocks(places.where(wide), k, percent))
    places = places.withColumn("slices", F.ceil(F.col("size") / block_sets))
    tasks = 1 + places.count() // block_sets

    def search(rows: DataFrame) -> DataFrame:
        return written(rows.groupBy("task", "part", "other").applyInArrow(_search(k, percent), "a long, b long"),
                       "ngram-links")

    slice_of = F.pmod(F.xxhash64("set_key"), F.col("slices"))
    large = F.col("slices") > 1
    # the first set of a large block goes to each of its slices
    parts = F.when(large & (F.col("set_key") == F.col("block")), F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)
                   ).otherwise(F.array(slice_of))
    found = search(places.select(
        "block", "set_key", "text", F.explode(parts).alias("part"), F.lit(0).alias("other"),
        F.when(large, F.col("block")).otherwise(F.pmod(F.xxhash64("block"), F.lit(tasks * 4))).alias("task")))
    roots = smallest_reachable(found)
    if has_rows(places.where(large)):
        grown = places.where(large).join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
        # the block is named after its smallest set, which is the root of its component
        outside = written(grown.where(F.coalesce("root", "set_key") != F.col("block")).drop("root"), "ngram-rest")
        count = outside.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / block_sets).alias("others"))
        inner = places.where(large).join(count, "block").select(
            "block", "set_key", "text", slice_of.alias("part"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)).alias("other"))
        outer = outside.join(count, "block").select(
            "block", "set_key", "text", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("part"),
            F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("others")).alias("other"))
        found = found.unionByName(search(inner.unionByName(outer).withColumn("task", F.col("block"))))
        roots = smallest_reachable(found)
    groups = (keys.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
              .withColumn("root", F.coalesce("root", "set_key")))
    smallest = groups.where(F.col("n") > 0).groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return groups.join(smallest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
