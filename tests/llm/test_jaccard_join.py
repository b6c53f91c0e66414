"""The n-gram Jaccard join against all pairs, compared one by one."""

import random
import re

import numpy as np
import pytest

from review_analytics.llm import jaccard_join as jj


def brute_force(rows, k, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())
        sets.append(grams)
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    best = {}
    for i, (doc_id, _) in enumerate(rows):
        best[find(i)] = min(best.get(find(i), doc_id), doc_id)
    return sorted((d, len(s), best[find(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets)))


def made_up_texts(seed=3):
    """Random words; near copies in chains, a passage that many texts share, odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(rng.randint(1, 4)))
    passage = [word() for _ in range(30)]
    texts = []
    for _ in range(40):
        base = [word() for _ in range(rng.choice([3, 5, 12, 40, 150]))]
        texts.append(base)
        for _ in range(rng.choice([0, 0, 1, 4, 12])):
            base = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                base[rng.randrange(len(base))] = word()
            texts.append(base)
    texts += [t + passage for t in texts[:25]]
    rows = [" ".join(t) for t in texts] + [None, "", " \n\t", "Same Words", "same\nwords", "x", "x"]
    rng.shuffle(rows)
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("k,percent,block_sets", [(4, 85, 4000), (5, 80, 6), (2, 60, 9)])
def test_components_match_all_pairs(spark, k, percent, block_sets):
    rows = made_up_texts()
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, n long")
    got = jj.jaccard_components(docs, k, percent, block_sets)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, k, percent)


def test_wide_blocks_lose_no_link(spark):
    rows = made_up_texts(seed=8)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = jj.jaccard_components(docs, 4, 80, block_sets=30, wide_sets=2)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 4, 80)


def test_empty_table(spark):
    assert jj.jaccard_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_tree_finds_every_linked_set():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 50))).astype(np.uint64) for _ in range(120)]
    label = jj.components(sets, 60)
    as_sets = [set(s.tolist()) for s in sets]
    for i, a in enumerate(as_sets):
        for j, b in enumerate(as_sets[:i]):
            if 100 * len(a & b) >= 60 * len(a | b):
                assert label[i] == label[j]


@pytest.mark.parametrize("keys", [jj.part_keys, jj.pair_keys])
@pytest.mark.parametrize("percent", [30, 60, 80, 85])
def test_linked_sets_have_a_key_in_common(percent, keys):
    rng = np.random.default_rng(percent)
    numbers = lambda n: rng.integers(0, 1 << 64, n, np.uint64)
    linked = 0
    for _ in range(4000):
        one = np.unique(numbers(rng.choice([2, 5, 7, 9, 14, 40, 90, 300])))
        lost = rng.integers(0, len(one) * (100 - percent) // 100 + 1)
        other = np.unique(np.concatenate([rng.permutation(one)[lost:], numbers(rng.integers(0, lost + 2))]))
        common = len(np.intersect1d(one, other))
        union = len(one) + len(other) - common
        if common < union and 100 * common >= percent * union:
            linked += 1
            assert len(np.intersect1d(keys(one, percent), keys(other, percent)))
    assert linked > 500


def test_a_shared_passage_brings_no_texts_together():
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 1 << 64, 30, np.uint64)
    keys = [jj.part_keys(np.unique(np.concatenate([passage, rng.integers(0, 1 << 64, 120, np.uint64)])), 85)
            for _ in range(200)]
    _, texts = np.unique(np.concatenate([np.unique(k) for k in keys]), return_counts=True)
    assert (texts > 1).sum() < 20


def test_pairs_of_parts_hold_apart_texts_that_share_many_passages():
    rng = np.random.default_rng(2)
    passages = rng.integers(0, 1 << 64, (100, 30), np.uint64)
    sets = [np.unique(np.concatenate([*passages[rng.choice(100, 3, False)], rng.integers(0, 1 << 64, 40, np.uint64)]))
            for _ in range(400)]

    def with_partner(keys):
        found = [np.unique(keys(s, 80)) for s in sets]
        names, counts = np.unique(np.concatenate(found), return_counts=True)
        shared = names[counts > 1]
        return sum(len(np.intersect1d(f, shared)) > 0 for f in found)

    assert with_partner(jj.part_keys) > 300
    assert with_partner(jj.pair_keys) < 150
