"""The model of three words against a plain-Python one built from dictionaries."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from review_analytics.llm import kneser_ney as kn


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def plain_model(texts):
    triples, seen = Counter(), Counter()
    for text in texts:
        row = tokens(text)
        seen.update(row)
        triples.update(zip([None, "<start>", *row], ["<start>", *row], row))
    pairs = Counter()
    for (_, v, w), c in triples.items():
        pairs[v, w] += c if v == "<start>" else 1
    triples = {t: c for t, c in triples.items() if t[1] != "<start>"}
    company = Counter(w for _, w in pairs)
    many = lambda counts: [sum(c == n for c in counts) for n in (1, 2, 3, 4)]
    triple_off, pair_off, word_off = (kn.discounts(many(x.values())) for x in (triples, pairs, company))
    follows = defaultdict(list)
    for (*before, _), c in [*pairs.items(), *triples.items()]:
        follows[tuple(before)].append(c)
    total, kinds = sum(company.values()), len(company)
    left = sum(word_off[min(c, 3)] for c in company.values()) / total

    def single(w):
        c = company[w]
        return max(c - word_off[min(c, 3)], 0) / total + left / (kinds + 1)

    def share(before, c, off, shorter):
        if before not in follows:
            return shorter
        all_of = sum(follows[before])
        return max(c - off[min(c, 3)], 0) / all_of + sum(off[min(x, 3)] for x in follows[before]) / all_of * shorter

    def after(u, v, w):
        pair = share((v,), pairs[v, w], pair_off, single(w))
        return pair if v == "<start>" else share((u, v), triples.get((u, v, w), 0), triple_off, pair)

    n = sum(seen.values())
    alone = lambda w: (seen[w] + 0.5) / (n + 0.5 * (len(seen) + 1))
    return after, alone, seen, n


@pytest.mark.parametrize("pairs_per_cut", [1_000_000, 40])
def test_scores_match_plain_model(spark, pairs_per_cut):
    rng = random.Random(1)
    words = ["The", "the", "cat", "dog", "é", "sat", "on", "a", "mat", "ran", "far", "x1"]
    texts = [" ".join(rng.choices(words, range(12, 0, -1), k=rng.randint(0, 30))) for _ in range(150)] + [None, "", " \n"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    model = kn.train(docs.where("doc_id % 3 > 0"), pairs_per_cut=pairs_per_cut)
    after, alone, seen, n = plain_model([t for i, t in enumerate(texts) if i % 3])
    got = {r.doc_id: r for r in kn.score_texts(docs, model).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(texts):
        row = tokens(text)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(row), sum(seen[w] > 0 for w in row), n)
        assert got[i].base_score == pytest.approx(sum(math.log10(alone(w)) for w in row))
        assert got[i].score == pytest.approx(sum(
            math.log10(after(*t)) for t in zip([None, "<start>", *row], ["<start>", *row], row)))
    vocabulary = [*seen, "never seen"]
    assert sum(after("the", "cat", w) for w in vocabulary) == pytest.approx(1)


def test_the_word_before_the_last_counts(spark):
    """Made-up texts in which only the first of two words tells what follows the second."""
    docs = spark.createDataFrame([(i, "red box apple" if i % 2 else "blue box plum") for i in range(40)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "red box apple"), (2, "red box plum")], "doc_id long, text string")
    likely, unlikely = (r.score for r in kn.score_texts(asked, kn.train(docs)).orderBy("doc_id").collect())
    assert likely > unlikely + 1


def test_empty_training_table(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = kn.score_texts(docs, kn.train(docs.limit(0))).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)


def test_pairs_of_a_frequent_word_are_spread_over_the_cuts(spark):
    """Made-up texts in which every other word is the same: it begins half of the pairs and ends the others."""
    docs = spark.createDataFrame([(i, " ".join(f"the w{i}x{j}" for j in range(40))) for i in range(100)], "doc_id long, text string")
    model = kn.train(docs, pairs_per_cut=500)
    sizes = [sum(len(model._file(f"pairs{kind}", cut, "u8")) for kind in ("-once", "", "-large")) for cut in model.cuts]
    # 16 cuts are 4 rows and 4 columns; where the word's row and column cross, a quarter of both meets
    assert model.bits == 4 and max(sizes) < 0.3 * sum(sizes)


def test_a_model_of_many_cuts_keeps_no_files_open(spark, scratch):
    texts = [f"w{i} w{i * 7 % 50} w{i * 3 % 20} the end" for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = kn.train(docs, scratch, pairs_per_cut=40)
    before = len(os.listdir("/dev/fd"))
    model.score(pa.array(texts))
    assert len(model.cuts) > 20 and len(os.listdir("/dev/fd")) == before
