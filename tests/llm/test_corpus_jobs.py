"""Mixing, token files, test items, toxicity, languages and the whole pipeline, on rows that the tests make up."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from review_analytics.llm import decontamination, language_id, source_mixing, token_files, toxicity

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def real(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


def filled(sizes, weights, budget, epochs=2.0):
    """Water-filling by bisection of the level."""
    low, high = 0.0, 1e9
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if sum(min(w * mid, epochs * s) for s, w in zip(sizes, weights)) < budget else (low, mid)
    return [min(w * low, epochs * s) for s, w in zip(sizes, weights)]


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    names = [None, "a", "B", "é", "hot", "one"]
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(names[:4] + ["hot"] * 6), "x") for i in range(3000)]
    rows += [(5000, None, "a", "x"), (5001, "only one", "one", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = source_mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    assert sorted(got) == sorted(source_mixing.mix_sources(docs.repartition(7)).collect())
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = dict(zip(order, filled([sizes[s] for s in order], [(5, 2, 1)[i % 3] for i in range(len(order))], 1.5 * sum(sizes.values()))))
    for source in order:
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sizes[source] and own[0].target == pytest.approx(want[source], rel=1e-6)
        assert abs(sum(r.taken for r in own) - want[source]) <= 120
        assert all(r.taken <= 2 * r.size for r in own)


def test_mix_of_an_empty_table(spark):
    assert source_mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_values_survive_encoding():
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 1 << int(rng.integers(1, 25)), n).astype(np.uint32) for n in (0, 1, 3, 4, 5, 1000)]
    coded = [token_files.encode_values(t) for t in texts]
    sizes = [(i, len(t), len(c[1])) for i, (t, c) in enumerate(zip(texts, coded))]
    raw = np.array([len(texts), sum(len(c) for c, _ in coded), sum(len(d) for _, d in coded), 0], "<i8").tobytes()
    raw += np.array(sizes, "<i8").T.tobytes() + b"".join(c for c, _ in coded) + b"".join(d for _, d in coded)
    (ids, counts, values), = token_files.read_blocks(raw, np.arange(1 << 25, dtype=np.uint32))
    assert counts.tolist() == [len(t) for t in texts] and values.tolist() == np.concatenate(texts).tolist()


@pytest.mark.parametrize("by_word", [True, False])
def test_token_files_hold_the_tokenizers_ids(spark, real, by_word):
    from tokenizers import Tokenizer

    odd = [None, "", " \n", "It's <|endoftext|> ÀÉ é don't 12 ###!!", "A b c\x1cd", "漢字😀 x" * 50]
    docs = real.limit(200).select("doc_id", "text").union(spark.createDataFrame([(-i, t) for i, t in enumerate(odd, 1)], "doc_id long, text string"))
    docs = docs.withColumn("n", F.lit("x")).cache()
    files, folder = token_files.write_token_files(docs, TOKENIZER, 2, by_word=by_word, ids_per_file=20_000)
    assert files.count() > 3
    got = sorted(token_files.read_token_files(spark, files, folder).collect())
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    rows = sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert len(got) == len(rows)
    for row, (doc_id, text) in zip(got, rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert zlib.crc32(bytes(row.ids)) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_are_read_in_small_blocks(spark):
    from review_analytics.llm import shared_files

    lengths = [3000] * 150 + [token_files.BLOCK_IDS + 1]
    docs = spark.createDataFrame([(i, "a " * n) for i, n in enumerate(lengths)], "doc_id long, text string")
    files, folder = token_files.write_token_files(docs, TOKENIZER, 2)
    raw = shared_files.read(files.first()["path"])
    blocks = [counts.tolist() for _, counts, _ in token_files.read_blocks(raw, np.frombuffer(shared_files.read(f"{folder}/ranks"), "<u4"))]
    assert sum(blocks, []) == [n + 1 for n in lengths]
    assert all(len(b) == 1 or sum(b) <= token_files.BLOCK_IDS for b in blocks)


def test_tiles_are_longest_first_and_apart():
    # item 0..9; the text has its second half before its first
    item, text = list(range(10)), [5, 6, 7, 8, 9, 99, 0, 1, 2, 3, 4, 5]
    hashes = lambda words: np.array(words, np.uint64) + np.uint64(1)  # 0 stands for a gap
    tiles = decontamination.tile(hashes(text), hashes(item), 3)
    assert tiles == [(6, 0, 6), (1, 6, 4)]


def test_leaks_are_found_and_clean_texts_left(spark):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    item = words(40)
    texts = [words(300), words(50) + item + words(50), words(9) + item[20:] + words(5) + item[:20], words(60) + item[:12], None, ""]
    docs = spark.createDataFrame([(i, t and " ".join(t).upper()) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (10, " ".join(words(30)))], "item_id long, text string")
    for block_words in 2_000_000, 20:
        got = decontamination.find_test_items(docs, items, block_words=block_words).collect()
        assert sorted((r.doc_id, r.item_id, r.coverage) for r in got) == [(1, 7, 1.0), (2, 7, 1.0)]
    assert decontamination.find_test_items(docs, items.limit(0)).collect() == []


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_measures_edits():
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abc", k=rng.randint(1, 8)))
    terms = [toxicity.Term(word(), False) for _ in range(12)]
    automaton = toxicity.Automaton(terms, edits=2, least=5)
    for _ in range(3000):
        w = word()
        reach = [d for t in terms if (d := levenshtein(w, t.text)) == 0 or d <= 2 and len(t.text) >= 5]
        assert automaton.distance(w) == min(reach, default=None)
    assert toxicity.Automaton([toxicity.Term("abca", True)]).distance("abcabb") == 0


def test_toxicity_on_made_up_texts(spark):
    rng = random.Random(8)
    fill = lambda n: [rng.choice("river stone cloud table garden window letter market".split()) + str(rng.randint(0, 40)) for _ in range(n)]
    rows = []
    for i in range(300):
        text = fill(30)
        if i % 4 == 0:  # made-up insults
            text[3:3], text[20:20] = [rng.choice(["grumblor", "snarfle"])], [rng.choice(["grumblor", "snarfle"])]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(i, t) for i, _, t in rows[:200]], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == 302 and scores[900] == scores[901] < 0.5
    assert all((scores[i] >= 0.5) == bool(t) for i, _, t in rows[200:])
    plain, typo, quoted = model.hits(pa.array(["you grumblor you", "you grumblorr you", 'he said "you grumblor you" then']))
    assert plain > typo > quoted > 0


def test_languages_of_held_out_texts(real, spark):
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train(real.where(~held), texts_per_language=60)
    found = language_id.identify_languages(real.where(held), model).join(real, "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.97 and n > 100
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? …")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify_languages(odd, model).collect()} == {("und", 0.0)}


def test_marginals_match_enumeration():
    from itertools import product

    rng = np.random.default_rng(3)
    first, step = np.array([0, 0, 3, 4, 4 + 3]), rng.normal(size=(3, 3))
    evidence = rng.normal(size=(7, 3))
    got = language_id.marginals(evidence, first, step)
    for a, b in zip(first[:-1], first[1:]):
        want = np.zeros((b - a, 3))
        for path in product(range(3), repeat=int(b - a)):
            # the step from an even start belongs to the first word
            p = np.exp(step[:, path[0]]).sum() if path else 1
            p *= np.exp(sum(evidence[a + t, y] for t, y in enumerate(path)) + sum(step[x, y] for x, y in zip(path, path[1:])))
            for t, y in enumerate(path):
                want[t, y] += p
        assert np.allclose(got[a:b], want / want.sum(1, keepdims=True)) if b > a else True
    long = rng.normal(size=(400, 3))
    whole = language_id.marginals(long, np.array([0, 400]), step)
    ahead, back = [np.full(3, 1 / 3)], [np.ones(3)]
    for e in long:
        ahead.append((ahead[-1] @ np.exp(step)) * np.exp(e))
        ahead[-1] /= ahead[-1].sum()
    for e in long[:0:-1]:
        back.append(np.exp(step) @ (np.exp(e) * back[-1]))
        back[-1] /= back[-1].sum()
    want = np.array(ahead[1:]) * np.array(back[::-1])
    assert np.allclose(whole, want / want.sum(1, keepdims=True))


def test_pipeline_stages_keep_their_promises(spark, real):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns and 0 < kept.count()
        if not name.startswith("mixing"):
            assert kept.count() <= docs.count()
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == docs.count()


def test_rows_without_an_id_are_judged_too(spark):
    """Made-up rows without a doc_id: a near copy, a benchmark item, and a text of its own."""
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    item = max((r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()), key=len)
    words = lambda name: " ".join(f"{name}{i}" for i in range(200))
    docs = spark.createDataFrame([(1, words("a")), (None, words("a") + " more"), (None, item), (None, words("b"))],
                                 "doc_id long, text string")
    texts = lambda stage: {r.text for r in stage(spark, docs, folder).collect()}
    assert texts(corpus_pipeline.keep_one_of_each_group) == {words("a"), item, words("b")}
    assert texts(corpus_pipeline.drop_benchmark_leaks) == {words("a"), words("a") + " more", words("b")}


def test_columns_named_like_the_measures_keep_their_values(spark):
    """Made-up documents with columns that the quality rules use for their own results."""
    import corpus_pipeline

    words = "the of and to in is that for was river stone people bread walk morning house under garden water light".split()
    text = " ".join(np.random.default_rng(1).choice(words, 300)) + "."
    docs = spark.createDataFrame([(1, text, "src", "mine", -5), (2, "x", "src", "mine", -6)],
                                 "doc_id long, text string, source string, kept string, n_words int")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert {tuple(r) for r in docs.collect()} == {(1, text, "src", "mine", -5)}


def test_rows_without_an_id_are_mixed_apart(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(None, f"w{i} " * (1 + i % 7), "a") for i in range(300)], "doc_id long, text string, source string")
    taken = corpus_pipeline.mix_by_source(spark, docs, "")
    counts = {r.text: r["count"] for r in taken.groupBy("text").count().collect()}
    # one source of all words shares 1.5 times as many
    assert set(counts.values()) == {1, 2} and 0.4 < sum(n == 2 for n in counts.values()) / 300 < 0.6
