import numpy as np
import pyarrow as pa

from review_analytics.llm import quality_model


def made_up_texts(n, seed=1):
    """Invented prose; every other text has a passage of signs somewhere, which makes it bad."""
    rng = np.random.default_rng(seed)
    words = np.array("the of and to river stone walks under bright morning while people talk about bread".split())
    rows = []
    for i in range(n):
        text = list(rng.choice(words, rng.integers(20, 400)))
        if i % 2:
            at = rng.integers(0, len(text))
            text[at:at] = [w + "$%&" for w in rng.choice(words, 64)]
        rows.append((i, " ".join(text), 1 - i % 2))
    return rows


def test_finds_the_passage_that_makes_a_text_bad(spark):
    rows = made_up_texts(300)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id int, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:200]] + [(0, None), (5000, 1)], "doc_id int, quality int")
    model = quality_model.train(docs, labels)
    found = {r.doc_id: r for r in quality_model.score_quality(docs.repartition(3), model).collect()}
    assert len(found) == 300
    right = [(found[i].score >= 0.5) == bool(label) for i, _, label in rows[200:]]
    assert np.mean(right) > 0.97
    bad = [(found[i], text) for i, text, label in rows[200:] if not label]
    near = ["$%&" in " ".join(text.split(" ")[r.first_word : r.first_word + 64]) for r, text in bad]
    assert np.mean(near) > 0.9


def test_odd_texts_get_a_score(spark):
    texts = [None, "", " \n ", "x" * 200_000, "a " * 100_000, "ü 日本 🙂", "fine words", "fine words"]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id int, text string, score double")
    for labels in ([], [(6, 1), (3, 0), (4, 0), (0, 1)]):
        model = quality_model.train(docs, spark.createDataFrame(labels, "doc_id int, quality int"))
        scores = [r.score for r in quality_model.score_quality(docs, model).orderBy("doc_id").collect()]
        assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2] and scores[6] == scores[7]
        assert labels or set(scores) == {0.5}
    assert quality_model.score_quality(docs.limit(0), model).count() == 0


def test_gradients_match_small_changes():
    features, first = quality_model.describe_passages(pa.array([t for _, t, _ in made_up_texts(12)]))
    labels = np.arange(12) % 2
    model = quality_model.fit(features, first, labels, rounds=3)
    model.weights = {k: w.astype(float) for k, w in model.weights.items()}

    def loss():
        p = model.score(features, first)[0]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(model.scaled(features), first, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        model.weights[name][at] += 1e-4
        more = loss()
        model.weights[name][at] -= 2e-4
        assert abs((more - loss()) / 2e-4 - gradient[at]) < 1e-2 * abs(gradient[at]) + 1e-6, name
        model.weights[name][at] += 1e-4
