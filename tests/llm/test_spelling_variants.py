import random

from hypothesis import given, settings
from hypothesis import strategies as st

from review_analytics.llm import spelling_variants as variants


def edits(word, letters="abcé"):
    """All strings one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def plain_version(counts, ratio=10):
    out = {}
    for word, n in counts.items():
        near = [w for w in edits(word) if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        out[word] = (best if best and counts[best] >= ratio * n else None, len(near))
    rows = set()
    for word, (form, n_near) in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        rows.add((word, form, root, counts[word], n_near, counts[form] if form else None))
    return rows


def test_matches_trying_every_edit(spark, monkeypatch):
    # few letters, so that many made-up words are near each other, in chains too
    monkeypatch.setattr(variants, "LIST", 5)
    rng = random.Random(7)
    words = {"".join(rng.choices("abcé", k=rng.randint(7, 9))) for _ in range(300)}
    words |= {w for word in list(words)[:60] for w in list(edits(word))[:12] if len(w) >= 7}
    words |= {"a" * k for k in (7, 8, 9, 62, 63, 64, 65, 66, 200, 201)} | {"ab" * 40, "ab" * 40 + "c", "b" + "ab" * 39 + "b"}
    counts = {w: rng.choice([2, 3, 20, 45, 500]) for w in sorted(words)}
    rows = [(w, n) for w, n in counts.items()] + [(None, 5), ("abcabc", 50), ("abcabca" * 2, 1)]
    occurrences = spark.createDataFrame(rows, "word string, times int").selectExpr("word", "explode(sequence(1, times)) form")
    found = variants.group_spelling_variants(occurrences)
    assert {tuple(r) for r in found.collect()} == plain_version(counts)
    assert any(r[1] and r[1] != r[2] for r in plain_version(counts)), "some words should need more than one step"


def test_no_words(spark):
    assert variants.group_spelling_variants(spark.createDataFrame([], "word string")).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text("abé", min_size=7, max_size=12), st.data())
def test_near_words_share_a_key_whatever_the_dictionary(word, data):
    other = data.draw(st.sampled_from(sorted(w for w in edits(word, "abé") if len(w) >= 7)))
    marked = [f"^{w}$" for w in (word, other)]
    grams = sorted({m[a : a + n] for m in marked for n in range(3, 7) for a in range(len(m) - n + 1)})
    frequent = data.draw(st.dictionaries(st.sampled_from(grams), st.integers(1, 200)))
    dictionary = variants.GramDictionary(frequent)
    assert dictionary.keys(word) & dictionary.keys(other)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straße, GRÖSSTE école123Schöner x"), (2, None), (3, "")], "doc_id int, text string")
    assert [tuple(r) for r in variants.letter_words(docs, 6).collect()] == [(1, "straße"), (1, "grÖsste"), (1, "schöner")]
