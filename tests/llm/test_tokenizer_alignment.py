import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from review_analytics.llm import tokenizer_alignment as alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


# made-up texts: several languages, odd white space, special tokens as plain text, a sign that can't be spelled
TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", "Straße  naïve\tcafé\n\n x", "日本語 text 🙂🙂 end",
         "<s> a </s> <|endoftext|> <0x0A>", "a ▁ b", "", None, " ", "   lead and trail   ", "x" * 3000, "é   \x00 \r\n"]


def plain_version(texts, paths):
    """The same by comparing every token with every other."""
    both = [alignment._tokenizer(p) for p in paths]
    rows, links = [], []
    for text in texts:
        ids = [t([text])[0] if text else [] for t in both]
        if text and any(b"".join(t.tokens[i] for i in own) != (" " + text).encode() for t, own in zip(both, ids)):
            ids = [[], []]
        spans = []
        for t, own in zip(both, ids):
            at, found = 0, []
            for i in own:
                found.append((i, at, at := at + len(t.tokens[i])))
            spans.append(found)
        links.append([(a, b) for a, s, e in spans[0] for b, u, v in spans[1] if s < v and u < e])
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [[[str(i) for i, _, e in side if start < e <= end] for side in spans] for start, end in zip([0, *ends], ends)]
        rows.append([len(spans[0]), len(spans[1]), len(ends), ";".join(f"{','.join(a)}|{','.join(b)}" for a, b in groups)])
    counts = Counter(link for found in links for link in found)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(*row[:3], len(found), sum(counts[l] == best[l[1]] for l in found), sum(counts[l] for l in found), row[3])
            for row, found in zip(rows, links)]


def test_matches_a_comparison_of_every_token_with_every_other(spark, tokenizers):
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(TEXTS)], "doc_id int, text string, groups string")
    found = alignment.align_tokenizers(docs.repartition(3), *tokenizers).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == plain_version(TEXTS, tokenizers)


def test_an_empty_table_gives_no_rows(spark, tokenizers):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(docs, *tokenizers).count() == 0


@settings(max_examples=1000, deadline=None)
@given(text=st.text(st.sampled_from("ab'sé1,日🙂 \n\t\u00a0\u2003\u001c "), min_size=1, max_size=40))
def test_words_have_the_tokens_of_the_whole_text(tokenizers, text):
    [ids] = alignment._word_ids(tokenizers)([text])
    for own, path in zip(ids, tokenizers):
        assert np.frombuffer(own, np.uint16).tolist() == alignment._tokenizer(path)([text])[0]


def test_a_word_that_cannot_be_spelled_leaves_its_neighbours_alone(tokenizers):
    # all words are new and tokenized together; the second tokenizer takes U+2581 for a space
    with_sign, plain, blank = alignment.WordIds(tokenizers)(["some \u2581fine words", "other words\n", ""])
    assert with_sign == blank == (b"", b"")
    for own, path in zip(plain, tokenizers):
        assert np.frombuffer(own, np.uint16).tolist() == alignment._tokenizer(path)(["other words\n"])[0]


def test_forgetting_words_changes_nothing(tokenizers, monkeypatch):
    texts = ["one two three", "four " + "x" * 500, "one four  two", "five six seven eight"]
    before = alignment.WordIds(tokenizers)(texts)
    monkeypatch.setattr(alignment, "REMEMBERED_WORDS", 4)
    encoder = alignment.WordIds(tokenizers)
    assert [encoder([t])[0] for t in texts] == before


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 50), max_size=60), st.lists(st.integers(0, 50), max_size=60), st.data())
def test_galloping_finds_places_from_any_guess(sought, among, data):
    sought, among = np.sort(np.array(sought, np.int64)), np.sort(np.array(among, np.int64))
    guess = np.array([data.draw(st.integers(0, len(among))) for _ in sought], np.int64)
    assert alignment.gallop(sought, among, guess).tolist() == np.searchsorted(among, sought).tolist()
