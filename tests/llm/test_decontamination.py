import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from review_analytics.llm import decontamination, personal_data


def plain_tiles(text, item, seed):
    """Greedy string tiling by trying every pair of places."""
    free_text, free_item, tiles = set(range(len(text))), set(range(len(item))), []
    while True:
        best = (seed - 1, 0, 0)
        for t in range(len(text)):
            for i in range(len(item)):
                n = 0
                while t + n in free_text and i + n in free_item and text[t + n] == item[i + n]:
                    n += 1
                best = max(best, (n, -t, i))
        n, t, i = best[0], -best[1], best[2]
        if n < seed:
            return tiles
        tiles.append((t, i, n))
        free_text -= set(range(t, t + n))
        free_item -= set(range(i, i + n))


@settings(max_examples=300, deadline=None)
@given(st.text("abc", max_size=30), st.text("abc", min_size=3, max_size=20))
def test_matches_trying_every_pair_of_places(text, item):
    index = decontamination.ItemIndex([7], [" ".join(item)], 3)
    found = [[(int(place[t]), i, n) for t, i, n in decontamination.tile(hashes, index.words[0], 3)]
             for _, _, _, hashes in index.shared_seeds(pa.array([" ".join(text)]))
             for hashes, place in [decontamination.compact(hashes)]]
    assert (found or [[]])[0] == plain_tiles(text, item, 3)


def test_a_word_repeated_a_hundred_thousand_times(spark):
    docs = spark.createDataFrame([(1, "spam " * 100_000), (2, "spam " * 100), (3, None), (4, "")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "Spam " * 300), (2, "other words are here " * 3), (3, None)], "item_id int, text string")
    found = decontamination.find_test_items(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.coverage, len(r.tiles)) for r in found] == [(1, 1, 1.0, 1)]


def test_numbers_of_thousands_of_digits_are_no_addresses():
    for text, n in (("0" * 5000 + ".1.1.1", 1), ("9" * 5000 + ".1.1.1", 0), ("001.000.0.255", 1), ("1.2.3.256", 0)):
        assert len([kind for _, kind, _ in personal_data.exact_forms(text) if kind == 1]) == n
