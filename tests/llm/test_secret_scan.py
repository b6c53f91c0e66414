"""Random strings made up for the tests; none is a real key."""

import random
import re
import time
from collections import Counter
from math import log2

from review_analytics.llm import secret_scan


def test_long_strings_and_many_hashes_take_time_in_proportion(spark):
    rng = random.Random(3)
    image = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=100_000))
    hashes = " ".join("".join(rng.choices("0123456789abcdef", k=40)) for _ in range(20_000))
    docs = spark.createDataFrame([(1, image), (2, hashes)], "doc_id int, text string")
    began = time.monotonic()
    found = {r.doc_id: r.secrets for r in secret_scan.find_secrets(docs).select("doc_id", "secrets").collect()}
    assert time.monotonic() - began < 120
    assert [(s.start, s.end, s.kind) for s in found[1]] == [(0, 100_000, "entropy")]
    assert [(s.start, s.end, s.kind) for s in found[2]] == [(41 * i, 41 * i + 40, "hex") for i in range(20_000)]


def test_places_and_entropy_match_a_plain_version(spark):
    rng = random.Random(5)
    pieces = ["é", " ", "\n", "AKIA" + "Z7Q9" * 4, "0f3a" * 5, 'token="Xk29fLq8Rt5bWm1zPd"', "plainwords", "🙂"]
    texts = ["".join(rng.choice([*pieces, "".join(rng.choices("abXY019_+/=", k=rng.randint(15, 45)))]) for _ in range(12)) for _ in range(60)]

    def plain(text):
        known = [(m.start(), m.end(), kind) for kind, expression, least, group in secret_scan.FORMS
                 for m in re.finditer(expression, text) if len(m[group]) >= least]
        other = []
        for m in re.finditer(secret_scan.CANDIDATE, text):
            word = m[0]
            if any(a < m.end() and m.start() < b for a, b, _ in known) or any(re.search(e, word) for e in secret_scan.ALLOWED):
                continue
            least = next(least for _, e, least in secret_scan.CLASSES if re.search(e, word))
            most = max(-sum(n / 20 * log2(n / 20) for n in Counter(word[i : i + 20]).values()) for i in range(len(word) - 19))
            if least is not None and most >= least - 1e-9:
                other.append((m.start(), m.end(), "entropy"))
        return sorted(known + other)

    rows = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [sorted((s.start, s.end, s.kind) for s in r.secrets) for r in rows] == [plain(t) for t in texts]
