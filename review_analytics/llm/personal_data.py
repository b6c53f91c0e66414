"""Personal data in texts: exact forms, and candidates judged by boosted trees.

The exact forms always count.  Wide expressions propose further spans, which may overlap: numbers
written like phones, identity or account numbers, and addresses written out to escape scanners.
Boosted trees see a candidate's format and the words before it, not its digits, and per kind the
lowest score that keeps nine in ten choices right on examples held back decides.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import written

KINDS = ("email", "ip", "card", "phone", "contact", "number", "account")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits can only begin a match at its first digit, so later ones needn't be tried.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Forms that may be personal data, proposed with many others.
PROPOSALS = {
    "contact": re.compile(r"[A-Za-z0-9._%+-]{2,64}(?: ?(?:@|\(at\)|\[at\]|\{at\}) ?[A-Za-z0-9-]{2,64}"
                          r"(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?| ?\{dot\} ?| dot )[A-Za-z]{2,12}){1,4}"
                          r"| at [A-Za-z0-9-]{2,64}(?: dot [A-Za-z]{2,12}){1,4})(?![A-Za-z0-9])"),
    "number": re.compile(r"(?<![A-Za-z0-9.+-])\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,8}){1,5}(?![A-Za-z0-9]|[.,-][0-9])"),
    "account": re.compile(r"(?<![A-Za-z0-9])(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|[0-9]{9,19})(?![A-Za-z0-9])"),
}
#: Words that stand before personal data, and before numbers that are none.
CUES = {
    "reach": "call phone tel telephone mobile cell fax contact reach whatsapp sms telefon handy tél téléphone móvil llame",
    "mail": "mail email e-mail write send address courriel correo schreiben",
    "identity": "ssn social security passport id identity insurance tax license ausweis steuer dni nif",
    "account": "iban account card bank konto karte compte cuenta tarjeta payment visa",
    "other": "version release isbn issn order invoice item model part page pages chapter section figure table score "
             "price total year dated released doi build serial article line",
}
_CUES = {name: frozenset(words.split()) for name, words in CUES.items()}


def luhn(digits: str) -> bool:
    double = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return sum(double[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def exact_forms(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of the exact forms, each kind from left to right without overlaps."""
    found = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def describe(text: str, start: int, end: int, kind: str) -> list[float]:
    """A candidate's format and context, without what the digits are."""
    span, before = text[start:end], text[max(0, start - 60) : start]
    near = {w.strip(".,;:()#'\"").lower() for w in before.split()[-5:]}
    groups = re.findall("[0-9]+", span)
    sizes = [len(g) for g in groups]
    return [float(x) for x in (
        KINDS.index(kind), len(span), sum(sizes), len(groups), max(sizes, default=0), sizes[0] if sizes else 0,
        sizes[-1] if sizes else 0, span.count("-"), span.count("."), span.count("/"), span.count(" "), span[0] == "(",
        bool(re.search("[([{](at|dot)", span)), "@" in span, bool(re.search(" at .* dot ", span)), span[:2].isalpha() and span[:2].isupper(),
        before.rstrip()[-1:] in (":", "#"), before.rstrip()[-1:] in ("$", "€", "£", "§"), *[bool(near & words) for words in _CUES.values()])]


def _candidates(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    return [{"start": m.start(), "end": m.end(), "kind": kind, "features": describe(text, m.start(), m.end(), kind)}
            for kind, expression in PROPOSALS.items() for m in expression.finditer(text)
            if not any(a < m.end() and m.start() < b for a, _, b in known)]


def _made_examples(n: int, seed: int = 11) -> list[tuple[list[float], float, bool]]:
    """Made-up examples to learn from: features, whether it is personal data, and whether it is held back."""
    rng = random.Random(seed)
    fill = lambda form: re.sub("[0x]", lambda m: str(rng.randint(0, 9)) if m[0] == "0" else rng.choice("abcdefghiklmnoprstu"), form)
    # forms that speak for themselves, with the words that may stand before them
    clear = [(f, "reach") for f in ("(000) 000-0000", "+00 00 0000 000")] + [(f, "identity") for f in ("000-00-0000",)]
    clear += [(f, "account") for f in ("DE00 0000 0000 0000 0000 00", "FR0000000000000000000000000", "ES0000000000000000000000")]
    clear += [(f, "mail") for f in ("xxxx at xxxxx dot com", "xxx.xxxx (at) xxxxxx (dot) org", "xxxxx00 [at] xxxx.de", "xxx @ xxxxx.com", "xxxx(at)xxxxx.net")]
    # forms that are personal data only after such a word
    open_to_doubt = [(f, "reach") for f in ("000-000-0000", "000 000 0000", "0000 000000", "000.000.0000", "030/0000000", "00 00 00 00 00", "0000000000")]
    open_to_doubt += [(f, "identity") for f in ("000 00 0000", "00000000000", "000000000")]
    open_to_doubt += [(f, "account") for f in ("0000-0000-0000-0000", "0000 0000 0000 0000", "0000000000000000", "000000000000")]
    harmless = [(f, "other") for f in (
        "2000-00-00", "00/00/2000", "00.00.2000", "1900-2000", "000-0-00-000000-0", "00 000", "000 000 000", "00.00",
        "0000000000000", "00-00", "000-000", "00.00.00", "2000/00", "0000 0000")]
    forms = [(f, cue, 1, 0.6) for f, cue in clear] + [(f, cue, 1, 1.0) for f, cue in open_to_doubt]
    forms += [(f, "other", 0, 0.4) for f, _ in open_to_doubt] + [(f, cue, 0, 0.5) for f, cue in harmless]
    rows = []
    while len(rows) < n:
        form, cue, personal, chance = rng.choice(forms)
        words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(6)]
        if rng.random() < chance:
            words[-rng.randint(1, 3)] = rng.choice(sorted(_CUES[cue]))
        text = " ".join(words) + rng.choice([" ", " ", ": ", " #" if not personal else " "]) + fill(form)
        start = len(text) - len(form)
        for kind, expression in PROPOSALS.items():
            m = expression.search(text, start)
            if m and m.end() > start:
                rows.append((describe(text, m.start(), m.end(), kind), float(personal), rng.random() < 0.3))
    return rows


@dataclass
class CandidateModel:
    trees: GBTClassificationModel
    thresholds: dict[str, float]


def train(spark: SparkSession, examples: int = 4000, right: float = 0.9) -> CandidateModel:
    """Boost trees on made-up examples and set each kind's threshold on those held back."""
    rows = spark.createDataFrame(_made_examples(examples), "features array<double>, label double, held boolean")
    rows = rows.select("label", "held", array_to_vector("features").alias("features"))
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=3).fit(rows.where("not held").coalesce(1))
    held = trees.transform(rows.where("held")).select(
        "label", vector_to_array("probability")[1].alias("score"), vector_to_array("features")[0].alias("kind")).collect()
    thresholds = {}
    for kind in PROPOSALS:
        own = sorted(((r.score, r.label) for r in held if KINDS[int(r.kind)] == kind), reverse=True)
        hits = np.cumsum([label for _, label in own]) / np.arange(1, len(own) + 1)
        good = np.flatnonzero(hits >= right)
        thresholds[kind] = max(0.5, own[good[-1]][0]) if len(good) else 2.0
    return CandidateModel(trees, thresholds)


_SPAN = "struct<start:long,order:int,end:long,kind:string>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, spans, candidates = [], [], []
    schema = pa.schema([
        ("doc_id", pa.int64()),
        ("known", pa.list_(pa.struct([("start", pa.int64()), ("order", pa.int32()), ("end", pa.int64()), ("kind", pa.string())]))),
        ("candidates", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("features", pa.list_(pa.float64()))])))])
    trigger = re.compile(r"[0-9@]|[(\[{]at[)\]}]| dot ")
    for batch in batches:
        ids, spans, candidates = batch.column(0), [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            some = trigger.search(text)
            known = exact_forms(text) if some else []
            spans.append([{"start": a, "order": k, "end": b, "kind": KINDS[k]} for a, k, b in known])
            candidates.append(_candidates(text, known) if some else [])
        yield pa.RecordBatch.from_arrays([ids, pa.array(spans, schema[1].type), pa.array(candidates, schema[2].type)], schema=schema)


def find_personal_data(docs: DataFrame, model: CandidateModel) -> DataFrame:
    """doc_id and ``spans`` of every text: start, end (in characters, end exclusive) and kind.

    Kinds are email, ip, card and phone for the exact forms; contact, number and account for chosen
    candidates, which never overlap an exact form.  Ordered by start, then kind as listed.  A null or
    empty text has no spans; repeated rows are scanned alike.
    """
    scanned = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan, f"doc_id long, known array<{_SPAN}>, candidates array<struct<start:long,end:long,kind:string,features:array<double>>>")
        .withColumn("_row", F.monotonically_increasing_id()), "personal-data")
    rows = scanned.select("_row", F.explode("candidates").alias("c")).select(
        "_row", "c.start", "c.end", "c.kind", array_to_vector("c.features").alias("features"))
    threshold = F.create_map(*[F.lit(x) for item in model.thresholds.items() for x in item])
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int") - 1
    chosen = (model.trees.transform(rows).where(vector_to_array("probability")[1] >= threshold[F.col("kind")])
              .groupBy("_row").agg(F.collect_list(F.struct("start", order.alias("order"), "end", "kind")).alias("more")))
    return scanned.join(chosen, "_row", "left").select(
        "doc_id", F.sort_array(F.concat("known", F.coalesce("more", F.array().cast(f"array<{_SPAN}>")))).alias("spans"))
