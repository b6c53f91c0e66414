"""Secrets in texts: known forms, and strings that look random.

Strings of 20 or more key characters are candidates.  A window slides over each; its Shannon
entropy is kept up to date from the counts of the character that enters and the one that leaves.
A string counts as a secret if its highest entropy reaches the bound of its character class and
nothing on the allow list matches.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import let

#: Known forms: kind, expression, shortest length, and the group that the length is of.
FORMS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    ("access", r"AKIA[A-Z0-9]+", 18, 0),
    ("hex", r"[0-9a-f]{16,}", 16, 0),
)

ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-="
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Character classes from narrow to wide: name, expression, least entropy in bits of a window of 20.
#: Long words reach about 3.7 bits, and joined ones and names in camel case 3.8.
CLASSES = (
    ("digits", r"^[0-9_=-]+$", None),
    ("hexadecimal", r"^[0-9a-f]+$|^[0-9A-F]+$", 3.0),
    ("letters", r"^[a-z]+$|^[A-Z]+$", 3.75),
    ("names", r"^[a-z+/_=-]+$|^[A-Z+/_=-]+$|^([A-Z]?[a-z]++[+/_=-]*+)+$", 3.9),
    ("mixed", r"", 3.6),
)
#: A part of a path: words, numbers and what joins them, or one letter.
_PART = r"(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]++|[_=-]++)++|[A-Za-z])"
#: Random-looking strings that are no secrets: identifiers, checksums with their name, samples, paths.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"(?i)^(sha(1|256|384|512)|md5)[-_=]",
    r"(?i)example|sample|placeholder|dummy|your[-_]?(key|token|secret)|(.)\2{7}",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}",
    rf"^/?(?:{_PART}/)+{_PART}?$",
)


def _entropy(word: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters in a row."""
    share = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)])
    codes = F.transform(F.split(word, ""), lambda c: F.position(c, F.lit(ALPHABET)) - 1)
    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(1e9).alias("least"))

    def slide(codes: Column, state: Column, i: Column) -> Column:
        moves = F.struct(F.get(codes, i - 1).alias("enters"),
                         F.when(i > window, F.get(codes, i - window - 1)).otherwise(-1).alias("leaves"))
        return let(moves, lambda m: moved(state, i, m["enters"], m["leaves"]))

    def moved(state: Column, i: Column, enters: Column, leaves: Column) -> Column:
        more, less = F.get(state["counts"], enters), F.get(state["counts"], leaves)
        total = state["sum"] + F.when(enters == leaves, 0.0).otherwise(
            F.get(share, more + 1) - F.get(share, more)
            + F.when(leaves >= 0, F.get(share, less - 1) - F.get(share, less)).otherwise(0.0))
        counts = F.transform(state["counts"], lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int"))
        return let(total, lambda total: F.struct(
            counts.alias("counts"), total.alias("sum"),
            F.when(i >= window, F.least(state["least"], total)).otherwise(state["least"]).alias("least")))

    # the codes are made once and then looked up by place, so the time grows with the word's length
    least = let(codes, lambda codes: F.aggregate(
        F.sequence(F.lit(1), F.length(word)), start, lambda state, i: slide(codes, state, i))["least"])
    return math.log2(window) - least / window


def _random_looking(word: Column, window: int = 20) -> Column:
    bound = F.lit(None).cast("double")
    for _, expression, least in reversed(CLASSES):
        bound = F.when(word.rlike(expression), F.lit(least).cast("double")).otherwise(bound) if expression else F.lit(least)
    allowed = F.lit(False)
    for expression in ALLOWED:
        allowed = allowed | word.rlike(expression)
    return F.when(bound.isNull() | allowed, F.lit(False)).otherwise(_entropy(word, window) >= bound)


def _places(text: Column, expression: str) -> Column:
    """Start, end and string of each match, in order; from the lengths of the matches and of what lies between them."""
    steps = F.zip_with(F.split(text, expression, -1), F.regexp_extract_all(text, F.lit(expression), F.lit(0)),
                       lambda gap, found: F.struct(F.length(gap).alias("gap"), F.length(found).alias("length"), found.alias("found")))

    def place(start: Column, step: Column) -> Column:
        start = start.cast("int")
        return F.struct(start.alias("start"), (start + step["length"]).alias("end"), step["found"].alias("found"))

    def places(steps: Column) -> Column:
        # starts are gathered as text, which grows at far less cost than an array
        starts = F.aggregate(steps, F.struct(F.lit(0).alias("at"), F.lit("").alias("starts")), lambda state, step: F.struct(
            (state["at"] + step["gap"] + step["length"]).alias("at"),
            F.concat(state["starts"], (state["at"] + step["gap"]).cast("string"), F.lit(",")).alias("starts")))["starts"]
        return F.when(F.size(steps) > 0, F.zip_with(F.slice(F.split(starts, ","), 1, F.size(steps)), steps, place)).otherwise(
            F.array().cast("array<struct<start:int,end:int,found:string>>"))

    # nothing follows what lies behind the last match
    return let(F.filter(steps, lambda s: s["found"].isNotNull()), places)


def _apart(places: Column, known: Column) -> Column:
    """The places that touch none of the known spans, found by going through both in order once.

    Places don't overlap each other, so only the last one can still meet a span that begins later.
    """
    span = lambda s, is_known: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(is_known).alias("known"))
    both = F.sort_array(F.concat(F.transform(places, lambda p: span(p, False)), F.transform(known, lambda k: span(k, True))))
    # one sign per place: y if it stays
    signs = F.aggregate(
        both, F.struct(F.lit(0).alias("known_end"), F.lit(0).alias("last_end"), F.lit("").alias("signs")),
        lambda state, s: F.when(s["known"], F.struct(
            F.greatest(state["known_end"], s["end"]).alias("known_end"),
            F.when(s["start"] < state["last_end"], 0).otherwise(state["last_end"]).alias("last_end"),
            F.when(s["start"] < state["last_end"], F.concat(F.left(state["signs"], F.length(state["signs"]) - 1), F.lit("n")))
            .otherwise(state["signs"]).alias("signs"))).otherwise(F.struct(
                state["known_end"].alias("known_end"),
                F.when(s["start"] >= state["known_end"], s["end"]).otherwise(0).alias("last_end"),
                F.concat(state["signs"], F.when(s["start"] >= state["known_end"], "y").otherwise("n")).alias("signs"))))["signs"]
    return let(F.split(signs, ""), lambda signs: F.filter(places, lambda p, i: F.get(signs, i) == "y"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: kind, start, end (in characters, end exclusive) and found string.

    Kinds are those of FORMS and "entropy"; known forms never give way to the latter, and a
    random-looking string inside one isn't listed again.  Ordered by start, then kind as listed.  A
    null or empty text has no secrets.  Repeated rows are scanned alike; a column of ``docs`` named
    secrets is replaced.
    """
    out = docs.withColumn("_text", F.coalesce(F.col("text"), F.lit("")))
    for order, form in enumerate(FORMS):
        out = out.withColumn(f"_{form[0]}", _places(F.col("_text"), form[1]))
        out = out.withColumn(f"_{form[0]}", _known_spans(F.col(f"_{form[0]}"), order, *form))
    known = F.concat(*[F.col(f"_{kind}") for kind, *_ in FORMS])
    out = out.withColumn("_known", known)
    out = out.withColumn("_other", _places(F.col("_text"), CANDIDATE))
    other = F.filter(_apart(F.col("_other"), F.col("_known")), lambda p: _random_looking(p["found"]))
    out = out.withColumn("secrets", F.sort_array(F.concat(
        F.col("_known"), F.transform(other, lambda p: _span(p, len(FORMS), "entropy")))))
    return out.drop("_text", "_known", "_other", *[f"_{kind}" for kind, *_ in FORMS])


def _known_spans(places: Column, order: int, kind: str, expression: str, least: int, group: int) -> Column:
    """The places whose match, or the part of it that counts, is long enough."""
    length = lambda p: F.length(F.regexp_extract(p["found"], expression, group) if group else p["found"])
    return F.transform(F.filter(places, lambda p: length(p) >= least), lambda p: _span(p, order, kind))


def _span(place: Column, order: int, kind: str) -> Column:
    return F.struct(place["start"].alias("start"), F.lit(order).alias("order"), place["end"].alias("end"),
                    F.lit(kind).alias("kind"), place["found"].alias("found"))
