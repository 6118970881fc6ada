"""Secrets in texts: credentials in known forms, and tokens that look randomly made.

Known forms are values assigned to a credential's name, access key ids and long hexadecimal
numbers.  Beyond these, every unbroken run of 20 or more characters of an encoding is a
candidate.  One that mixes ``+ /`` with ``- _``, as paths with a token do, fits no encoding; its
parts between ``+`` and ``/`` are candidates instead.  A candidate's encoding is inferred, the smallest alphabet that holds it, and four tests
ask whether its symbols could have been drawn evenly and independently from that alphabet:

* chi-squared: are all symbols of the alphabet about equally frequent?
* runs: does it change between the alphabet's halves as often as chance would?
* serial correlation: does a symbol tell anything about the next one?
* mean: do high and low symbols balance?

Their normal scores are summed up to one p-value.  Truly random tokens have even p-values,
ordinary words and paths have tiny ones.  For each class of lengths, the share of ordinary
strings above every limit is estimated from the p-values above one half, and the lowest
limit that keeps this false discovery share under a tenth is used.  So short strings, which
the tests tell apart badly, face a stricter limit than long ones.

All of it is Spark SQL expressions; places count characters (code points), ends exclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeslice.sources.tables import materialize

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
LONG_HEX = r"[0-9a-f]{24,}"
ENCODED = r"[A-Za-z0-9+/_-]{20,}"
MIXED, PART = r"[+/].*[_-]|[_-].*[+/]", r"[A-Za-z0-9_-]{20,}"
KINDS = ["assign", "access", "hex", "random"]

DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Alphabets from small to large; letters alone are held against one that has digits too.
ALPHABETS = [DIGITS + "abcdef", DIGITS + "ABCDEF", "234567" + UPPER, DIGITS + LOWER, DIGITS + UPPER, DIGITS + UPPER + LOWER + "+/", DIGITS + UPPER + LOWER + "-_"]
LIMITS = [0.001, 0.01, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5]
FALSE_SHARE = 0.1


def _matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` and ``match`` of each leftmost match; places follow from the gaps between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match")))).alias("out"))

    pairs = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    return F.when(F.size(found) > 0, F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("out")), add, lambda state: state["out"])).otherwise(empty)


def _candidates(text: Column) -> Column:
    """Matches of ``ENCODED``, those that fit no alphabet in parts."""

    def parts(run: Column) -> Column:
        moved = lambda m: F.struct((run["start"] + m["start"]).alias("start"), (run["start"] + m["end"]).alias("end"), m["match"].alias("match"))
        return F.when(F.rlike(run["match"], F.lit(MIXED)), F.transform(_matches(run["match"], PART), moved)).otherwise(F.array(run))

    return F.flatten(F.transform(_matches(text, ENCODED), parts))


def randomness(token: Column) -> Column:
    """The p-value of the four tests for a token of letters, digits and ``+ / - _``.

    A token that mixes ``+ /`` with ``- _`` fits no encoding and gets 0.
    """
    alphabet = F.lit(None).cast("string")
    for symbols in reversed(ALPHABETS):
        alphabet = F.when(F.translate(token, symbols, "") == "", F.lit(symbols)).otherwise(alphabet)
    size = F.length(alphabet).cast("double")
    places = F.transform(F.split(token, ""), lambda c: F.instr(alphabet, c) - 1)
    n = F.length(token).cast("double")

    # Squared symbol counts from the sorted places, the rest from their order in the token.
    squares = F.aggregate(
        F.array_sort(places),
        F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("sum")),
        lambda s, x: F.struct(x.alias("last"), F.when(x == s["last"], s["run"] + 1).otherwise(1.0).alias("run"), (s["sum"] + F.when(x == s["last"], 2 * s["run"] + 1).otherwise(1.0)).alias("sum")),
        lambda s: s["sum"],
    )
    order = F.aggregate(
        F.transform(places, lambda x: (x + 0.5) / size - 0.5),
        F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("changes"), F.lit(0.0).alias("serial"), F.lit(0.0).alias("mean")),
        lambda s, u: F.struct(
            u.alias("last"),
            (s["changes"] + F.when(u * s["last"] < 0, 1.0).otherwise(0.0)).alias("changes"),
            (s["serial"] + u * s["last"]).alias("serial"),
            (s["mean"] + u).alias("mean"),
        ),
    )
    uneven = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1))
    changes = (order["changes"] - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    serial = order["serial"] * 12 / F.sqrt(n - 1)
    mean = order["mean"] * F.sqrt(12 / n)
    half = (uneven * uneven + changes * changes + serial * serial + mean * mean) / 2
    return F.coalesce(F.exp(-half) * (1 + half), F.lit(0.0))


def _length_class(span: Column) -> Column:
    return F.floor(2 * F.log2(span["end"] - span["start"])).cast("int")


def _limits(candidates: DataFrame) -> dict[int, float]:
    """For each length class the lowest limit whose share of ordinary strings is small enough."""
    each = candidates.select(F.explode("candidates").alias("c")).groupBy(_length_class(F.col("c")).alias("length"))
    limits = {}
    for row in each.agg(*[F.count_if(F.col("c.p") >= limit).alias(f"n{i}") for i, limit in enumerate(LIMITS)]).collect():
        above = [row[f"n{i}"] for i in range(len(LIMITS))]
        random = 2 * above[-1]
        limits[row.length] = next(limit for n, limit in zip(above, LIMITS) if n - random * (1 - limit) <= FALSE_SHARE * n)
    return limits


def _of_kind(kind: int, matches: Column) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: ``id`` and ``spans``, each with ``start``, ``end`` and ``kind``, by start and kind.

    Kinds are ``assign``, ``access``, ``hex`` and ``random``.  A random-looking token that
    overlaps a span of another kind is not repeated.  NULL counts as an empty text, which has
    no spans.  The driver holds one limit for each class of lengths, of which there are few.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    assigned = F.filter(_matches(text, ASSIGNED), lambda m: F.length(F.regexp_extract(m["match"], ASSIGNED, 2)) >= 6)
    found = [_of_kind(k, m) for k, m in enumerate([assigned, _matches(text, ACCESS_KEY), _matches(text, LONG_HEX)])]
    base = F.array_sort(F.concat(*found))
    scored = F.transform(_candidates(text), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), randomness(m["match"]).alias("p")))
    found = materialize(docs.select(F.col(id_column).alias("id"), base.alias("base"), scored.alias("candidates")), "secret-candidates")

    limits = _limits(found)

    def passes(c: Column) -> Column:
        of_class = [(_length_class(c) == length) & (c["p"] >= limit) for length, limit in limits.items()]
        return reduce(Column.__or__, of_class, F.lit(False))

    apart = lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    random = F.filter("candidates", lambda c: passes(c) & apart(c))
    every = F.array_sort(F.concat("base", _of_kind(3, random)))
    names = F.array(*map(F.lit, KINDS))
    return found.select("id", F.transform(every, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), names[s["kind"]].alias("kind"))).alias("spans"))
