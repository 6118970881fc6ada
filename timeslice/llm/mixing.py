"""Rates for documents whose domains are only known with some probability.

A classifier learned from a table of labelled documents gives every document a probability
for each domain.  Each document then gets a rate between 0 and 1, the chance to be kept, so
that the expected tokens of each domain come as close as possible to its target share, in
the sense of least squares.

The rates follow from projected gradient steps.  A step moves every document's rate by its
domains' relative surplus, and cuts it back to the allowed range.  The driver only holds
the surplus of each domain for each step; every executor repeats the steps for its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeslice.sources.tables import materialize

STEPS, SMOOTHING = 30, 1.0


def traits(text: Column) -> dict[str, Column]:
    """Features of a text that tell prose from junk, each a small whole number."""
    words = F.split(text, r"\s+")
    many = lambda part, whole: F.least(F.lit(12), F.floor(F.log2(1 + 4095 * part / F.greatest(whole, F.lit(1))))).cast("int")
    return {
        "symbols": many(F.length(text) - F.length(F.translate(text, "#$%&*|!", "")), F.length(text)),
        "capitals": many(F.regexp_count(text, F.lit(r"\p{Lu}{2}")), F.length(text)),
        "repeats": many(F.size(words) - F.size(F.array_distinct(words)), F.size(words)),
        "foreign": many(F.octet_length(text) - F.length(text), F.length(text)),
        "words": F.floor(F.log2(F.size(words))).cast("int"),
    }


def domain_posteriors(docs: DataFrame, labels: DataFrame, domains: list[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``tokens`` (words) and ``posterior``, the probability of each of ``domains``.

    Naive Bayes over the traits of the text.  ``labels`` has the id and ``domain``; other
    domains, NULLs and documents without a row there are not learned from.  NULL texts
    count as empty.  Without any label, all domains are equally likely.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    names = list(traits(text))
    rows = docs.select(F.col(id_column).alias("id"), F.when(F.trim(text) == "", 0).otherwise(F.size(F.split(F.trim(text), r"\s+"))).alias("tokens"), *[c.alias(n) for n, c in traits(text).items()])
    rows = materialize(rows, "traits")

    known = rows.join(labels.select(F.col(id_column).alias("id"), "domain").where(F.col("domain").isin(domains)), "id")
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("trait"), F.col(n).alias("value")) for n in names]))
    counts = {(r.domain, r.trait, r.value): r["count"] for r in known.select("domain", pairs.alias("p")).groupBy("domain", "p.trait", "p.value").count().collect()}
    sizes = [sum(n for (d, t, _), n in counts.items() if d == domain and t == names[0]) for domain in domains]

    values = {n: sorted({v for _, t, v in counts if t == n}) for n in names}
    scores = []
    for domain, size in zip(domains, sizes):
        score = F.log(F.lit(size + SMOOTHING))
        for n in names:
            likely = [F.log(F.lit((counts.get((domain, n, v), 0) + SMOOTHING) / (size + SMOOTHING * (len(values[n]) + 1)))) for v in values[n]]
            pick = F.when(F.lit(False), 0.0)
            for v, c in zip(values[n], likely):
                pick = pick.when(F.col(n) == v, c)
            score = score + pick.otherwise(F.log(F.lit(SMOOTHING / (size + SMOOTHING * (len(values[n]) + 1)))))
        scores.append(score)
    scored = rows.select("id", "tokens", F.array(*scores).alias("score"))
    shifted = scored.select("id", "tokens", F.transform("score", lambda s: F.exp(s - F.array_max("score"))).alias("p"))
    total = F.aggregate("p", F.lit(0.0), lambda a, b: a + b)
    return shifted.select("id", "tokens", F.transform("p", lambda p: p / total).alias("posterior"))


def _rate(posterior: Column, steps: list[list[float]]) -> Column:
    """The rate after ``steps``, each with the surplus of every domain."""
    if not steps:
        return F.lit(1.0)
    surplus = F.array(*[F.array(*map(F.lit, step)) for step in steps])
    moved = lambda rate, step: rate - F.aggregate(F.zip_with(posterior, step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(surplus, F.lit(1.0), lambda rate, step: F.least(F.lit(1.0), F.greatest(F.lit(0.0), moved(rate, step))))


def fit_rates(posteriors: DataFrame, weights: list[float], at_most: frozenset[int] = frozenset(), steps: int = STEPS) -> DataFrame:
    """``posteriors`` with ``rate`` added.

    ``weights`` are the target shares of the domains, in the order of the posteriors.  The
    total is the largest that the scarcest domain allows, so that domain keeps everything.
    For the positions ``at_most`` the share is an upper limit: such a domain may fall short of
    it, and then takes nothing from the others.
    """
    if min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("weights must not be negative, and one must be positive")
    if not any(w for k, w in enumerate(weights) if k not in at_most):
        raise ValueError("a domain with a positive weight must not be an upper limit")
    share = [w / sum(weights) for w in weights]
    stored = materialize(posteriors, "posteriors")

    def expected(done: list[list[float]]) -> list[float]:
        rate = _rate(F.col("posterior"), done)
        kept = stored.select("tokens", "posterior", rate.alias("rate"))
        return [x or 0.0 for x in kept.agg(*[F.sum(F.col("tokens") * F.col("rate") * F.col("posterior")[k]) for k in range(len(share))]).first()]

    there = expected([])
    total = min(n / w for k, (n, w) in enumerate(zip(there, share)) if w and k not in at_most)
    goals = [min(w * total, n) if k in at_most else w * total for k, (n, w) in enumerate(zip(there, share))]
    done: list[list[float]] = []
    now = there
    while len(done) < steps:
        surplus = [(n - goal) / max(t, 1.0) for n, goal, t in zip(now, goals, there)]
        if max(map(abs, surplus)) < 1e-3:
            break
        done.append(surplus)
        now = expected(done)
    return stored.withColumn("rate", _rate(F.col("posterior"), done))


def chosen(rate: Column, id_column: Column, seed: int = 0) -> Column:
    """Whether a document is kept at its rate; the same id is always decided alike."""
    return F.pmod(F.xxhash64(id_column, F.lit(seed)), F.lit(1_000_000)) < F.round(rate * 1_000_000)
