import random
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from timeslice.llm.mixing import domain_posteriors, fit_rates
from timeslice.llm.toxicity import _fit_noisy_or, fit_toxicity, score_toxicity

INSULTS = ["blockhead", "nitwit", "dolt"]  # made-up toxic vocabulary of the test


def test_toxicity_finds_documents_and_sentences(spark):
    rng = random.Random(2)
    rows = []
    for i in range(1200):
        parts = [prose(rng, rng.randint(3, 12)) + "." for _ in range(rng.randint(1, 15))]
        toxic = i % 4 == 0
        if toxic:
            parts[rng.randrange(len(parts))] = f"you {rng.choice(INSULTS)} there."
        rows.append((i, " ".join(parts), int(toxic != (rng.random() < 0.03))))  # some labels are wrong
    docs = spark.createDataFrame([r[:2] for r in rows] + [(5000, None), (5001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 800] + [(801, None), (None, 1)], "doc_id bigint, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, labels), ["doc_id"]).collect()}
    assert len(found) == 1202 and found[5000].score == found[5001].score == 0
    right = [(found[i].score >= 0.3) == (i % 4 == 0) for i in range(800, 1200)]
    assert np.mean(right) > 0.97
    located = [[any(w in s for w in INSULTS) for s in found[i].offending] for i in range(800, 1200, 4)]
    assert np.mean([x == [True] for x in located]) > 0.95


def test_length_alone_is_not_toxic(spark):
    rng = random.Random(6)
    rows = []
    for i in range(800):  # made up; every twentieth label has no cause in the text
        parts = [prose(rng, rng.randint(3, 12)) + "." for _ in range(rng.randint(1, 15))]
        if i % 4 == 0:
            parts.append(f"you {rng.choice(INSULTS)} there.")
        rows.append((i, " ".join(parts), int(i % 4 == 0 or i % 20 == 1)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    long = " ".join(prose(rng, 8) + "." for _ in range(10_000))
    tests = spark.createDataFrame([(1, long), (2, f"{long} you {INSULTS[0]} there.")], "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(tests, model, ["doc_id"]).collect()}
    assert scores[1] < 0.3 < scores[2]


def test_toxicity_without_labels(spark, documents, no_documents):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    scores = score_toxicity(documents, fit_toxicity(documents, labels), documents.columns).collect()
    assert len(scores) == documents.count() and all(0 <= r.score <= 1 for r in scores)
    assert score_toxicity(no_documents, fit_toxicity(no_documents, labels), ["doc_id"]).count() == 0


def test_rates_bring_domains_to_their_shares(spark):
    rng = random.Random(4)
    prose_rows = [(i, prose(rng, 60)) for i in range(300)]
    junk_rows = [(i, "### " + "BUY $$$ NOW!! " * 20) for i in range(300, 400)]
    docs = spark.createDataFrame(prose_rows + junk_rows + [(1000, None), (1001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, "prose" if i < 300 else "junk") for i in range(0, 400, 3)], "doc_id bigint, domain string")
    rates = fit_rates(domain_posteriors(docs, labels, ["prose", "junk"]), [0.9, 0.1]).cache()
    assert rates.count() == 402
    totals = rates.agg(*[F.sum(F.expr(f"tokens * rate * posterior[{k}]")) for k in range(2)]).first()
    assert abs(totals[1] / sum(totals) - 0.1) < 0.01
    assert rates.where("id < 300").agg(F.min("rate")).first()[0] > 0.98


def test_scarce_junk_costs_no_prose(spark):
    # Made-up posteriors: one token in a hundred is junk.
    rows = [(i, 100, [0.999, 0.001] if i < 990 else [0.001, 0.999]) for i in range(1000)]
    posteriors = spark.createDataFrame(rows, "id bigint, tokens int, posterior array<double>")
    assert fit_rates(posteriors, [0.97, 0.03], frozenset({1})).agg(F.min("rate")).first()[0] > 0.99
    much = posteriors.where("id >= 900").cache()
    rates = fit_rates(much, [0.97, 0.03], frozenset({1})).groupBy(F.col("id") < 990).agg(F.avg("rate")).collect()
    kept = {is_prose: rate for is_prose, rate in rates}
    assert kept[True] > 0.98 and kept[False] < 0.4


def test_rates_of_an_empty_table(spark, no_documents):
    labels = spark.createDataFrame([], "doc_id bigint, domain string")
    assert fit_rates(domain_posteriors(no_documents, labels, ["a", "b"]), [1, 1]).count() == 0


def test_rare_but_sure_words_get_weights():
    # Made-up bags: word 0 marks 200 toxic documents, word 1 only 12, word 2 stands in all.
    bag = lambda toxic, words: SimpleNamespace(toxic=toxic, n=10, found=[words])
    bags = [bag(1, [0, 2])] * 200 + [bag(1, [1, 2])] * 12 + [bag(0, [2])] * 2000
    bias, weights = _fit_noisy_or(bags, [5.0, 5.0, 0.0], 0.1)
    common = bias + weights[2]
    assert common < -3 and common + min(weights[:2]) > 1
