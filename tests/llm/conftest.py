import random

import pytest

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon phi chi psi omega".split()


def prose(rng: random.Random, n: int) -> str:
    """Made-up running text of n words."""
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ia"]) for _ in range(n))


def make_documents() -> list[tuple]:
    """Small table with copies, near copies, repeated words, very long, empty and NULL texts, made up for the tests."""
    rng = random.Random(5)
    base = [prose(rng, rng.randint(20, 200)) for _ in range(40)]
    texts = list(base)
    for text in base[:12]:  # near copies with a few words changed
        for _ in range(3):
            words = text.split()
            for _ in range(max(1, len(words) // 40)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [base[0].upper()] * 5 + [base[1]] * 3
    texts += [None, None, "", "  \n\t ", "one", "One", "one two three", "ÀÉ é a b", "word " * 3000, prose(rng, 20_000)]
    rng.shuffle(texts)
    return [(10 + 3 * i, text, rng.choice(["en", None]), rng.choice(["hot", "hot", "x", None]), None) for i, text in enumerate(texts)]


SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def rows():
    return make_documents()


@pytest.fixture(scope="session")
def documents(spark, rows):
    # Extra columns carry names that operators use for themselves.
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return frame.selectExpr("*", "1 as id", "'x' as digest", "2 as n", "3 as run", "4 as component").cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
