import random
import re
import string

from timeslice.llm.secrets import find_secrets

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def brute_force(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(a, ["assign", "access", "hex"][k], b) for a, k, b in sorted(spans)]


def random_token(rng, symbols, n):
    return "".join(rng.choices(symbols, k=n))


def test_known_forms_and_random_tokens(spark):
    # All credentials here are made up for the test.
    rng = random.Random(1)
    texts = [None, "", 'Password = "hunter22" é😀 token:abc secret=token:abcdefgh', "API_KEY='x.y-z=/+1' passwd:  ", "AKIA" + "A1" * 8 + " AKIAAKIA12 " + "AKIA" * 6]
    texts += ["token=" + "ab12" * 7 + " token = " + "f" * 30, "secret=" * 500, "ſecret=abcdefgh toKen=abcdefgh", "\n".join(["a" * 40] * 3)]
    tokens = [random_token(rng, string.ascii_letters + string.digits, rng.choice([24, 32, 40, 64])) for _ in range(200)]
    plain = ["/".join(rng.choices(["users", "local", "share", "config", "version2"], k=6)) for _ in range(200)] + ["internationalizationandlocalization", "a" * 5000]
    texts += [f"see {t} here" for t in tokens + plain]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.id: [(s["start"], s["kind"], s["end"]) for s in r.spans] for r in find_secrets(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [s for s in found[i] if s[1] != "random"] == brute_force(text), text
    base = len(texts) - len(tokens + plain)
    caught = [any(s[1] == "random" for s in found[base + i]) for i in range(len(tokens + plain))]
    assert sum(caught[: len(tokens)]) > 0.6 * len(tokens)
    assert sum(caught[len(tokens) :]) < 0.1 * len(tokens)


def test_tokens_in_paths(spark):
    # All tokens here are made up for the test.
    rng = random.Random(2)
    tokens = [random_token(rng, string.ascii_letters + string.digits, 40) for _ in range(200)]
    texts = [f"é https://example.com/{'reset-link' if i % 2 else 'user_hooks'}/{t}/now" for i, t in enumerate(tokens)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.id: [texts[r.id][s["start"] : s["end"]] for s in r.spans if s["kind"] == "random"] for r in find_secrets(docs).collect()}
    assert sum(found[i] == [t] for i, t in enumerate(tokens)) > 0.6 * len(tokens)


def test_empty_table(no_documents):
    assert find_secrets(no_documents).count() == 0
