import re

from tests.llm.conftest import WORDS
from timeslice.llm.contamination import find_passages, remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        parts = split(item_text)
        size = min(10, len(parts))
        windows = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), hit, sorted(found)


def check(spark, texts, items, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    known = spark.createDataFrame(items, "item_id bigint, text string")
    found = find_passages(docs, known, ["doc_id"], **options).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id]
        n, hit, names = brute_force(text, items)
        words = {i for s in row.spans for i in range(s["first"], s["last"] + 1)}
        assert (row.n_words, words, row["items"]) == (n, hit, names), text
        for s in row.spans:
            assert split(text[s["start"] : s["end"]]) == split(text)[s["first"] : s["last"] + 1]


def test_passages_match_brute_force(spark):
    import random

    rng = random.Random(3)
    few = WORDS[:3]  # so that runs repeat in items and documents
    items = [(i, " ".join(rng.choices(few, k=rng.choice([1, 3, 6, 9, 10, 11, 14, 30])))) for i in range(12, 40)]
    items += [(50, items[0][1]), (51, ""), (52, None), (53, "Ünder. The — BRIDGE,42"), (54, "-- !!")]
    texts = [" ".join(rng.choices(few + ["zzz"] * (i % 2), k=rng.randint(0, 80))) for i in range(60)]
    texts += [None, "", "x Ünder the bridge 42 y", f"He said: {items[-6][1].upper()}!", "no match " * 2000]
    check(spark, texts, [i for i in items if len(split(i[1])) > 5 or i[0] > 49])
    check(spark, texts, items, block_words=40)


def test_empty_tables(spark, no_documents):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert find_passages(no_documents, none, ["doc_id"]).count() == 0
    check(spark, ["a b c", None], [(None, "a b c")][:0] or [(1, "q")])


def test_passages_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    texts = ["é " + "clean " * 30 + f"before. {item.title()}! After " + "clean " * 5, item, "nothing here", None, ""]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, items int")
    found = find_passages(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string"), ["doc_id", "text"])
    left = {r.doc_id: r.text for r in remove_passages(found).collect()}
    assert left == {0: texts[0].replace(item.title(), "\n"), 2: texts[2], 3: None, 4: ""}


def test_short_items_are_cut_out(spark):
    text = "Before it there are words. What is the capital of Peru? After it there are words too."
    docs = spark.createDataFrame([(1, text), (2, "What is the capital of Chile?")], "doc_id bigint, text string")
    found = find_passages(docs, spark.createDataFrame([(1, "what is the capital of peru")], "item_id bigint, text string"), ["doc_id", "text"])
    left = {r.doc_id: r.text for r in remove_passages(found).collect()}
    assert left == {1: text.replace("What is the capital of Peru", "\n"), 2: "What is the capital of Chile?"}
