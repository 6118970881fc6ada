import hashlib
from collections import defaultdict

import pytest

from timeslice.llm.exact_duplicates import exact_duplicates
from timeslice.llm.groups import components
from timeslice.llm.near_duplicates import near_duplicates


def lower(text):
    return (text or "").encode().lower()


def brute_force_classes(rows):
    """Shingle counts and smallest reachable ids over all pairs."""
    sets = {}
    for doc, text in rows:
        words = lower(text).split()
        sets[doc] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    parent = {doc: doc for doc in sets}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {doc: (len(sets[doc]), top(doc), top(doc) == doc) for doc in docs}


def found_classes(frame):
    rows = frame.collect()
    out = {r.id: (r.n_shingles, r.component_id, r.kept) for r in rows}
    assert len(out) == len(rows)
    return out


def test_near_duplicates_match_all_pairs(documents, rows):
    assert found_classes(near_duplicates(documents)) == brute_force_classes([r[:2] for r in rows])


def test_near_duplicates_of_odd_tables(spark, no_documents):
    assert near_duplicates(no_documents).count() == 0
    text = "a b c d e f g h i j"
    odd = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (3, None)], "doc_id bigint, text string")
    assert found_classes(near_duplicates(odd)) == {1: (6, 1, True), 2: (6, 1, False), 3: (0, 3, True)}


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 50)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain + star + chain[:3] + [(7, 7)], "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(50)}


@pytest.mark.parametrize("keep, stays", [("largest", max), ("smallest", min)])
def test_exact_duplicates_match_grouping(documents, rows, keep, stays):
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[lower(text)].append(doc)
    expected = {(d, stays(g), len(g), d == stays(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for d in g}
    found = exact_duplicates(documents, keep=keep).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected


def test_exact_duplicates_of_an_empty_table(no_documents):
    assert exact_duplicates(no_documents).count() == 0
