import textwrap
from collections import Counter

import pytest

from timeslice.llm.licenses import find_licenses, known_notices, known_texts
from timeslice.llm.sharding import assign_shards, fill_table


def test_table_is_even_and_stable():
    names = [f"s{i}" for i in range(20)]
    table = fill_table(names, 5003)
    sizes = Counter(table).values()
    assert len(sizes) == 20 and max(sizes) - min(sizes) <= 1
    fewer = fill_table(names[:-1], 5003)
    assert sum(a != b for a, b in zip(table, fewer)) < 0.12 * 5003
    with pytest.raises(ValueError):
        fill_table(names, 5000)
    with pytest.raises(ValueError):
        fill_table(["a", "a"], 5003)


def test_every_document_has_one_shard(spark, documents, no_documents):
    extra = documents.selectExpr("cast(null as bigint) as doc_id", "text", "lang", "source", "n_chars", "id", "digest", "n", "run", "component")
    placed = assign_shards(documents.union(extra).withColumn("slot", documents.n), ["a", "b", "c"])
    rows = placed.collect()
    assert len(rows) == 2 * documents.count() and {r.shard for r in rows} == {"a", "b", "c"}
    assert assign_shards(no_documents, ["a"]).count() == 0


def test_notices_in_any_spelling(spark):
    texts = [
        "Some text.\n  licensed under the APACHE LICENCE, version 2.0\nMore.",
        "Copyright (c) 2020 A. Body\nReleased under the MIT Licence.",
        "We discuss how it is released under the MIT License. And more.",
        "Released under the MIT License.\nReleased under the MIT License",
        None,
        "",
        "Copyright 2021 Someone",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = sorted(tuple(r) for r in find_licenses(docs, known_notices(spark)).collect())
    assert found == [(0, 2, "Apache-2.0"), (1, 0, "MIT"), (1, 2, "MIT"), (3, 1, "MIT"), (3, 2, "MIT")]


def test_full_texts_in_any_layout(spark):
    texts = {name: text for name, text, _ in known_texts()}
    mit, apache, gpl = texts["MIT"], texts["Apache-2.0"], texts["GPL-3.0-only"]
    one_line = " ".join(mit.split())
    commented = "\n".join(f" * {line}".rstrip() for line in textwrap.wrap(one_line, 50))
    documents = [
        f"The MIT License (MIT)\n\nCopyright (c) 2020 A. Body\n\n{mit}",
        f"int x;\n/*\n{commented}\n */\nint y;",
        f"Copyright 2020 A. {one_line}",
        gpl,
        gpl.partition("How to Apply")[0],
        "Words before.\n\nThis work is licensed under the GNU\nGeneral Public License,\nversion 2.\n\nWords after.",
        "Copyright 2020 A. Released under the MIT License.",
        mit.replace("free of charge", "for a fee"),
        "\n".join(textwrap.wrap(" ".join(texts["BSD-3-Clause"].split()), 61)),
    ]
    docs = spark.createDataFrame(list(enumerate(documents)), "doc_id bigint, text string")
    found = sorted(tuple(r) for r in find_licenses(docs, known_notices(spark)).collect())
    whole = [(2, "MIT"), (3, "GPL-3.0-only"), (4, "GPL-3.0-only"), (6, "MIT"), (8, "BSD-3-Clause")]
    assert found == sorted([(0, 5, "MIT"), (1, 3, "MIT"), (3, 637, "GPL-3.0-or-later"), (5, 3, "GPL-2.0-only")] + [(i, line, name) for i, name in whole for line in (0, 1)])
    alone = spark.createDataFrame([(1, apache)], "doc_id bigint, text string")
    assert {r.license for r in find_licenses(alone, known_notices(spark)).collect()} == {"Apache-2.0"}
