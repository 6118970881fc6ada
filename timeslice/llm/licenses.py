"""Licence texts and notices in documents, found by the digest of their canonical text.

A text is brought to a canonical form: lower case, without copyright statements and
punctuation, with one spelling for equivalent words and one blank between words.  Digests of
whole texts and of runs of whole lines are joined to the digests of known texts, made the
same way, however their lines are broken and whatever comment signs stand before them.  Only
whole lines count, so a mention of a licence in passing is not a notice.

A run is only looked at where its first words begin a known text, and only as far as that
text is long.  The known texts are the short notices below and the files in
``license_texts``, named by SPDX identifier and, after an underscore, their wording.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Notices by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License").'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

# Spellings that licence texts use for the same words.  Each key is one word, which no line break can part.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense", "organisation": "organization", "authorised": "authorized", "noncommercial": "non commercial", "v": "version", "https": "http"}

# A copyright statement at the start of a line, up to the words that begin a notice on the same line.
STATEMENT = (
    r"(?m)^[^\p{L}\p{N}\n©(]*+(?:(?i:copyright\W{0,3}(?:\(c\)|©|[12]\d{3}|[\[<{]|by\b)|\(c\)\W{0,3}(?:copyright|[12]\d{3}))|©|Copyright (?!Licen|Holder|Owner|Notice)\p{Lu})"
    r".*?(?=\b(?i:(?:released|licensed|distributed) under|permission (?:is|to)|redistribution and|this (?:\w+ ){1,3}is)\b|$)"
)
TERMS_END = "END OF TERMS AND CONDITIONS"
# Words by which the beginning of a known text is recognised.
OPENING = 3


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line of a text, empty where nothing is left.  NULL stays NULL."""
    out = F.lower(F.regexp_replace(text, STATEMENT, " "))
    out = F.regexp_replace(F.concat(F.lit(" "), F.replace(out, F.lit("\n"), F.lit(" \n ")), F.lit(" ")), r"[^\p{L}\p{N}\n]+", " ")
    for other, one in SPELLINGS.items():
        out = F.replace(out, F.lit(f" {other} "), F.lit(f" {one} "))
    return F.transform(F.split(out, "\n"), lambda line: F.trim(line))


def known_texts() -> list[tuple[str, str, bool]]:
    """Identifier and text of every known notice and licence, and whether it also counts within a longer text.

    Licences that end with advice on their use count up to the end of their terms there.
    """
    out = [(name, text, True) for name, text in NOTICES]
    for file in sorted(files("timeslice.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt").split("_")[0], file.read_text("utf-8")
        terms, end, _ = text.partition(TERMS_END)
        out += [(name, terms + end, True), (name, text, False)] if end else [(name, text, True)]
    return out


def known_notices(spark: SparkSession, texts: list[tuple[str, str, bool]] | None = None) -> DataFrame:
    """``license``, ``digest``, ``opening`` and ``words``: one row for each distinct canonical text.

    The last two, its first words and their number, are NULL for texts that only count as a whole.
    """
    rows = spark.createDataFrame(texts or known_texts(), "license string, text string, within boolean")
    words = F.split(F.array_join(F.filter(canonical_lines(F.col("text")), lambda line: line != ""), " "), " ")
    rows = rows.select("license", "within", words.alias("all")).dropDuplicates(["all"])
    opening = F.when(F.col("within"), F.array_join(F.slice("all", 1, OPENING), " "))
    return rows.select("license", F.sha2(F.array_join("all", " "), 256).alias("digest"), opening.alias("opening"), F.when(F.col("within"), F.size("all")).alias("words"))


def find_licenses(docs: DataFrame, notices: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each text or run of lines that is a known notice: ``id``, ``line`` and ``license``.

    ``line`` is the first line, counted from 1, and 0 where the whole text is the notice.
    Texts without a notice, NULL and empty ones have no row.  A notice that stands several
    times in a text has a row for each, as has one that a longer licence text quotes.  ``notices`` is as from ``known_notices``; it is joined
    without a shuffle of the digests as long as Spark finds it small enough to send to every
    task.  The driver holds the openings and lengths of the known texts.
    """
    lengths = {r.opening: sorted(r.words) for r in notices.where("opening is not null").groupBy("opening").agg(F.collect_set("words").alias("words")).collect()}
    first_words = sorted({opening.split(" ")[0] for opening in lengths})
    lengths_of = F.create_map(*[x for opening, words in sorted(lengths.items()) for x in (F.lit(opening), F.array(*map(F.lit, words)))]) if lengths else F.lit(None).cast("map<string,array<int>>")

    numbered = F.filter(F.transform(canonical_lines(F.col(text_column)), lambda line, i: F.struct((i + 1).alias("line"), line.alias("words"))), lambda x: x["words"] != "")
    lines = docs.select(F.col(id_column).alias("id"), numbered.alias("lines")).select("id", F.col("lines.line").alias("line"), F.col("lines.words").alias("words"))

    def lengths_at(words: Column, i: Column) -> Column:
        ahead = F.concat_ws(" ", words, *[F.get("words", i + k) for k in range(1, OPENING)])
        return F.when(F.substring_index(words, " ", 1).isin(first_words), F.element_at(lengths_of, F.substring_index(ahead, " ", OPENING)))

    def digest(i: Column, n: Column) -> Column:
        """Of the ``n`` words from line ``i`` on, or of all that are left; NULL if they end within a line."""
        ahead = F.array_join(F.transform(F.slice("words", i + 1, n), lambda line: F.concat(line, F.lit("\n"))), " ")
        run = F.call_function("substring_index", ahead, F.lit(" "), n)
        return F.when(F.endswith(run, F.lit("\n")), F.sha2(F.translate(run, "\n", ""), 256))

    starts = F.filter(F.transform("words", lambda words, i: F.struct(i.alias("i"), lengths_at(words, i).alias("lengths"))), lambda s: s["lengths"].isNotNull())
    runs = F.flatten(F.transform("starts", lambda s: F.transform(s["lengths"], lambda n: F.struct(F.get("line", s["i"]).alias("line"), digest(s["i"], n).alias("digest")))))
    whole = F.array(F.struct(F.lit(0).alias("line"), F.sha2(F.array_join("words", " "), 256).alias("digest")))
    digests = lines.withColumn("starts", starts).select("id", F.inline(F.concat(whole, F.array_distinct(runs))))
    return digests.where("digest is not null").join(notices.select("license", "digest"), "digest").select("id", "line", "license")
