"""Licence scans of pages: licence texts and notices matched to templates, then inherited along paths.

Licence files (named LICENSE, COPYING and the like) are compared as a whole with the
texts in ``licence_texts``.  In all other pages, and in licence files that hold no such
text, each line and each block between blank lines that speaks of a licence is compared
with customary notices.  Both compare by the cosine of sparse TF-IDF vectors, where a
word's weight falls with the number of templates that hold it and words of no template
weigh most.  A notice gives the family; the statement must name that family, and its own
words give the variant and version, so a notice without a version gives a name without one.

A page's own licence is its best match.  A directory takes the licence of its licence
files, or else the one that most of its pages declare; other pages take the licence of
the nearest directory above them that has one.

Null pages and addresses have no statement and no directory.  Repeated rows are judged
each for itself.  Everything runs as Spark expressions.
"""

from __future__ import annotations

import math
import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelaudit.sources.storage import written

MIN_SIMILARITY = 0.5  # of notices
MIN_TEXT_SIMILARITY = 0.85  # of whole licence texts
#: Customary notices and file headers, by family.
NOTICES = [
    ("Apache", "Licensed under the Apache License, Version 2.0"),
    ("Apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
               "software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
               "See the License for the specific language governing permissions and limitations under the License."),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("BSD", "Released under the BSD 3-Clause License"),
    ("CC", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC", "Licensed under CC BY 4.0"),
    ("CC", "Licensed under CC BY-NC-SA 4.0"),
    ("CC0", "To the extent possible under law the author has waived all copyright. Released under CC0 1.0, public domain"),
    ("GNU", "This work is licensed under the GNU General Public License, version 3"),
    ("GNU", "Released under the GPL version 3"),
    ("GNU", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
            "the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is distributed in the hope "
            "that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
            "See the GNU General Public License for more details."),
    ("ISC", "Released under the ISC License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), "
            "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
SPEAKS_OF_LICENCE = r"(?i)licen[sc]|copying|public domain|creative commons|free software|\b[al]?gpl"
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense|notice)s?([.-].*)?$"
_INLINE_TAG = r"(?i)</?(?:a|abbr|b|code|em|i|span|strong|u)(?:\s[^>]*)?>"
_VERSION = r"(?:\bv|version|licen[sc]e|gpl|gfdl|mpl|apache|attribution|commercial|alike|deriv\w*|\bby|\bnc|\bsa|\bnd)[\s,.:-]*v?([1-4](?:\.[0-9])?)\b"


def _words(text: str) -> list[str]:
    return [w for w in re.split(r"[^a-z0-9.]+", text.lower()) if w.strip(".")]


def _weights() -> tuple[dict[str, float], float]:
    """The weight of each notice word, and that of all other words."""
    sets = [{w.strip(".") for w in _words(t)} for _, t in NOTICES]
    return {w: math.log(1 + len(sets) / sum(w in s for s in sets)) for w in sorted(set().union(*sets))}, math.log(1 + len(sets))


def _map(values: dict[str, float]) -> Column:
    return F.expr("map(" + ", ".join(f"'{w}', {x!r}D" for w, x in values.items()) + ")")


def _names(statement: Column) -> dict[str, Column]:
    """By family, the licence that a statement names, or null if it doesn't name the family."""
    text = F.lower(statement)
    number = F.regexp_extract(text, _VERSION, 1)
    version = F.when(number.contains("."), number).when(number != "", F.concat(number, F.lit(".0")))
    part = lambda pattern, name: F.when(text.rlike(pattern), name)
    gnu = part(r"affero|\bagpl", "AGPL").when(text.rlike(r"free documentation|gfdl"), "GFDL").when(text.rlike(r"lesser|library general|\blgpl"), "LGPL").otherwise("GPL")
    clauses = part(r"(2|two)[- ]clause|simplified bsd", "BSD-2-Clause").when(text.rlike(r"(4|four)[- ]clause|original bsd"), "BSD-4-Clause").otherwise("BSD-3-Clause")
    creative = F.concat_ws("-", F.lit("CC-BY"), part(r"non-?\s?commercial|\bnc\b", "NC"), part(r"no-?\s?deriv|\bnd\b", "ND"), part(r"share-?\s?alike|\bsa\b", "SA"), version)
    return {"Apache": F.when(text.contains("apache"), F.concat_ws("-", F.lit("Apache"), version)), "BSD": F.when(text.rlike(r"\bbsd"), clauses),
            "CC": F.when(text.rlike(r"creative commons.*attribution|\bcc[- ]by\b"), creative), "CC0": part(r"\bcc0|creative commons zero|waived all copyright", "CC0-1.0"),
            "GNU": F.when(text.rlike(r"\bgnu\b|\b[al]?gpl|\bgfdl"), F.concat_ws("-", gnu, version)), "ISC": part(r"\bisc\b", "ISC"),
            "MIT": part(r"\bmit\b|permission is hereby granted, free of charge", "MIT"), "MPL": F.when(text.rlike(r"mozilla public|\bmpl"), F.concat_ws("-", F.lit("MPL"), version))}


def best_notice(statement: Column) -> Column:
    """Struct of ``similarity`` and ``licence`` of the notice nearest to a statement, among the families it names."""
    weights, other = _weights()
    table = _map(weights)
    tokens = F.filter(F.transform(F.split(F.lower(statement), r"[^a-z0-9.]+"), lambda w: F.trim(w, F.lit("."))), lambda w: w != "")

    def squares(state: Column, word: Column) -> Column:
        """In sorted words, the n-th one of a kind adds n * n - (n - 1) * (n - 1) times its squared weight."""
        n = F.when(word == state["word"], state["n"] + 1).otherwise(1)
        weight = F.coalesce(table[word], F.lit(other))
        return F.struct(word.alias("word"), n.alias("n"), (state["sum"] + weight * weight * (2 * n - 1)).alias("sum"))

    start = F.struct(F.lit("").alias("word"), F.lit(0).alias("n"), F.lit(0.0).alias("sum"))
    norm = F.aggregate(F.array_sort(tokens), start, squares, lambda state: F.sqrt(state["sum"]))

    def product(values: Column) -> Column:
        return F.aggregate(tokens, F.lit(0.0), lambda s, w: s + F.coalesce(values[w], F.lit(0.0)))

    scores, names = [], _names(statement)
    for family, text in NOTICES:
        own = [w.strip(".") for w in _words(text)]
        template = {w: own.count(w) * weights[w] for w in dict.fromkeys(own)}
        length = math.sqrt(sum(x * x for x in template.values()))
        values = _map({w: v / length * weights[w] for w, v in template.items()})
        scores.append(F.when(names[family].isNotNull(), F.struct((product(values) / norm).alias("similarity"), names[family].alias("licence"))))
    return F.array_max(F.array(*scores))


def licence_texts(spark: SparkSession) -> DataFrame:
    """``licence`` and ``text`` of the known licence texts."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (resources.files("panelaudit.llm") / "licence_texts").iterdir() if f.name.endswith(".txt")}
    # version 3 of the Affero licence is that of the general one under another name, but for one section
    texts["AGPL-3.0"] = re.sub("(?i)GNU General Public", "GNU Affero General Public", texts["GPL-3.0"])
    return spark.createDataFrame(sorted(texts.items()), "licence string, text string")


def _counts(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``word`` and its count ``n``, without the lines that name copyright holders."""
    plain = F.regexp_replace(F.lower("text"), r"(?m)^.*copyright (?:\(c\)|©|[0-9]{4}).*$", " ")
    words = F.filter(F.split(plain, r"[^a-z0-9]+"), lambda w: w != "")
    return texts.select(key, F.explode(words).alias("word")).groupBy(key, "word").agg(F.count("*").alias("n"))


def match_texts(texts: DataFrame) -> DataFrame:
    """``text_id`` and ``whole`` (``similarity`` and ``licence``) of the texts that are a known licence text."""
    known = _counts(licence_texts(texts.sparkSession), "licence")
    total = known.select("licence").distinct().count()
    weights = known.groupBy("word").agg(F.log(1 + F.lit(total) / F.count("*")).alias("weight"))
    known = known.join(weights, "word").select("licence", "word", (F.col("n") * F.col("weight")).alias("y"))
    lengths = known.groupBy("licence").agg(F.sqrt(F.sum(F.col("y") * F.col("y"))).alias("length"))
    given = _counts(texts, "text_id").join(F.broadcast(weights), "word", "left")
    given = given.select("text_id", "word", (F.col("n") * F.coalesce("weight", F.lit(math.log(1 + total)))).alias("x"))
    norms = given.groupBy("text_id").agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("norm"))
    products = given.join(F.broadcast(known), "word").groupBy("text_id", "licence").agg(F.sum(F.col("x") * F.col("y")).alias("product"))
    scores = products.join(F.broadcast(lengths), "licence").join(norms, "text_id").withColumn("similarity", F.col("product") / F.col("length") / F.col("norm"))
    return scores.filter(F.col("similarity") >= MIN_TEXT_SIMILARITY).groupBy("text_id").agg(F.max(F.struct("similarity", "licence")).alias("whole"))


def scan(pages: DataFrame, key: str = "page_id", address: str = "url", body: str = "html") -> DataFrame:
    """``key``, ``directory``, ``licence``, ``similarity`` and ``licence_from`` (``own``, the directory it comes from, or null)."""
    plain = F.regexp_replace(F.regexp_replace(address, r"[?#].*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    parts = F.split(plain, "/")
    lines = F.split(body, r"<[^>]*>|[\r\n]+")
    blocks = F.split(F.regexp_replace(body, _INLINE_TAG, " "), r"<[^>]*>|\n[ \t\r*#/;%-]*\n[\s*#/;%-]*")
    statements = F.when(F.col(body).rlike(SPEAKS_OF_LICENCE), F.filter(F.array_union(lines, blocks), lambda s: s.rlike(SPEAKS_OF_LICENCE)))
    file = F.when(F.size(parts) > 1, F.element_at(parts, -1))
    is_file = F.coalesce(file.rlike(LICENCE_FILE), F.lit(False))
    text = F.when(is_file, F.regexp_replace(body, r"<[^>]*>", " "))
    read = written(pages.select(
        F.col(key), F.when(F.size(parts) > 1, F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")).otherwise(plain).alias("directory"),
        is_file.alias("is_licence_file"), F.array_max(F.transform(statements, best_notice)).alias("notice"), text.alias("text"),
        F.coalesce(F.sha2(text, 256), F.xxhash64(address, body).cast("string")).alias("text_id")), "licence-notices")
    whole = written(match_texts(read.filter("text is not null").select("text_id", "text").dropDuplicates(["text_id"])), "licence-texts")
    notice = F.when(F.col("notice.similarity") >= MIN_SIMILARITY, F.col("notice"))
    own = written(read.join(whole, "text_id", "left").select(key, "directory", "is_licence_file", F.coalesce("whole", notice).alias("best")), "licences")

    declared = (own.filter("best is not null and directory is not null").groupBy("directory", F.col("best.licence").alias("licence"))
                .agg(F.max("is_licence_file").alias("is_file"), F.count("*").alias("n"))
                .groupBy("directory").agg(F.max_by("licence", F.struct("is_file", "n", "licence")).alias("licence")))
    above = F.split("directory", "/")
    paths = F.transform(F.sequence(F.lit(1), F.size(above)), lambda n: F.array_join(F.slice(above, F.lit(1), n), "/"))
    directories = own.filter("directory is not null").select("directory").distinct()
    nearest = (directories.select("directory", F.explode(paths).alias("up"))
               .join(declared.withColumnRenamed("directory", "up"), "up")
               .groupBy("directory").agg(F.max_by(F.struct("up", "licence"), F.length("up")).alias("inherited")))
    joined = own.join(written(nearest, "licence-directories"), "directory", "left")
    has_own = F.col("best").isNotNull()
    return joined.select(key, "directory", F.coalesce("best.licence", "inherited.licence").alias("licence"), F.col("best.similarity").alias("similarity"),
                         F.when(has_own, "own").otherwise(F.col("inherited.up")).alias("licence_from"))
