"""Licences of pages, from their own statements or from the folders they lie in."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import read, text_batches
from tablewright.operators.relational import bounded_broadcast

_CREATIVE = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU = [
    ("GPL", "General", "2", "June 1991"), ("GPL", "General", "3", "29 June 2007"), ("LGPL", "Lesser General", "2.1", "February 1999"),
    ("LGPL", "Lesser General", "3", "29 June 2007"), ("AGPL", "Affero General", "3", "19 November 2007"),
]
#: Usual statements of each licence.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "BSD-3-Clause": [
        "Released under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "CC0-1.0": ["Licensed under CC0 1.0", "Licensed under the Creative Commons CC0 1.0 Universal Public Domain Dedication"],
    "EPL-2.0": ["Licensed under the Eclipse Public License, version 2.0", "Eclipse Public License v 2.0"],
    "ISC": ["Released under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0", "Mozilla Public License Version 2.0"],
    **{f"CC-{short}-4.0": [f"Licensed under CC {short} 4.0", f"Licensed under a Creative Commons {name} 4.0 International License"]
       for short, name in _CREATIVE.items()},
    **{f"{short}-{version if '.' in version else version + '.0'}": [
        f"This work is licensed under the GNU {name} Public License, version {version}",
        f"GNU {name} Public License Version {version}, {date}", f"Licensed under {short} v{version}",
    ] for short, name, version, date in _GNU},
}
_STATEMENT = re.compile(r"(?i)licen[cs]ed?\b|\bpermission (?:is hereby granted|to use)|\bredistribution and use")
#: Tags that end a sentence, and all others.
_BLOCK = re.compile(r"(?i)</?(?:article|body|br|dd|div|dt|footer|h[1-6]|head|header|html|li|main|nav|ol|p|pre|script|section|style|table|t[dhr]|title|ul)\b[^<>]*>")
_TAG = re.compile(r"</?[A-Za-z][^<>]*>")
#: Sentences may go on over lines, with or without comment marks, but not over an empty one.
_END = re.compile(r"\n[^\w\n]*\n|[.!?](?=\s)")
_TERM = re.compile(r"[^\W\d_]+|[0-9]+")
#: Words from the key word on that are compared if the sentence as a whole is like no template.
PHRASES = (12, 9, 7, 5)


class Templates:
    """TF-IDF vectors of licence templates."""

    def __init__(self, templates: Mapping[str, Sequence[str]]) -> None:
        terms = [(name, Counter(_TERM.findall(text.lower()))) for name, texts in templates.items() for text in texts]
        held = Counter(t for _, found in terms for t in found)
        self.idf = {t: math.log(1 + len(terms) / n) for t, n in held.items()}
        #: Words that no template holds weigh as much as those of a single one.
        self.rare = math.log(1 + len(terms))
        self.vectors = [(name, self.vector(found)) for name, found in terms]

    def vector(self, terms: Counter) -> dict[str, float]:
        weights = {t: n * self.idf.get(t, self.rare) for t, n in terms.items()}
        norm = math.sqrt(sum(x * x for x in weights.values()))
        return {t: x / norm for t, x in weights.items()} if norm else {}

    def nearest(self, statement: str) -> tuple[float, str | None]:
        """Cosine and name of the template nearest to a statement."""
        own = self.vector(Counter(_TERM.findall(statement.lower())))
        scores = ((sum(w * vector.get(t, 0.0) for t, w in own.items()), name) for name, vector in self.vectors)
        return max(scores, default=(0.0, None), key=lambda x: (x[0], x[1]))


def statements(text: str) -> list[list[str]]:
    """The sentences in which a text speaks of a licence, without tags, each followed by ever shorter parts of it."""
    found: dict[str, list[str]] = {}
    if _STATEMENT.search(text):
        for sentence in _END.split(html.unescape(_TAG.sub(" ", _BLOCK.sub("\n\n", text)))):
            keys = [m.start() for m in _STATEMENT.finditer(sentence)]
            if keys and sentence not in found:
                lines = [x for x in sentence.split("\n") if _STATEMENT.search(x)]
                after = [sentence[k : k + 20 * PHRASES[0]].split() for k in keys]
                found[sentence] = [sentence, *lines, *(" ".join(x[:n]) for n in PHRASES for x in after)]
    return list(found.values())


def stated_license(text: str, known: Templates, least: float) -> tuple[float, str | None]:
    """Cosine and name of the licence that a text states most clearly; of each sentence the longest part that is like a template counts."""
    likely = (next((x for x in map(known.nearest, parts) if x[0] >= least), (0.0, None)) for parts in statements(text))
    return max(likely, default=(0.0, None), key=lambda x: (x[0], x[1] or ""))


def scan_licenses(files: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, least: float = 0.5) -> DataFrame:
    """Find the licence of every file.

    ``files`` needs ``path``, with folders separated by ``/``, and ``text``.  A
    file's own licence is the template nearest by TF-IDF cosine to any sentence
    of it that speaks of a licence, if that cosine is ``least`` or more; equal
    ones go to the last name.  Other files take that of the licence file
    (``LICENSE``, ``LICENCE`` or ``COPYING`` with any ending) in the nearest
    folder above them.

    Adds ``license``, ``score`` and ``origin`` (``own``, ``folder`` or null if
    none is found); columns of those names are replaced.  Null paths and texts
    are allowed.  If a folder has several licence files, the best match counts.
    """

    @F.pandas_udf("license string, score double")
    def own(texts: pd.Series) -> pd.DataFrame:
        known, out = Templates(templates), []
        for text in texts:
            score, name = stated_license(text or "", known, least)
            out.append((name, score) if name else (None, None))
        return pd.DataFrame(out, columns=["license", "score"])

    files = text_batches(files).drop("license", "score", "origin")
    rows = files.select(F.struct(*files.columns).alias("file"), F.col("path").alias("path"), own("text").alias("own"))
    folder = F.regexp_replace("path", "/[^/]*$", "")
    is_license = F.col("path").rlike(r"(?i)/(licen[cs]e|copying)(\.[^/]*)?$")
    best = F.max(F.struct("own.score", "own.license")).alias("given")
    givers = rows.where(is_license & F.col("own.license").isNotNull()).groupBy(folder.alias("folder")).agg(best)
    givers = givers.select("folder", F.col("given.license").alias("l"), F.col("given.score").alias("s"))
    (givers,) = bounded_broadcast([givers])
    # One short row per folder and ancestor, not per file.
    parts = F.split("folder", "/")
    folders = rows.where("own.license is null").select(folder.alias("folder")).distinct().where("folder is not null")
    above = folders.select(F.col("folder").alias("of"), F.explode(
        F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("folder"))
    nearest = above.join(givers, "folder").groupBy("of").agg(F.max(F.struct(F.length("folder").alias("depth"), "l", "s")).alias("up"))
    rows = rows.withColumn("of", folder).join(nearest, "of", "left")
    found = F.col("own.license").isNotNull()
    return rows.select(
        "file.*", F.coalesce("own.license", "up.l").alias("license"), F.coalesce("own.score", "up.s").alias("score"),
        F.when(found, "own").when(F.col("up.l").isNotNull(), "folder").alias("origin"))


def page_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence of every row of ``pages``; the address without scheme, query and anchor is the path."""
    path = F.regexp_replace(F.regexp_replace("url", "^[a-z]+://", ""), "[?#].*$", "")
    pages = read(spark, root, "pages").select("page_id", "url", path.alias("path"), F.col("html").alias("text"))
    return scan_licenses(pages).drop("text", "path")
