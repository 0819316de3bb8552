"""License scans: which license notices and texts a document contains.

Documents are cut into overlapping windows of four words, two words apart,
and templates into windows at every word.  The smallest shingle hash of a
window under each of four orders is a band.  The windows are so short that a
document with five words of a template in a row has a window whose shingles
equal those of a template's window, and equal windows agree in every band: a
notice that is quoted in full is retrieved with certainty, and one with
changed words by any five words between two changes.
Templates retrieved in this way are confirmed by the exact share of their
shingles that the document contains.  Some notices differ in a word or two, as
those of the GNU licenses do, and one then contains most of the other.  So a
template gives way where another one matches the same passage more fully.

Shingles have three words, not five, because common notices are five words
long.  Everything happens within a row: a scan needs no shuffle.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import positional, restored
from marketlens.sources.tables import scan_table

SHINGLE_WORDS = 3
#: Shingles in a window, and from one window of a document to the next.
WINDOW_SHINGLES = 2
WINDOW_STEP = 2
#: One order of hashes per band: exclusive-or with these seeded constants.
BANDS = [random.Random(i).getrandbits(63) for i in range(4)]
#: Share of a template's shingles that a document must contain.
MIN_CONTAINED = 0.8
#: Characters of templates accepted in one call; all of them are sent to every executor.
MAX_TEMPLATE_CHARS = 8_000_000

#: Notices and central passages of widespread licenses, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-2.0", "This work is licensed under the GNU Library General Public License, version 2."),
    ("LGPL-2.0", "it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-1.0", "This work is licensed under the GNU General Public License, version 1."),
    ("GPL-1.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 1"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
]


def _shingles(text: Column) -> tuple[Column, Column]:
    """Hashes of the lower-case words of a text, and how to make shingle hashes of them."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    hashes = F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))
    ready = F.col("hashes")
    count = F.size(ready) - SHINGLE_WORDS + 1
    return hashes, F.when(count < 1, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda i: F.xxhash64(F.slice(ready, i, SHINGLE_WORDS))))


def _band_keys(shingles: Column, step: int) -> Column:
    """The smallest shingle hash of every window under every order."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(shingles), F.lit(1)), F.lit(step))

    def smallest(order: int) -> Column:
        """Under one order; transform over a one-element array binds the reordered hashes to a name."""
        hashes = F.array(F.transform(shingles, lambda x: x.bitwiseXOR(F.lit(order))))
        return F.get(F.transform(hashes, lambda h: F.transform(starts, lambda i: F.array_min(F.slice(h, i, WINDOW_SHINGLES)))), F.lit(0))

    keys = F.concat(*map(smallest, BANDS))
    return F.when(F.size(shingles) > 0, keys).otherwise(F.array().cast("array<bigint>"))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once: transform over a one-element array binds it to a name."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _has_own_passage(m: Column, found: Column, text: Column) -> Column:
    """Whether template ``m`` has a passage in the text that no other license's template in ``found`` matches more fully.

    Passages are a fifth longer than the template, for added words.  One with the least share of it can start a fifth
    of its length late, so other templates are looked for from that much before.  A
    template that is only found in scattered pieces has no passage to lose.
    """
    length = F.size(m["shingles"])
    late = F.ceil(length * (1 - MIN_CONTAINED)).cast("int")
    starts = F.filter(F.sequence(F.lit(1), F.size(text)), lambda p: F.array_contains(m["shingles"], F.get(text, p - 1)))
    passages = F.filter(
        F.transform(starts, lambda p: F.struct(p.alias("start"), F.array_intersect(m["shingles"], F.slice(text, p, length + late)).alias("common"))),
        lambda x: F.size(x["common"]) >= MIN_CONTAINED * length)

    def fuller(o: Column, x: Column) -> Column:
        near = F.slice(text, F.greatest(x["start"] - late, F.lit(1)), F.size(o["shingles"]) + 2 * late)
        return ((o["license"] != m["license"]) & (F.size(F.array_except(x["common"], o["shingles"])) == 0)
                & (F.size(F.array_intersect(o["shingles"], near)) / F.size(o["shingles"]) > F.size(x["common"]) / length))

    return _bound(passages, lambda ps: (F.size(ps) == 0) | F.exists(ps, lambda x: ~F.exists(found, lambda o: fuller(o, x))))


def find_licenses(docs: DataFrame, templates: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``licenses``, the templates that each text contains.

    ``templates`` has ``license`` and ``text``; a license may have several
    texts.  ``licenses`` is an array of ``license`` and ``contained``, the
    share of the template's shingles found (at least 0.8, the best of a
    license's texts), by name.  A template is left out if
    another license's template matches each of its passages more fully.
    ``licenses`` replaces a column of that name.

    A NULL or empty text contains none.  Templates without a name or of fewer
    than three words are left out.  Rows are scanned one by one, so repeated
    rows and empty tables need no rule.
    """
    chars = templates.agg(F.sum(F.length("text"))).first()[0] or 0
    if chars > MAX_TEMPLATE_CHARS:
        raise ValueError(f"the templates have {chars} characters; pass them in parts of at most {MAX_TEMPLATE_CHARS}")
    hashes, shingles = _shingles(F.col("text"))
    known = (
        templates.where("license IS NOT NULL").select("license", hashes.alias("hashes")).select("license", shingles.alias("shingles"))
        .where("size(shingles) > 0")
        .select("license", F.array_distinct("shingles").alias("shingles"), _band_keys(F.col("shingles"), 1).alias("keys"))
        .agg(F.collect_list(F.struct("license", "shingles", "keys")).alias("templates"))
    )
    # Scalar subqueries: computed once, and not copied into every row as a joined value would be.
    known_templates = known.select("templates").scalar()
    known_keys = known.select(F.array_distinct(F.flatten(F.transform("templates", lambda t: t["keys"])))).scalar()

    rows, names = positional(docs)
    own = list(names.values())
    hashes, shingles = _shingles(F.col(names[text_col]))
    scanned = (
        rows.select(*own, hashes.alias("hashes")).select(*own, shingles.alias("shingles"))
        .select("*", _band_keys(F.col("shingles"), WINDOW_STEP).alias("keys"))
        .select(*own, "shingles", F.array_intersect("keys", known_keys).alias("hits"))
    )
    scanned = scanned.select("*", F.when(F.size("hits") > 0, known_templates).alias("templates"))
    retrieved = F.filter("templates", lambda t: F.arrays_overlap(t["keys"], F.col("hits")))
    share = lambda t: F.size(F.array_intersect(t["shingles"], F.col("shingles"))) / F.size(t["shingles"])
    measured = F.transform(retrieved, lambda t: F.struct(t["license"].alias("license"), share(t).alias("contained"), t["shingles"].alias("shingles")))
    found = F.filter(measured, lambda m: m["contained"] >= MIN_CONTAINED)
    fullest = lambda f: F.filter(f, lambda m: _has_own_passage(m, f, F.col("shingles")))
    best = lambda f: F.array_sort(F.array_distinct(F.transform(
        F.filter(f, lambda m: ~F.exists(f, lambda o: (o["license"] == m["license"]) & (o["contained"] > m["contained"]))),
        lambda m: F.struct(m["license"].alias("license"), m["contained"].alias("contained")))))
    best = _bound(_bound(found, lambda f: F.when(F.size(f) > 1, fullest(f)).otherwise(f)), best)
    nothing = F.array().cast("array<struct<license: string, contained: double>>")
    return scanned.withColumn("found", F.when(F.size("hits") > 0, best).otherwise(nothing)).select(
        *restored(names, ("licenses",)), F.col("found").alias("licenses"))


def license_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TEMPLATES, "license string, text string")


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: the licenses that it names or contains."""
    return find_licenses(scan_table(spark, root, "documents").select("doc_id", "text"), license_templates(spark)).select("doc_id", "licenses")
