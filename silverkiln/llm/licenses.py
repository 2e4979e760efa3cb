"""Find licence texts in documents: MinHash bands retrieve templates, shingle containment verifies them.

Short notices name a licence in many wordings that differ in a word or two, as
do their versions. They are found by patterns over the words instead.

Everything runs as Spark expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverkiln.llm.stages import stored

# Notices and opening passages by which licences are recognised.
TEMPLATES = {
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "Proprietary": ["All rights reserved. No part of this publication may be reproduced, distributed, or transmitted"],
}
# What leads to the name of a licence in a notice, and the words that may stand between.
LEAD = r"(?:under|terms of|subject to|governed by|covered by|licensed as|dedicated to|license(?: identifier)?)"
_BETWEEN = r"(?: (?:the|a|an|terms|and|conditions|of|version|either|both))*"
_VERSION = r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
_GPL, _LGPL, _AGPL = (rf"(?:gnu )?(?:{kind}general public license(?: {short})?|{short})" for kind, short in (
    ("", "gpl"), ("(?:lesser |library )", "lgpl"), ("affero ", "agpl")))
_CC = r"(?:creative commons |cc )"
_BY, _NC, _SA, _ND = "(?:attribution|by)", " (?:non ?commercial|nc)", " (?:share ?alike|sa)", " (?:no ?deriv(?:ative)?s|nd)"
# The names of licences in notices: words in lower case, without punctuation, "licence" spelt "license".
# A name without a version counts where no version of the same licence is found.
NAMES = {
    "MIT": r"(?:mit|expat)(?: x11| expat| style| open source| software)? licen[sc]e",
    "Apache": r"(?:apache(?: software)? license|asl)",
    "Apache-2.0": r"(?:apache(?: software)?(?: foundation)?(?: license)?|asl) ?(?:version |v ?)?2(?: 0)?",
    "GPL": _GPL, "GPL-2.0": _GPL + _VERSION + "2", "GPL-3.0": _GPL + _VERSION + "3",
    "LGPL": _LGPL, "LGPL-2.0": _LGPL + _VERSION + "2(?! 1)", "LGPL-2.1": _LGPL + _VERSION + "2 1", "LGPL-3.0": _LGPL + _VERSION + "3",
    "AGPL": _AGPL, "AGPL-3.0": _AGPL + _VERSION + "3",
    "BSD": r"(?:(?:new|modified|simplified|revised|original|[0234] clause|two clause|three clause) )*bsd (?:(?:style|[0234] clause|new|simplified) ?)*(?:license)?",
    "ISC": r"isc license",
    "MPL": r"(?:mozilla public license|mpl)", "MPL-2.0": r"(?:mozilla public license(?: mpl)?|mpl) ?(?:version |v ?)?2(?: 0)?",
    "EPL": r"(?:eclipse public license|epl)", "EPL-1.0": r"(?:eclipse public license(?: epl)?|epl) ?(?:version |v ?)?1(?: 0)?",
    "EPL-2.0": r"(?:eclipse public license(?: epl)?|epl) ?(?:version |v ?)?2(?: 0)?",
    "Unlicense": r"unlicense",
    "CC0-1.0": r"(?:creative commons |cc )?(?:cc0|zero|public domain dedication)",
} | {
    f"CC-{kind}{number}": _CC + words + "(?! (?:non|nc|share|sa|no ?deriv|nd))" + version
    for kind, words in {"BY": _BY, "BY-SA": _BY + _SA, "BY-ND": _BY + _ND, "BY-NC": _BY + _NC, "BY-NC-SA": _BY + _NC + _SA,
                        "BY-NC-ND": _BY + _NC + _ND}.items()
    for number, version in {"": "", **{f"-{n}.0": rf"(?: license)?(?: version| v)? {n} 0" for n in (1, 2, 3, 4)}, "-2.5": r"(?: license)?(?: version| v)? 2 5"}.items()
}
# Identifiers that are ordinary words or names elsewhere.
IDENTIFIERS = {"MIT": "mit", "ISC": "isc"}
# Notices that name no licence.
PHRASES = {"Proprietary": "all rights reserved", "Unlicense": "this is free and unencumbered software released into the public domain"}
SHINGLE = 5
# Share of a template's shingles that a document has to hold.
HELD = 0.75
# Windows of this many shingles overlap by half. A window with one shingle of a template in it has
# a similarity of 1/4, so one of BANDS single-row bands meets it with a probability of 1 - 0.75^20 = 99.7 %,
# and of the two windows around each shingle at least one does with 99.999 %.
WINDOW, BANDS = 4, 20
# Every template has one of these words in more than a quarter of its shingles, so a text without
# any of them can't hold enough of one.
ANCHORS = ("license", "licence", "software", "permission", "permitted", "redistribut", "reserved", "reproduced", "public", "source")
# Notices may hold none of them but a short name. RARE ones stand within common words as well.
SHORT_NAMES = ("gpl", "creative commons", "cc by", "cc-by", "cc0", "apache", "bsd")
RARE = ("mpl", "epl")


def _may_hold_licence(text: Column) -> Column:
    """Whether a text has any of the words above; plain search is several times as fast as a pattern."""
    has = lambda t, words: reduce(or_, [t.contains(w) for w in words])
    return F.exists(F.array(F.lower(text)), lambda t: has(t, ANCHORS + SHORT_NAMES) | (has(t, RARE) & t.rlike(r"\b(?:" + "|".join(RARE) + r")\b")))


def _shingles(text: Column) -> tuple[Column, Column]:
    """The words of a text without case and punctuation, and the hashes of all runs of SHINGLE of
    them, taken from a column `words`."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    n = F.size("words")
    return words, F.when(n >= SHINGLE, F.transform(F.sequence(F.lit(1), n - SHINGLE + 1), lambda i: F.xxhash64(
        F.array_join(F.slice("words", i, SHINGLE), " ")))).otherwise(F.expr("cast(array() as array<bigint>)"))


def _notices(text: Column) -> Column:
    """The licences that short notices in a text name."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), "licence", "license")
    # Only the words from each lead on are searched for names.
    named = F.concat(F.lit("|"), F.array_join(F.regexp_extract_all(plain, F.lit(rf"\b(?=({LEAD}(?: [\p{{L}}\p{{N}}]+){{1,24}}))"), F.lit(1)), "|"))

    def licences(at: Column) -> Column:
        found = [F.when(at["named"].rlike(rf"\|{LEAD}{_BETWEEN} (?:{name})(?![\p{{L}}\p{{N}}])"), F.lit(license)) for license, name in NAMES.items()]
        found += [F.when(at["named"].rlike(rf"\|license(?: identifier)? {name}(?![\p{{L}}\p{{N}}])"), F.lit(license)) for license, name in IDENTIFIERS.items()]
        found += [F.when(at["plain"].rlike(rf"\b{phrase}\b"), F.lit(license)) for license, phrase in PHRASES.items()]
        return F.array_distinct(F.array_compact(F.array(*found)))

    # As an argument of a function, the prepared text is made once and not for each pattern.
    return F.flatten(F.transform(F.array(F.struct(named.alias("named"), plain.alias("plain"))), licences))


def _with_bands(texts: DataFrame) -> DataFrame:
    """Add shingles, and per overlapping window and band the least hash (band_keys)."""
    words, shingles = _shingles(F.col("text"))
    texts = texts.withColumn("words", words).withColumn("shingles", shingles).withColumn("notices", _notices(F.col("text"))).drop("words", "text")
    starts = F.sequence(F.lit(1), F.greatest(F.size("shingles"), F.lit(1)), F.lit(WINDOW // 2))

    def keys(band: int) -> Column:
        return F.transform(starts, lambda i: F.xxhash64(F.lit(band), F.array_min(F.transform(
            F.slice("shingles", i, WINDOW), _hashed(band)))))

    return texts.withColumn("band_keys", F.when(F.size("shingles") > 0, F.array_distinct(F.concat(*[keys(b) for b in range(BANDS)]))))


def _template_table(docs: DataFrame) -> DataFrame:
    rows = [(name, k, text) for name, texts in TEMPLATES.items() for k, text in enumerate(texts)]
    return docs.sparkSession.createDataFrame(rows, "license string, part int, text string")


def _template_keys(templates: DataFrame) -> DataFrame:
    """Band keys of every single shingle and every window of the templates, wherever it starts."""
    words, shingles = _shingles(F.col("text"))
    held = templates.withColumn("words", words).withColumn("shingles", shingles)
    at = held.select("license", "part", F.posexplode("shingles"), "shingles")
    spans = at.select("license", "part", F.explode(F.array(*[F.slice("shingles", F.col("pos") + 1, n) for n in range(1, WINDOW + 1)])).alias("window"))
    bands = F.array(*[F.xxhash64(F.lit(b), F.array_min(F.transform("window", _hashed(b)))) for b in range(BANDS)])
    return spans.select("license", "part", F.explode(bands).alias("key")).distinct()


def _hashed(band: int):
    return lambda s: F.xxhash64(s, F.lit(band))


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences whose notice or opening passage stands in a document.

    Returns a row per document row and licence: id_column, license, held (the
    greatest share of a template's five-word runs that the document has, at
    least HELD) and n_shingles of that template. A short notice counts as one
    run, held in full; "All rights reserved" is reported as Proprietary, also
    next to the licence that follows it. Case and punctuation don't
    count. Documents without a licence, and null or empty texts, have no row;
    repeated rows are reported each; other columns are ignored.
    """
    text = F.col(f"`{text_column}`")
    texts = docs.where(_may_hold_licence(text)).select(
        F.col(f"`{id_column}`").alias("id"), F.monotonically_increasing_id().alias("row"), text.alias("text"))
    held = stored(_with_bands(texts), "licence-windows")
    templates = _template_table(docs)
    # The templates are a fixed list in this module: about ten thousand keys.
    keys = F.broadcast(_template_keys(templates))
    met = held.select("row", F.explode("band_keys").alias("key")).join(keys, "key").select("row", "license", "part").distinct()
    words, shingles = _shingles(F.col("text"))
    whole = F.broadcast(templates.withColumn("words", words).select("license", "part", F.array_distinct(shingles).alias("template")))
    share = F.size(F.array_intersect("template", "shingles")) / F.size("template")
    passages = (held.select("id", "row", "shingles").join(met, "row").join(whole, ["license", "part"])
                .withColumn("held", share).where(F.col("held") >= HELD).select("row", "id", "license", "held", F.size("template").cast("bigint").alias("n")))
    notices = held.select("row", "id", F.explode("notices").alias("license"), F.lit(1.0).alias("held"), F.lit(1).cast("bigint").alias("n"))
    found = passages.unionByName(notices).groupBy("row", "id", "license").agg(F.max(F.struct("held", "n")).alias("best"))
    all_found = found.groupBy("row", "id").agg(F.collect_list(F.struct("license", "best.held", F.col("best.n").alias("n_shingles"))).alias("all"))
    exact = F.filter("all", lambda one: ~F.exists("all", lambda other: F.regexp_like(other["license"], F.concat(F.lit("^"), one["license"], F.lit(r"-\d")))))
    return all_found.select(F.col("id").alias(id_column), F.inline(exact))
