"""License notices in documents: exact phrases, and passages close to a template.

Everything here is DataFrame expressions over the words of one row.  A passage
matches a template if it holds at least ``CONTAINED`` of the template's distinct
words, wherever its lines break.  Passages are only looked at where they can
match: around each word that names the license or, for a template that names
none, around each of a few of its words.  A template of n words of which k are
needed cannot match without one of any n - k + 1.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTAINED = 0.8

# Label, word that names the license, and opening words or short form of common notices.
TEMPLATES = (
    ("apache", "apache", "licensed under the apache license version 2 0"),
    ("apache", "apache", "licensed under apache 2 0"),
    ("bsd", None, "redistribution and use in source and binary forms with or without modification are permitted provided "
                  "that the following conditions are met"),
    ("bsd", "bsd", "bsd license"),
    ("bsd", "bsd", "licensed under bsd"),
    ("bsd", "bsd", "bsd 2 clause"),
    ("bsd", "bsd", "bsd 3 clause"),
    ("cc", "commons", "this work is licensed under a creative commons attribution license"),
    ("cc", "commons", "creative commons attribution"),
    ("cc", "commons", "creative commons license"),
    ("cc", "cc", "licensed under cc by"),
    ("cc", "cc", "released under cc by"),
    ("cc", "cc", "cc by 2 0"),
    ("cc", "cc", "cc by 2 5"),
    ("cc", "cc", "cc by 3 0"),
    ("cc", "cc", "cc by 4 0"),
    ("cc", "cc", "cc by sa"),
    ("cc", "cc", "cc by nc"),
    ("cc", "cc", "cc by nd"),
    ("cc", "cc0", "cc0"),
    ("gpl", "gnu", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                   "general public license as published by the free software foundation"),
    ("gpl", "gnu", "released under the gnu general public license"),
    ("gpl", "gpl", "licensed under gpl"),
    ("gpl", "gpl", "released under gpl"),
    ("mit", None, "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files to deal in the software without restriction"),
    ("mit", "mit", "released under the mit license"),
    ("mit", "mit", "licensed under mit"),
    ("mpl", "mozilla", "this source code form is subject to the terms of the mozilla public license"),
    ("mpl", "mozilla", "mozilla public license"),
    ("reserved", "reserved", "all rights reserved"),
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-cased runs of letters, digits and characters beyond ASCII."""
    low = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.filter(F.split(low, _BETWEEN), lambda w: w != "")


def _places(words: Column) -> Column:
    """(at, label) of every phrase; all of them end in the word license."""
    def before(i: Column, n: int) -> Column:
        return F.get(words, i - n)

    def phrase(w: Column, i: Column) -> Column:
        def found(n: int, label: str) -> Column:
            return F.struct((i - n).cast("long").alias("at"), F.lit(label).alias("label"))
        return F.when(w == "license", F.when(before(i, 1) == "mit", found(1, "mit"))
                      .when(before(i, 1) == "apache", found(1, "apache"))
                      .when((before(i, 1) == "public") & (before(i, 2) == "general"), found(2, "gpl")))
    none = F.array().cast("array<struct<at:bigint,label:string>>")
    return F.when(F.array_contains(words, "license"),
                  F.filter(F.transform(words, phrase), lambda p: p.isNotNull())).otherwise(none)


def _filed(templates) -> dict[str, list[Column]]:
    """Templates by the words around which they are looked for."""
    filed: dict[str, list[Column]] = {}
    for label, name, text in templates:
        order = text.split()
        own = sorted(set(order), key=lambda w: (-len(w), w))  # long words are rare
        needed = math.ceil(CONTAINED * len(own))
        for word in [name] if name else own[:len(own) - needed + 1]:
            filed.setdefault(word, []).append(F.struct(
                F.lit(label).alias("label"), F.lit(order.index(word)).alias("place"), F.lit(len(order)).alias("length"),
                F.lit(needed).alias("needed"), F.array(*map(F.lit, own)).alias("words")))
    return filed


def template_matches(words: Column, templates=TEMPLATES) -> Column:
    """(label, share) of every passage that holds enough of a template's words.

    A passage has room for the template and its length again on either side.
    """
    filed = _filed(templates)
    known = F.array(*map(F.lit, filed))
    by_word = F.create_map(*(x for word, entries in filed.items() for x in (F.lit(word), F.array(*entries))))

    def compared(hit: Column) -> Column:
        def share(t: Column) -> Column:
            begin = hit.at - t.place - t.length
            start = F.greatest(begin, F.lit(0))
            passage = F.slice(words, start + 1, begin + 3 * t.length - start)
            common = F.size(F.array_intersect(t.words, passage))
            return F.when(common >= t.needed, F.struct(t.label.alias("label"), (common / F.size(t.words)).alias("share")))
        return F.filter(F.transform(by_word[hit.word], share), lambda x: x.isNotNull())

    def hit(word: Column, at: Column) -> Column:
        return F.when(word.isin(list(filed)), F.struct(at.alias("at"), word.alias("word")))
    hits = F.filter(F.transform(words, hit), lambda x: x.isNotNull())
    none = F.array().cast("array<struct<label:string,share:double>>")
    return F.when(F.arrays_overlap(words, known), F.flatten(F.transform(hits, compared))).otherwise(none)


def license_scan(docs: DataFrame) -> DataFrame:
    """Phrases and matching notices of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about the
    phrases "mit license", "apache license" and "general public license";
    ``labels`` adds those of the templates, and ``score`` is 1 with a phrase
    and the best template's share of words otherwise.  A null text is empty.
    Repeated rows give repeated results; other columns are ignored.
    """
    found = (docs.select(F.col("doc_id").cast("long"), words(F.col("text")).alias("w"))
             .select("doc_id", F.size("w").cast("long").alias("n_words"), _places(F.col("w")).alias("places"),
                     template_matches(F.col("w")).alias("close")))
    base = F.array_distinct(F.col("places.label"))
    every = F.array_union(base, F.col("close.label"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").alias("first_word"), F.array_max("places.at").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"), F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("close.share"), F.lit(0.0))).alias("score"))
