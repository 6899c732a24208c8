"""Licence notices in documents: fixed phrases, and lines or passages that contain most of a known notice's words.

The second part is an exact set-similarity join.  The words of all notices are
ordered by how many documents use them, rarest first.  A line that holds a
share t of a notice's n words must hold one of its n - ceil(t * n) + 1 rarest,
so only lines with such a word are looked at; the number of notice words in
the line and the position of the first shared one rule out more before the
sets are compared.  A notice wrapped over several lines is found in
overlapping passages of twice its length, cut without regard to line ends.
Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import read_table, written

#: Phrases and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Standard notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
#: Short forms of the notices, in words.  Most of their words stand in other licences' short forms too, so only the whole form counts.
SHORT_FORMS = {
    "Apache-2.0": ("under the apache license 2 0", "under the apache license version 2 0", "under the apache 2 0 license"),
    "BSD": ("under the bsd license", "under the bsd 2 clause license", "under the bsd 3 clause license"),
    "GPL-3.0": ("under the gnu general public license version 3", "under the gnu general public license v3", "under the gplv3", "under the gpl v3"),
    "MIT": ("under the mit license", "under the terms of the mit license", "under mit license"),
    "MPL-2.0": ("under the mozilla public license 2 0", "under the mozilla public license version 2 0", "under the mpl 2 0"),
}
CONTAINED = 0.8

#: Letters, digits and everything beyond ASCII are word characters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _pattern(phrases: list[str]) -> str:
    """The phrases as whole words in sequence, without ASCII case."""
    joined = "|".join(phrase.replace(" ", BETWEEN + "++") for phrase in phrases)
    return f"(?i)(?<!{WORD})(?:{joined})(?!{WORD})"


def _count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD + "++")).cast("long")


def _distinct_words(text: str) -> list[str]:
    return sorted(set(re.findall(WORD + "+", text.lower())))


def _need(words: list[str], contained: float) -> int:
    """How many of a notice's words a line must hold."""
    return math.ceil(round(len(words) * contained, 9))


def _held(text: Column, vocabulary: list[str]) -> Column:
    return F.array_intersect(F.split(F.lower(text), BETWEEN + "+"), _array(vocabulary))


def _size_in_words(text: Column) -> Column:
    """The number of words, from the same split as ``_held``, which Spark then makes only once."""
    return F.size(F.array_remove(F.split(F.lower(text), BETWEEN + "+"), "")).cast("long")


def _array(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def _read_once(docs: DataFrame, notices: dict[str, list[str]], contained: float) -> DataFrame:
    """doc_id, n_words, held, text: the phrases' and notices' words that a text holds, and the text if they may suffice.

    A text without enough of the words has no line with them either, so only the others are looked at again.
    """
    phrases = [sorted(set(phrase.split(" "))) for phrase in [*PHRASES, *(form for forms in SHORT_FORMS.values() for form in forms)]]
    vocabulary = sorted({word for words in [*phrases, *notices.values()] for word in words})
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", text.alias("text"), _size_in_words(text).alias("n_words"), _held(text, vocabulary).alias("held"))
    needs = [(words, len(words)) for words in phrases] + [(words, _need(words, contained)) for words in notices.values()]
    enough = reduce(or_, (F.size(F.array_intersect("held", _array(words))) >= need for words, need in needs))
    return written(read.withColumn("text", F.when(enough, F.col("text"))), "licence-words")


def _phrases(read: DataFrame) -> DataFrame:
    """Adds what the fixed phrases give: n_base, first_word, last_word and base (an array of labels)."""
    every = _pattern(list(PHRASES))
    found = read.select("doc_id", "n_words", "text", F.coalesce(F.col("text").rlike(every), F.lit(False)).alias("hit"))
    hit = F.col("hit")
    before_first = F.regexp_extract("text", f"(?s)^(.*?){every}", 1)
    before_last = F.regexp_extract("text", f"(?s)^(.*){every}", 1)
    labels = [F.when(F.col("text").rlike(_pattern([phrase])), F.lit(label)) for phrase, label in PHRASES.items()]
    return found.select(
        "doc_id",
        "n_words",
        F.when(hit, F.regexp_count("text", F.lit(every))).otherwise(0).cast("long").alias("n_base"),
        F.when(hit, _count_words(before_first)).alias("first_word"),
        F.when(hit, _count_words(before_last)).alias("last_word"),
        F.when(hit, F.array_compact(F.array(*labels))).otherwise(F.array().cast("array<string>")).alias("base"),
    )


def _short_forms(read: DataFrame) -> DataFrame:
    """doc_id, label, share: texts with a short form of a notice, over line ends too."""
    labels = [F.when(F.col("text").rlike(_pattern(list(forms))), F.lit(label)) for label, forms in SHORT_FORMS.items()]
    found = read.where("text IS NOT NULL").select("doc_id", F.explode(F.array_compact(F.array(*labels))).alias("label"))
    return found.withColumn("share", F.lit(1.0))


def _similar_lines(read: DataFrame, notices: dict[str, list[str]], contained: float) -> DataFrame:
    """doc_id, line, label, share: every line that holds at least ``contained`` of a notice's distinct words."""
    # The notices are a fixed list in the code or the caller's argument, so their words fit the driver and every executor.
    counts = {r["word"]: r["n"] for r in read.select(F.explode("held").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    prefixes = []
    for label, words in notices.items():
        ordered, need = sorted(words, key=lambda word: (counts.get(word, 0), word)), _need(words, contained)
        prefixes += [(label, ordered, need, position, word) for position, word in enumerate(ordered[: len(ordered) - need + 1])]
    rarest = read.sparkSession.createDataFrame(prefixes, "label string, words array<string>, need int, position int, word string")
    vocabulary = sorted({word for words in notices.values() for word in words})
    lines = read.where("text IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    blocks = lines.select("doc_id", "line", _held(F.col("text"), vocabulary).alias("held"))
    met = blocks.select("*", F.explode("held").alias("word")).join(F.broadcast(rarest), "word")
    able = met.where((F.size("held") >= F.col("need")) & (F.size("words") - F.col("position") >= F.col("need")))
    shared = F.size(F.array_intersect("held", "words"))
    return (
        able.where(shared >= F.col("need"))
        .select("doc_id", "line", "label", (shared / F.size("words")).alias("share"))
        .distinct()
    )


def _similar_passages(read: DataFrame, notices: dict[str, str], contained: float) -> DataFrame:
    """doc_id, label, share: texts with a passage, over any line ends, that holds at least ``contained`` of a notice's words.

    Passages have twice as many words as the notice and begin every half of
    its length, so that one of them holds the whole notice and some words more.
    """
    known = []
    for label, notice in notices.items():
        words, length = _distinct_words(notice), len(re.findall(WORD + "+", notice))
        if not words:
            continue
        fields = {"label": F.lit(label), "words": _array(words), "need": F.lit(_need(words, contained)), "length": F.lit(length)}
        known.append(F.struct(*(value.alias(name) for name, value in fields.items())))
    if not known:
        return read.select("doc_id", F.lit("").alias("label"), F.lit(0.0).alias("share")).limit(0)
    able = F.filter(F.array(*known), lambda notice: F.size(F.array_intersect("held", notice["words"])) >= notice["need"])
    texts = read.where("text IS NOT NULL").select("doc_id", "text", "held").where(F.size(able) > 0)
    words = F.array_remove(F.split(F.lower("text"), BETWEEN + "+"), "")
    pairs = texts.select("doc_id", words.alias("all"), F.explode(able).alias("notice"))
    begins = F.sequence(F.lit(1), F.greatest(F.size("all"), F.lit(1)), F.ceil(F.col("notice.length") / 2).cast("int"))
    shared = F.transform(begins, lambda at: F.size(F.array_intersect(F.slice("all", at, F.col("notice.length") * 2), F.col("notice.words"))))
    best = pairs.select("doc_id", "notice.label", "notice.need", F.size("notice.words").alias("n"), F.array_max(shared).alias("shared"))
    return best.where("shared >= need").select("doc_id", "label", (F.col("shared") / F.col("n")).alias("share"))


def similar_lines(docs: DataFrame, notices: dict[str, str] = NOTICES, contained: float = CONTAINED) -> DataFrame:
    """doc_id, line, label, share: every line that holds at least ``contained`` of a notice's distinct words."""
    words = {label: _distinct_words(notice) for label, notice in notices.items()}
    return _similar_lines(_read_once(docs, words, contained), words, contained)


def scan_licences(docs: DataFrame, notices: dict[str, str] = NOTICES, contained: float = CONTAINED) -> DataFrame:
    """Per document, its words, the fixed phrases it holds and where, and all licence labels.

    ``n_base`` counts the phrases' places, ``first_word`` and ``last_word`` are
    the smallest and largest word at which one starts (null without any).
    ``labels`` adds the notices that a line or a passage over several lines
    contains, and their short forms; ``score`` is 1 with a phrase or a short
    form, else the largest share of a notice, else 0.  Null text is empty.
    Repeated rows give repeated results; columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    words = {label: _distinct_words(notice) for label, notice in notices.items()}
    read = _read_once(docs, words, contained)
    similar = _similar_lines(read, words, contained).select("doc_id", "label", "share")
    similar = similar.unionByName(_similar_passages(read, notices, contained)).unionByName(_short_forms(read))
    notes = similar.groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_set("label").alias("own"), F.max("share").alias("share")
    )
    both = _phrases(read).join(notes, F.col("doc_id") == F.col("_id"), "left")
    own = F.coalesce("own", F.array().cast("array<string>"))
    return both.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", own)), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def run_scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
