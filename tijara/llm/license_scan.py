"""Licence names and notices in documents by diagonal voting.

Every pair of neighbouring words in a document is joined to the places where a
template has that pair.  Pairs from one copy of a template share a diagonal:
document position minus template position.  Votes are counted by diagonal; a
diagonal with every pair of its template is a verbatim copy.  A word put in or
left out moves the rest of a copy to the next diagonals, so neighbouring
diagonals are merged before a notice's coverage is judged.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: What separates words: all ASCII characters but letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    label: str
    text: str
    #: A name counts only verbatim, and its places are listed; other templates may differ a little.
    name: bool = False


# Names of licences, then sentences that their public notices use.
TEMPLATES = (
    Template("mit", "mit license", True),
    Template("apache", "apache license", True),
    Template("gpl", "general public license", True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                    "and associated documentation files"),
    Template("apache", "you may not use this file except in compliance with the license"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("cc-by", "cc by 4 0"),
    Template("cc-by-nc", "cc by nc 4 0"),
    Template("cc-by-sa", "cc by sa 4 0"),
)


def _template_pairs(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """(template, label, name, pairs, at, pair) with one row for every word pair of every template."""
    rows = []
    for i, t in enumerate(templates):
        words = t.text.split()
        if len(words) < 2:
            raise ValueError(f"a template needs two words: {t.text!r}")
        rows += [(i, t.label, t.name, len(words) - 1, j, f"{a} {b}") for j, (a, b) in enumerate(zip(words, words[1:]))]
    pairs = spark.createDataFrame(rows, "template int, label string, name boolean, pairs int, at int, pair string")
    return pairs.withColumn("hash", F.xxhash64("pair"))


def _words(text: Column) -> Column:
    """Lower-case words.  Templates are ASCII, so the case of other letters does not matter; only the Kelvin sign
    would turn into an ASCII letter and is replaced before."""
    lower = F.lower(F.replace(text, F.lit("\u212a"), F.lit("\u00e5")))
    return F.array_remove(F.split(lower, _BETWEEN), "")


def _row_key() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("text").alias("_text")]


def template_votes(documents: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Template positions found on every diagonal of every document, as the array ``found``."""
    words = documents.select(*_row_key(), _words(F.col("text")).alias("words"))
    # The last word has no successor and forms no pair of a template.
    pairs = F.transform("words", lambda w, i: F.concat_ws(" ", w, F.get("words", i + 1)))
    placed = words.select("doc_id", "_text", F.posexplode(pairs).alias("position", "own"))
    # The hash finds candidates, the words themselves decide.  The templates are a fixed list.
    hits = (placed.withColumnRenamed("own", "pair").withColumn("hash", F.xxhash64("pair"))
            .join(F.broadcast(_template_pairs(documents.sparkSession, templates)), ["hash", "pair"]))
    return (hits.groupBy("doc_id", "_text", "template", "label", "name", "pairs", (F.col("position") - F.col("at")).alias("diagonal"))
            .agg(F.collect_set("at").alias("found")))


def license_scan(documents: DataFrame, templates: Sequence[Template] = TEMPLATES, coverage: float = 0.8, shift: int = 3) -> DataFrame:
    """Licence labels of every document, and the places of licence names.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  A name
    counts where its words stand one after another; any other template gives its
    label if ``coverage`` of its word pairs lie on ``shift`` neighbouring
    diagonals.  ``score`` is the best coverage of a template that gives a label.
    Null and empty texts have no words and no labels.  Repeated rows get equal
    results, rows without an id are told apart by their text.
    """
    votes = template_votes(documents, templates)
    near = (Window.partitionBy("doc_id", "_text", "template").orderBy("diagonal").rangeBetween(0, shift))
    merged = F.size(F.array_distinct(F.flatten(F.collect_list("found").over(near))))
    whole = F.size("found") == F.col("pairs")
    judged = (votes.withColumn("share", F.when(F.col("name"), F.when(whole, 1.0)).otherwise(merged / F.col("pairs")))
              .where(F.col("share") >= coverage))
    place = F.when(F.col("name"), F.col("diagonal"))
    found = judged.groupBy(F.col("doc_id").alias("_id"), "_text").agg(
        F.count(place).alias("n_base"), F.min(place).cast("long").alias("first_word"), F.max(place).cast("long").alias("last_word"),
        F.collect_set(F.when(F.col("name"), F.col("label"))).alias("base"), F.collect_set("label").alias("all"), F.max("share").alias("score"))
    n_words = F.coalesce(F.size(_words(F.col("text"))), F.lit(0)).cast("long")
    rows = documents.select(*_row_key(), n_words.alias("n_words")).withColumnRenamed("_text", "_own")
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_text")), "left")
    listed = lambda c: F.coalesce(F.array_join(F.array_sort(c), ","), F.lit(""))
    return joined.select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                         listed("base").alias("base_labels"), listed("all").alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
