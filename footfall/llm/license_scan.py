"""Finds license notices in documents by joining their word runs to those of templates."""

from __future__ import annotations

import string
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.text_tools import whole_text

# Phrases that name a license wherever their words stand together.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
# Notices, of which a text may leave out, add or change some words.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the "
    "license at http www apache org licenses license 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
    "is hereby granted provided that the above copyright notice"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-nc-sa", "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international "
    "license"),
    ("cc-by-nd", "this work is licensed under a creative commons attribution noderivatives 4 0 international license"),
    ("cc-by-nc-nd", "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 "
    "international license"),
    ("lgpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "lesser general public license as published by the free software foundation"),
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "affero general public license as published by the free software foundation"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)
# Words, written without spaces, that tell licenses with otherwise equal notices apart.
TELLING = ("noncommercial", "sharealike", "noderiv", "lessergeneral", "afferogeneral")
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
GRAM = 3
# Words of a text whose runs are made together.
PART = 512
# Diagonals this close belong to one notice with words added or left out.
NEAR = 4
# Share of a notice's word runs that a text must hold, and of its words that must then agree in order.
LEAST_SHARE = 0.6
# One character for each place of a notice, after one for words that it does not have.
PLACES = "-" + string.ascii_letters + string.digits


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), SEPARATORS), lambda word: word != "")


def _grams(words: Column) -> Column:
    """Hash of every run of three words, in order."""
    count = F.size(words)
    starts = F.when(count >= GRAM, F.sequence(F.lit(0), count - GRAM)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(GRAM))))


def _runs(texts: DataFrame) -> DataFrame:
    """``doc_id, content, first, part, word, gram``: every run of three words with the words around it.

    Texts are cut into parts of ``PART`` words, each with enough of its neighbours to compare a notice, so
    that a run of a very long text does not carry the whole of it. ``first`` is the number of the part's first word.
    """
    words = F.col("words")
    margin = 2 * max(len(text.split()) for _, text in NOTICES) + 4 * NEAR

    def cut(start: Column) -> Column:
        first = F.greatest(start - margin, F.lit(0))
        return F.struct(
            start.alias("start"), first.alias("first"), F.slice(words, start + 1, PART + GRAM - 1).alias("own"),
            F.slice(words, first + 1, start - first + PART + margin).alias("part"),
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(PART))
    parts = texts.select("doc_id", "content", F.inline(F.transform(starts, cut)))
    return parts.select(
        "doc_id", "content", "start", "first", "part", F.posexplode(_grams(F.col("own"))).alias("place_in_part", "gram")
    ).select("doc_id", "content", "first", "part", (F.col("start") + F.col("place_in_part")).alias("word"), "gram")


def _templates(spark: SparkSession) -> DataFrame:
    """``template, label, exact, notice, grams, gram, place, before``: each place of each template.

    ``notice`` has all words of the template, ``before`` is the one before the place.
    """
    rows = [(label, text, True) for label, text in PHRASES.items()] + [(label, text, False) for label, text in NOTICES]
    listed = F.array(*(
        F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"), F.lit(text).alias("text"))
        for i, (label, text, exact) in enumerate(rows)
    ))
    return (
        spark.range(1).select(F.inline(listed))
        .withColumn("notice", _words(F.col("text"))).withColumn("hashes", _grams(F.col("notice")))
        .select("template", "label", "exact", "notice", F.size("hashes").alias("grams"), F.posexplode("hashes").alias("place", "gram"))
        .withColumn("before", F.when(F.col("place") > 0, F.get("notice", F.col("place") - 1)))
    )


def _likeness(words: Column, notice: Column) -> Column:
    """Share of words that need no edit to turn ``words`` into ``notice``."""

    def places(of: Column) -> Column:
        return F.array_join(F.transform(
            of, lambda word: F.substring(F.lit(PLACES), F.array_position(notice, word).cast("int") + 1, F.lit(1))
        ), "")

    return 1 - F.levenshtein(places(words), places(notice)) / F.greatest(F.size(words), F.size(notice))


def _tells_same(words: Column, notice: Column) -> Column:
    """Whether both have the same of the words that tell licenses apart."""
    return reduce(and_, (
        F.contains(F.array_join(words, ""), F.lit(word)) == F.contains(F.array_join(notice, ""), F.lit(word)) for word in TELLING
    ))


def _best_of_overlapping(notices: DataFrame) -> DataFrame:
    """Leaves out each notice that overlaps one more like its template."""

    def beaten(one: Column, other: Column) -> Column:
        overlap = (other["start"] < one["last"] + GRAM) & (one["start"] < other["last"] + GRAM)
        return overlap & (F.struct(other["alike"], other["template"]) > F.struct(one["alike"], one["template"]))

    found = F.collect_list(F.struct("template", "label", "start", "last", "share", "alike")).alias("found")
    return notices.groupBy("doc_id", "content").agg(found).select(
        "doc_id", "content",
        F.inline(F.filter("found", lambda one: ~F.exists("found", lambda other: beaten(one, other)))),
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and notices in every text of ``docs`` (``doc_id, text``).

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the exact phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, else
    null), ``base_labels``, ``labels`` (with those of notices; both distinct,
    sorted and comma-joined) and ``score`` (the largest share of a phrase or
    notice found, 0 without any).

    Each run of three words is joined to the templates' runs. Matches vote for
    the offset between text and template, offsets next to each other are merged,
    and a span of about the notice's size that holds enough of its runs is a
    candidate. Its words are then compared with the notice's, and of candidates
    that overlap the one most like its notice counts.

    Null and empty texts have no words and no labels. Repeated rows are scanned
    each, an empty table gives no rows, and other columns are ignored.
    """
    # The text's hash keeps rows apart that share an id.
    texts = docs.select("doc_id", F.xxhash64("text").alias("content"), _words(whole_text()).alias("words"))
    runs = _runs(texts)
    # Where a stretch of matches begins, the words around it come along, to be compared.
    begins = ~F.col("exact") & ~F.get("part", F.col("word") - F.col("first") - 1).eqNullSafe(F.col("before"))
    origin = F.greatest(F.col("word") - F.col("place") - NEAR, F.lit(0))
    around = F.struct(origin.alias("origin"), F.slice("part", origin - F.col("first") + 1, 2 * F.col("grams") + 4 * NEAR).alias("words"))
    offsets = (
        # The templates are constants of this module, about 300 rows.
        runs.join(F.broadcast(_templates(docs.sparkSession)), "gram")
        .select(
            "doc_id", "content", "template", "label", "exact", "notice", "grams", "place", "word",
            F.when((F.col("place") == 0) | begins, around).alias("around"),
        )
        .groupBy("doc_id", "content", "template", "label", "exact", "notice", "grams", (F.col("word") - F.col("place")).alias("offset"))
        .agg(
            F.count_distinct("place").alias("votes"), F.min("word").alias("first"), F.max("word").alias("last"),
            F.min("around").alias("around"),
        )
    )
    phrases = offsets.filter("exact AND votes = grams").select(
        "doc_id", "content", "label", "exact", F.col("offset").alias("start"), F.lit(1.0).alias("share")
    )
    order = Window.partitionBy("doc_id", "content", "template").orderBy("offset")
    notices = (
        offsets.filter("NOT exact")
        .withColumn("new", (F.col("offset") - F.lag("offset", 1, -1_000_000).over(order) > NEAR).cast("int"))
        .withColumn("group", F.sum("new").over(order))
        .groupBy("doc_id", "content", "template", "label", "notice", "grams", "group")
        .agg(
            F.sum("votes").alias("votes"), F.min("first").alias("start"), F.max("last").alias("last"),
            F.min("around").alias("around"),
        )
        .withColumn("share", F.least(F.lit(1.0), F.col("votes") / F.col("grams")))
        .filter((F.col("share") >= LEAST_SHARE) & (F.col("last") - F.col("start") < 2 * F.col("grams")))
    )
    begin, size = F.col("start") - F.col("around.origin") + 1, F.col("last") - F.col("start") + GRAM
    compared = (
        notices.withColumn("alike", _likeness(F.slice("around.words", begin, size), F.col("notice")))
        # A telling word may follow the last run that matches.
        .filter((F.col("alike") >= LEAST_SHARE) & _tells_same(F.slice("around.words", begin, size + NEAR), F.col("notice")))
    )
    notices = _best_of_overlapping(compared).select("doc_id", "content", "label", F.lit(False).alias("exact"), "start", "share")
    start = F.when(F.col("exact"), F.col("start")).cast("long")
    found = phrases.union(notices).groupBy("doc_id", "content").agg(
        F.count_if("exact").alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"),
    )
    return (
        texts.select("doc_id", "content", F.size("words").cast("long").alias("n_words"))
        .join(found, ["doc_id", "content"], "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
            F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )
