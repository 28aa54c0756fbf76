"""License notices in whole texts, found by voting on offset diagonals.

Texts and templates are lower-cased and cut into words.  Every run of
``GRAM`` words of a text is hashed and joined to the places where the templates
have that run.  A match votes for the diagonal ``place in text - place in
template``: an undisturbed notice puts all its votes on one diagonal, and one
with words added or dropped puts them on neighbouring ones.  So diagonals up to
``MAX_SHIFT`` apart are merged, and a merged span counts if it covers at least
``MIN_COVERAGE`` of its template.  Exact phrases need every vote on a single
diagonal.

Notices of related licenses differ in a word or two.  So a span must also have
the words by which its template differs from its relatives (``RELATIVES`` and
the version number), and none by which only a relative does.  Each match brings
the words of this kind that stand near it in the text.

All steps are DataFrame functions.  Only the templates, a fixed small table,
are broadcast; only matches are shuffled, with one row for every text.

A null text is an empty one.  Rows are told apart by their position, so
repeated and missing ``doc_id`` values keep a row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 3
MAX_SHIFT = 3
MIN_COVERAGE = 0.6
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases whose every exact place counts, by license.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# Openings of common license notices, which also count with small changes.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "apache-2": "licensed under the apache license version 2 0 you may not use this file except in compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "gpl": "under the terms of the gnu general public license",
    "gpl-2": "licensed under the gnu general public license version 2",
    "gpl-3": "licensed under the gnu general public license version 3",
    "agpl": "under the terms of the gnu affero general public license",
    "lgpl": "under the terms of the gnu lesser general public license as published by the free software foundation",
    "agpl-3": "licensed under the gnu affero general public license version 3",
    "lgpl-2": "licensed under the gnu lesser general public license version 2",
    "lgpl-3": "licensed under the gnu lesser general public license version 3",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by-nc": "licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc-by-sa": "licensed under a creative commons attribution sharealike 4 0 international license",
    "cc-by-nd": "licensed under a creative commons attribution noderivatives 4 0 international license",
    "cc-by-nc-sa": "licensed under a creative commons attribution noncommercial sharealike 4 0 international license",
    "cc-by-nc-nd": "licensed under a creative commons attribution noncommercial noderivatives 4 0 international license",
    "cc-by": "licensed under a creative commons attribution 4 0 international license",
    "unlicense": "this is free and unencumbered software released into the public domain",
}


# Words that tell related licenses apart, with their other spellings, by a word that all notices of the family have.
RELATIVES = {
    "gnu": {"lesser": ["library"], "affero": []},
    "commons": {"noncommercial": ["commercial"], "sharealike": ["alike"], "noderivatives": ["noderivs", "derivatives", "derivs"]},
}
SPELLINGS = {word: telling for family in RELATIVES.values() for telling, others in family.items() for word in (telling, *others)}
# A version number by itself or as in "v3" and "gplv3".
VERSION = "^(?:[a-z]*v)?([0-9]+)$"


def telling_words(words: list[str]) -> tuple[list[str], list[str]]:
    """The words that a text must have to be this notice and not a related one, and those that it must not have."""
    family = [telling for name, words_of in RELATIVES.items() if name in words for telling in words_of]
    versions = [number for before, number in zip(words, words[1:]) if before in ("version", "v")]
    return [w for w in family if w in words] + versions, [w for w in family if w not in words]


def template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word run of each template, hashed like those of the texts."""
    rows = []
    for exact, templates in ((True, phrases), (False, notices)):
        for label, text in templates.items():
            words = text.split()
            places = len(words) - GRAM + 1
            telling = ([], []) if exact else telling_words(words)
            rows += [(label, exact, places, *telling, i, *words[i:i + GRAM]) for i in range(places)]
    words = [f"w{k}" for k in range(GRAM)]
    table = spark.createDataFrame(rows, "label string, exact boolean, places int, needed array<string>, barred array<string>, place int, " + ", ".join(f"{w} string" for w in words))
    return table.select("label", "exact", "places", "needed", "barred", "place", F.xxhash64(*words).alias("gram"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` for every row of ``docs(doc_id, text)``.

    ``n_base`` counts exact places of ``phrases``; the first and last of them
    start at ``first_word`` and ``last_word``.  ``labels`` also holds licenses
    whose notice was found.  ``score`` is the best coverage of a template.
    """
    templates = template_grams(docs.sparkSession, phrases, notices)
    known = [r.gram for r in templates.select("gram").distinct().collect()]
    reach = max(len(t.split()) for t in (*phrases.values(), *notices.values())) + MAX_SHIFT
    words = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0))
    split = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words.alias("words"))
    last = F.size("words") - GRAM
    gram = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(GRAM)])

    def telling_near(i: Column) -> Column:
        """Where words that tell licenses apart stand around a match."""
        first = F.greatest(i - reach, F.lit(0))
        near = F.transform(F.slice("words", first + 1, F.lit(2 * reach + GRAM)), lambda word, k: F.struct((first + k).alias("at"), word.alias("word")))
        return F.filter(near, lambda x: x.word.isin(*SPELLINGS) | x.word.rlike(VERSION))

    starts = F.when(last >= 0, F.filter(F.sequence(F.lit(0), last), lambda i: gram(i).isin(known)))
    found = F.transform(starts, lambda i: F.struct(i.alias("start"), gram(i).alias("gram"), telling_near(i).alias("telling")))
    # The outer form keeps a row for texts without any match.
    matches = split.select("row", "doc_id", F.size("words").alias("n_words"), F.explode_outer(found).alias("match")) \
                   .select("row", "doc_id", "n_words", "match.*").join(F.broadcast(templates), "gram", "left").repartition("row")

    template = ["row", "doc_id", "n_words", "label", "exact", "places", "needed", "barred"]
    merged = lambda column: F.array_distinct(F.flatten(F.collect_list(column))).alias(column)
    vote = F.struct("start", "place")
    diagonals = matches.groupBy(*template, (F.col("start") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("covered"), merged("telling"), F.min(vote).alias("first"), F.max(vote).alias("last"))
    in_order = Window.partitionBy("row", "label", "exact").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > MAX_SHIFT, F.lit(True)) | F.col("exact")
    spans = diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(in_order)) \
                     .groupBy(*template, "span").agg(F.min("diagonal").alias("start"), merged("covered"), merged("telling"), F.min("first").alias("first"), F.max("last").alias("last"))
    # Where an end of the template has no match, words may have been added there.
    beyond = lambda places: F.when(places > 0, places + MAX_SHIFT).otherwise(0)
    begin = F.col("first.start") - beyond(F.col("first.place"))
    end = F.col("last.start") + GRAM + beyond(F.col("places") - 1 - F.col("last.place"))
    spelling = F.create_map(*[F.lit(w) for pair in SPELLINGS.items() for w in pair])
    inside = F.transform(F.filter("telling", lambda x: (x["at"] >= begin) & (x["at"] < end)),
                         lambda x: F.coalesce(F.try_element_at(spelling, x.word), F.regexp_extract(x.word, VERSION, 1)))
    verified = (F.size(F.array_except("needed", inside)) == 0) & ~F.arrays_overlap("barred", inside)
    coverage = F.size("covered") / F.col("places")
    enough = F.when(F.col("exact"), coverage >= 1).otherwise((coverage >= MIN_COVERAGE) & verified)
    found = spans.withColumn("coverage", F.when(enough, coverage))
    place = F.when(F.col("exact") & F.col("coverage").isNotNull(), F.col("start")).cast("long")
    names = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")
    return found.withColumn("exact_start", place).groupBy("row", "doc_id", "n_words").agg(
        F.count("exact_start").alias("n_base"), F.min("exact_start").alias("first_word"), F.max("exact_start").alias("last_word"),
        names(F.col("exact_start").isNotNull()).alias("base_labels"), names(F.col("coverage").isNotNull()).alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score")) \
        .select("doc_id", F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word", "base_labels", "labels", "score")
