"""License notices found by diagonal voting.

Every run of three words in a document is hashed and joined to the places
where the license templates have it.  A match at document word ``i`` and
template word ``j`` votes for the diagonal ``i - j``: words copied from a
template in order all vote for the same one.  Missing or added words move the
rest of a notice to a diagonal close by, so neighbouring diagonals are merged.
The words of each match are compared, not only their hashes, and a merged span
is reported when it has enough different places of its template.

Short notices ("under the MIT license") must stand complete and in order;
these are the phrases.  Longer templates may be changed in places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_ledger.llm.ngrams import add_rolling_hashes
from activity_ledger.llm.tables import keep

GRAM = 3
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening notices of common licenses, as their texts give them.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files to deal in the software without restriction",
    "apache-2": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation",
    "cc-by": "this work is licensed under a creative commons attribution",
}


def template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word n-gram of each template: template, label, phrase, grams, place, hash."""
    rows = [(i, label, True, text) for i, (text, label) in enumerate(phrases.items())]
    rows += [(len(rows) + i, label, False, text) for i, (label, text) in enumerate(notices.items())]
    templates = spark.createDataFrame(rows, "template int, label string, phrase boolean, text string")
    grams = add_rolling_hashes(templates.withColumn("words", F.split("text", " ")), "words", GRAM, "hashes")
    placed = grams.select("template", "label", "phrase", F.size("hashes").alias("grams"), "words", F.posexplode("hashes").alias("place", "hash"))
    return placed.withColumn("words", _run_of_words(F.col("place")))


def _run_of_words(place: Column) -> Column:
    return F.array_join(F.slice("words", place + 1, GRAM), " ")


def scan_licenses(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] | None = None,
    notices: dict[str, str] | None = None,
    slack: int = 8,
    coverage: float = 0.6,
) -> DataFrame:
    """Find license notices in each document.

    Returns per input row: ``key``, ``n_words``, and ``spans``, an array of
    (start, label, phrase, score) where ``start`` counts words from 0.  The
    score of a span is the share of its template's n-grams found, each counted once.  Diagonals
    up to ``slack`` words apart are merged, and spans of notices need a score
    of ``coverage``; phrases need all their words.

    NULL and empty texts have no words and no spans.  Repeated rows are
    scanned one by one.
    """
    spark = docs.sparkSession
    templates = template_grams(spark, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    wanted = [r.hash for r in templates.select("hash").distinct().collect()]  # as many as the templates have words
    words = docs.select(
        F.col(key).alias("key"),
        F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), BETWEEN_WORDS), "").alias("words"),
    )
    hashed = add_rolling_hashes(words, "words", GRAM, "hashes")
    places = F.array_compact(F.transform("hashes", lambda h, i: F.when(h.isin(wanted), i)))
    found = hashed.select("key", F.size("words").cast("long").alias("n_words"), "words", "hashes", places.alias("places"))
    grams = F.transform("places", lambda i: F.struct(i.alias("at"), F.get("hashes", i).alias("hash"), _run_of_words(i).alias("words")))
    scanned = keep(
        found.select(F.monotonically_increasing_id().alias("row"), "key", "n_words", grams.alias("grams")),
        "license-grams",
    )

    votes = (
        scanned.select("row", F.explode("grams").alias("gram"))
        .select("row", "gram.at", "gram.hash", "gram.words")
        .join(F.broadcast(templates), ["hash", "words"])
        .groupBy("row", "template", "label", "phrase", "grams", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"), F.min("at").alias("start"))
    )
    exact = votes.where("phrase and size(places) = grams").select(
        "row", F.col("diagonal").cast("long").alias("start"), "label", "phrase", F.lit(1.0).alias("score")
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(along)
    merged = (
        votes.where("not phrase")
        .withColumn("opens", F.coalesce((step > slack).cast("int"), F.lit(1)))
        .withColumn("span", F.sum("opens").over(along))
        .groupBy("row", "template", "label", "phrase", "grams", "span")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("places"), F.min("start").cast("long").alias("start"))
        .withColumn("score", F.col("places") / F.col("grams"))
        .where(F.col("score") >= coverage)
        .select("row", "start", "label", "phrase", "score")
    )
    spans = exact.unionByName(merged).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "label", "phrase", "score"))).alias("spans")
    )
    none = F.array().cast("array<struct<start:bigint,label:string,phrase:boolean,score:double>>")
    return scanned.join(spans, "row", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("spans", none).alias("spans")
    )
