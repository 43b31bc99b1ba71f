"""Licence notices in texts, found through their rarest words.

The index is a table of postings: every indexed word of every known notice, with
its position there.  Each notice is looked up by the word of its mandatory phrase
that the fewest texts hold.  A place of that word in a text says where the notice
would start.  For these starts only, the notice's other words are looked up at
their relative positions.  All words of the phrase must be there, and most of the
others.

Notices are rows, so any number of them makes the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframe.llm.corpus import read_table, settle

# Runs of ASCII letters and digits and of all characters beyond ASCII, in text with A-Z lower-cased.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, notice, and the phrase of the notice that must be present.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc0-1.0", "released under cc0 1 0 universal public domain dedication", "cc0 1 0"),
    ("agpl-3.0", "licensed under the gnu affero general public license version 3", "affero general public license"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "with or without fee"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "binary forms"),
    ("bsl-1.0", "distributed under the boost software license version 1 0", "boost software license"),
    ("epl-2.0", "made available under the terms of the eclipse public license 2 0", "eclipse public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]
LEAST_FOUND = 0.6  # share of a notice's indexed words that must stand in their places
LONG_WORD = 6  # letters from which a word outside the phrase is indexed
PHRASE_SCORE = 0.5  # score of a text with a phrase but no notice


def known_notices(spark: SparkSession) -> DataFrame:
    """:data:`NOTICES` as a table: ``label``, ``notice``, ``phrase``."""
    rows = [F.struct(*(F.lit(x).alias(c) for c, x in zip(("label", "notice", "phrase"), row, strict=True))) for row in NOTICES]
    return spark.range(1).select(F.inline(F.array(*rows)))


def build_postings(notices: DataFrame) -> DataFrame:
    """One row per indexed word of every notice, and of every phrase of :data:`PHRASES`.

    ``template`` names the notice, ``position`` is the word's place in it, ``key``
    says whether the word belongs to the mandatory phrase, and ``keys`` and
    ``indexed`` count the words of the phrase and all indexed ones.  Notices
    without their phrase have no postings.
    """
    phrases = notices.sparkSession.range(1).select(
        F.explode(F.create_map(*(F.lit(x) for item in PHRASES.items() for x in item))).alias("phrase", "label")
    )
    templates = notices.select("label", "notice", "phrase", F.lit(False).alias("base")).unionByName(
        phrases.select("label", F.col("phrase").alias("notice"), "phrase", F.lit(True).alias("base"))
    )
    key = F.split("phrase", " ")
    starts = F.filter(F.sequence(F.lit(0), F.size("words") - F.size(key)), lambda i: F.slice("words", i + 1, F.size(key)) == key)
    placed = templates.withColumn("words", F.split("notice", " ")).where(F.size("words") >= F.size(key)).withColumn("first", F.get(starts, F.lit(0)))
    in_phrase = (F.col("position") >= F.col("first")) & (F.col("position") < F.col("first") + F.col("keys"))
    posted = (
        placed.where("first is not null")
        .select(
            F.xxhash64("base", "label", "notice", "phrase").alias("template"),
            "label",
            "base",
            "first",
            F.size(key).alias("keys"),
            F.posexplode("words").alias("position", "word"),
        )
        .withColumn("key", in_phrase)
        .where(F.col("key") | (F.length("word") >= LONG_WORD))
    )
    sizes = posted.groupBy("template").agg(F.count("*").alias("indexed"))
    return posted.join(sizes, "template").drop("first")


def licence_words(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``hits``, the places of the words of ``vocabulary``, of every row of ``docs``."""
    words = F.regexp_extract_all(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))
    placed = F.transform("words", lambda word, at: F.struct(at.alias("at"), word.alias("word")))
    return docs.select("doc_id", words.alias("words")).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.filter(placed, lambda h: h["word"].isin(vocabulary)).alias("hits"),
    )


def find_notices(hits: DataFrame, postings: DataFrame) -> DataFrame:
    """Where notices stand, by the places of their words in texts (``row``, ``at``, ``word``).

    Returns ``row``, ``start``, ``label``, ``base`` and ``share``, the share of the
    notice's indexed words in their places.
    """
    held_by = hits.select("row", "word").distinct().groupBy("word").agg(F.count("*").alias("texts"))
    rarest = F.min_by(F.struct("word", "position"), F.struct(F.coalesce("texts", F.lit(0)), "word", "position"))
    looked_up = postings.where("key").join(held_by, "word", "left").groupBy("template").agg(rarest.alias("rarest"))
    looked_up = settle(looked_up.select("template", "rarest.*"), "looked_up")  # a row per notice
    candidates = hits.join(looked_up, "word").select("row", "template", (F.col("at") - F.col("position")).alias("start"))
    return (
        candidates.join(postings, "template")
        .withColumn("at", F.col("start") + F.col("position"))
        .join(hits.hint("merge"), ["row", "at", "word"])  # hits grow with the texts, too large to broadcast
        .groupBy("row", "template", "start", "label", "base", "keys", "indexed")
        .agg(F.count_if("key").alias("keys_found"), F.count("*").alias("found"))
        .where(F.col("keys_found") == F.col("keys"))
        .select("row", "start", "label", "base", (F.col("found") / F.col("indexed")).alias("share"))
        .where(F.col("share") >= LEAST_FOUND)
    )


def scan_licences(docs: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """Licence phrases and notices in every row of ``docs`` (``doc_id``, ``text``).

    ``notices`` has ``label``, ``notice`` and ``phrase``, lower-case words with one
    space between; by default :data:`NOTICES`.  Returns ``doc_id``, ``n_words``,
    ``n_base`` (places of :data:`PHRASES`), ``first_word`` and ``last_word`` (the
    smallest and largest of these places, null without one), ``base_labels``,
    ``labels`` (with those of the notices) and ``score``: the largest share of a
    notice's indexed words found in place, at least 0.5 with a phrase, 0 without
    either.  A null text is an empty one.  Null and repeated ids are carried
    along, a row for each row.
    """
    spark = docs.sparkSession
    postings = settle(build_postings(known_notices(spark) if notices is None else notices), "postings")
    vocabulary = [r.word for r in postings.select("word").distinct().collect()]  # bounded by the notices
    scanned = settle(licence_words(docs, vocabulary).withColumn("row", F.monotonically_increasing_id()), "licence_words")
    base_start, base_label = (F.when(F.col("base"), F.col(c)) for c in ("start", "label"))

    def listed(labels):
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    found = (
        find_notices(scanned.select("row", F.inline("hits")), postings)
        .groupBy("row")
        .agg(
            F.count_if("base").alias("n_base"),
            F.min(base_start).cast("long").alias("first_word"),
            F.max(base_start).cast("long").alias("last_word"),
            listed(base_label).alias("base_labels"),
            listed("label").alias("labels"),
            F.max(F.when(F.col("base"), F.lit(PHRASE_SCORE)).otherwise(F.col("share"))).alias("score"),
        )
    )
    return (
        scanned.select("doc_id", "n_words", "row")
        .join(found, "row", "left")
        .drop("row")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return scan_licences(read_table(spark, data_dir, "documents"))
