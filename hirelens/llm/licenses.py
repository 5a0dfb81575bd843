"""License scans: notices found by diagonal voting on pairs of neighbouring words.

Every pair of neighbouring words is joined with the positions at which the known
notices hold that pair.  Each match votes for a diagonal: the document position
minus the notice position.  A notice that stands in a text gathers its votes on
one diagonal, or on a few next to each other where words were added or left out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases whose every exact occurrence counts.
PHRASES = {"cc-by": ["cc by"], "gpl": ["general public license"], "reserved": ["all rights reserved"]}

#: Notices that may differ a little, by the label of their license.
NOTICES = {
    "apache": ["licensed under the apache license version", "licensed under the apache 2 0 license"],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted"
        " provided that the following conditions are met"
    ],
    "cc-by-nc": ["licensed under cc by nc", "licensed under the cc by nc"],
    "cc-by-sa": ["licensed under cc by sa", "licensed under the cc by sa"],
    "cc0": ["to the extent possible under law the author has waived all copyright"],
    "creative-commons": [
        "licensed under a creative commons attribution",
        "licensed under the creative commons attribution",
    ],
    "gnu-gpl": [
        "licensed under the gnu general public license",
        "under the terms of the gnu general public license",
    ],
    "gnu-lgpl": [
        "licensed under the gnu lesser general public license",
        "under the terms of the gnu lesser general public license",
    ],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee"],
    "mit": [
        "released under the mit license",
        "licensed under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ],
    "mozilla": ["subject to the terms of the mozilla public license"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
}

#: The words that name a license.  A notice that holds them counts only with them, and may then miss one other pair.
NAMES = {
    "apache": ["apache license", "apache 2 0"],
    "cc-by-nc": ["cc by nc"],
    "cc-by-sa": ["cc by sa"],
    "creative-commons": ["creative commons"],
    "gnu-gpl": ["gnu general"],
    "mit": ["mit license"],
}

#: What parts the words of a text in lower case: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def name_pairs(words: Sequence[str], names: Sequence[str]) -> list[int]:
    """The positions of the word pairs within the first of ``names`` that ``words`` hold."""
    for name in map(str.split, names):
        for i in range(len(words) - len(name) + 1):
            if words[i : i + len(name)] == name:
                return list(range(i, i + len(name) - 1))
    return []


def template_pairs(
    spark: SparkSession,
    phrases: Mapping[str, Sequence[str]],
    notices: Mapping[str, Sequence[str]],
    names: Mapping[str, Sequence[str]],
) -> DataFrame:
    """(template, label, exact, pairs, name, at, first, second, hash): the word pairs of all phrases and notices."""
    found, template = [], 0
    for exact, texts in ((True, phrases), (False, notices)):
        for label, own in texts.items():
            for text in own:
                words = text.split()
                if len(words) < 2:
                    raise ValueError(f"{text!r} has fewer than two words")
                name = name_pairs(words, names.get(label, ()))
                found += [
                    (template, label, exact, len(words) - 1, name, i, a, b)
                    for i, (a, b) in enumerate(zip(words, words[1:]))
                ]
                template += 1
    schema = "template int, label string, exact boolean, pairs int, name array<int>, at int, first string, second string"
    return spark.createDataFrame(found, schema).withColumn("hash", F.xxhash64("first", "second"))


def scanned(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Mapping[str, Sequence[str]] = PHRASES,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    names: Mapping[str, Sequence[str]] = NAMES,
    least: float = 0.85,
    slack: int = 2,
) -> DataFrame:
    """One row for each row of ``docs``, repeated ids included, with the licenses its whole text names.

    n_words; n_base, first_word, last_word and base_labels of exact ``phrases`` (the
    places count from word 0, null without any); labels of these and of ``notices``,
    each sorted and joined by commas; score, the largest share of a found text's word
    pairs.  A notice counts when at least that share ``least`` of its pairs lies on
    diagonals no more than ``slack`` apart, or all but one where it holds one of the
    ``names`` of its license; the pairs of that name must be among them.  A null or
    empty text has no words and score 0.
    """
    pairs = template_pairs(docs.sparkSession, phrases, notices, names)
    # A-Z in lower case only: of all other characters, just the Kelvin sign would become an ASCII letter.
    text = F.lower(F.replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit("K"), F.lit("ĸ")))
    words = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.array_remove(F.split(text, SEPARATORS), "").alias("words"),
    )
    each = (
        words.select("row", "id", "words", F.posexplode_outer("words").alias("pos", "word"))
        .select("row", "id", F.size("words").alias("n_words"), "pos", "word", F.get("words", F.col("pos") + 1).alias("next"))
        .withColumn("pair", F.xxhash64("word", "next"))
    )
    # The notices are a fixed few hundred pairs.  Of a text's words, only its first and those that match go on.
    same = (F.col("pair") == F.col("hash")) & (F.col("word") == F.col("first")) & (F.col("next") == F.col("second"))
    votes = each.join(F.broadcast(pairs), same, "left").where(F.col("template").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
    diagonals = (
        votes.groupBy("row", "template", (F.col("pos") - F.col("at")).alias("diagonal"))
        .agg(
            *[F.first(c).alias(c) for c in ("id", "n_words", "label", "exact", "pairs", "name")],
            F.collect_set("at").alias("places"),
            F.min("pos").alias("start"),
            F.max("pos").alias("end"),
        )
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > slack)
    spans = (
        diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(along))
        .groupBy("row", "template", "span")
        .agg(
            *[F.first(c).alias(c) for c in ("id", "n_words", "label", "exact", "pairs", "name")],
            F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .withColumn("covered", F.size("places"))
        .withColumn("share", F.col("covered") / F.col("pairs"))
        .withColumn("enough", (F.col("share") >= least) | ((F.size("name") > 0) & (F.col("covered") >= F.col("pairs") - 1)))
        .withColumn(
            "found",
            F.when(F.col("exact"), F.col("covered") == F.col("pairs")).otherwise(
                F.col("enough")
                & (F.size(F.array_except("name", "places")) == 0)
                & (F.col("end") - F.col("start") < F.col("pairs") + slack)
            ),
        )
    )
    base = F.col("found") & F.col("exact")
    joined = lambda where: F.array_join(F.array_sort(F.collect_set(F.when(where, F.col("label")))), ",")
    return (
        spans.groupBy("row")
        .agg(
            F.first("id").alias(id_col),
            F.first("n_words").cast("long").alias("n_words"),
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
            joined(base).alias("base_labels"),
            joined(F.col("found")).alias("labels"),
            F.coalesce(F.max(F.when(F.col("found"), F.col("share"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
