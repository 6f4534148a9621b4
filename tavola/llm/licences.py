"""Licence notices found through a positional index of rare words.

Each licence has one or more short notices as templates. Of every notice, the words that
fewest documents hold (the highest inverse document frequency) choose the candidates:
each of them that a document holds points to the place where the notice would start, its
place in the document minus its place in the notice, and most of them must point to the
same one. The notice counts if its key phrase, which grants the licence, then stands word
for word where that start puts it. So a licence that is only mentioned gives nothing, and
each notice is judged by itself, whatever others the document holds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.text import ascii_lower, let, split_words, whole_text
from tavola.workspace import stored

#: Everything but digits, letters and non-ASCII characters parts words (after lower-casing A-Z).
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


@dataclass(frozen=True)
class Licence:
    """A label, a notice it is known by, and the phrase of that notice which has to be there."""

    label: str
    notice: str
    key_phrase: str


#: Phrases that name a licence outright.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: The usual notices of common licences.
LICENCES = [
    Licence("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and"
            " associated documentation files the software to deal in the software without restriction",
            "permission is hereby granted free of charge"),
    Licence("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in"
            " compliance with the license", "under the apache license version 2"),
    Licence("apache-2", "licensed under the apache license 2 0", "under the apache license 2 0"),
    Licence("apache-2", "licensed under the apache 2 0 license", "under the apache 2 0 license"),
    Licence("bsd", "redistribution and use in source and binary forms with or without modification are permitted"
            " provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Licence("gpl", "licensed under the gnu general public license version 3", "under the gnu general public license"),
    Licence("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as"
            " published by the free software foundation", "under the terms of the gnu general public license"),
    Licence("gpl", "licensed under gpl v3", "under gpl"),
    Licence("gpl", "licensed under the gpl v3", "under the gpl"),
    Licence("lgpl", "licensed under the gnu lesser general public license version 3",
            "under the gnu lesser general public license"),
    Licence("lgpl", "licensed under lgpl v3", "under lgpl"),
    Licence("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
            "terms of the mozilla public license"),
    Licence("cc-by", "licensed under a creative commons attribution 4 0 international license",
            "under a creative commons attribution 4 0"),
    Licence("cc-by", "licensed under a creative commons attribution 3 0 unported license",
            "under a creative commons attribution 3 0"),
    Licence("cc-by", "licensed under cc by 4 0", "under cc by 4 0"),
    Licence("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
            "under a creative commons attribution sharealike"),
    Licence("cc-by-sa", "licensed under cc by sa 4 0", "under cc by sa"),
    Licence("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
            "under a creative commons attribution noncommercial"),
]

#: Every key phrase and outright phrase holds one of these, so texts without any hold no notice.
TELLING = "apache mit cc gnu gpl lgpl mozilla commons redistribution hereby".split()
#: How many places of a notice, those of its rarest words, choose candidates; more than half must agree.
RARE = 8


def _template_words() -> list[str]:
    texts = [*PHRASES, *[licence.notice for licence in LICENCES]]
    return sorted({w for text in texts for w in text.split()})


def _licence_words(documents: DataFrame) -> DataFrame:
    """Each document's n_words, the licence words it holds and, where a telling one is among them, all their places."""
    words = split_words(ascii_lower(whole_text(F.col("text"))), SEPARATORS)
    known = F.array(*map(F.lit, _template_words()))

    def present(found: Column) -> Column:
        return F.struct(found.alias("words"), F.array_intersect(found, known).alias("present"))

    def places(x: Column) -> Column:
        located = F.filter(
            F.transform(x["words"], lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
            lambda place: place["word"].isin(_template_words()),
        )
        empty = F.array().cast("array<struct<at:int,word:string>>")
        return F.struct(
            F.size(x["words"]).cast("long").alias("n_words"),
            x["present"].alias("present"),
            F.when(F.arrays_overlap(x["present"], F.array(*map(F.lit, TELLING))), located).otherwise(empty).alias("places"),
        )

    return documents.select("doc_id", let(let(words, present), places).alias("found")).select("doc_id", "found.*")


def _phrase_starts(places: Column, phrase: str) -> Column:
    """Where the phrase's words stand one after the other; `places` is in text order."""
    words = phrase.split()
    starts = F.filter(
        F.transform(places, lambda x, i: F.struct(x["at"].alias("at"), i.alias("i"))),
        lambda x: reduce(
            and_,
            [
                (F.get(places, x["i"] + k)["word"] == w).eqNullSafe(True)
                & (F.get(places, x["i"] + k)["at"] == x["at"] + k).eqNullSafe(True)
                for k, w in enumerate(words)
            ],
        ),
    )
    return F.transform(starts, lambda x: x["at"].cast("long"))


def _index(found: DataFrame) -> DataFrame:
    """A row for each word of each notice: its place, and whether it is one of the rarest or in the key phrase.

    How rare a word is comes from all documents. Its size depends on the notices alone.
    """
    rows = []
    for number, licence in enumerate(LICENCES):
        words, key = licence.notice.split(), licence.key_phrase.split()
        first = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        rows += [(w, number, licence.label, i, first <= i < first + len(key)) for i, w in enumerate(words)]
    notices = found.sparkSession.createDataFrame(rows, "word string, notice int, label string, position int, in_key boolean")
    holders = found.select(F.explode("present").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarest = Window.partitionBy("notice").orderBy(F.coalesce("holders", F.lit(0)), "word", "position")
    whole = Window.partitionBy("notice")
    return notices.join(F.broadcast(holders), "word", "left").select(
        "word", "notice", "label", "position", "in_key",
        (F.row_number().over(rarest) <= RARE).alias("rare"),
        F.count(F.lit(1)).over(whole).alias("notice_words"),
        F.count_if("in_key").over(whole).alias("key_words"),
    )


def _aligned_notices(found: DataFrame) -> DataFrame:
    """Per row: the licences of notices that stand in it, with the largest share of such a notice's words."""
    words = found.where(F.size("places") > 0).select("row", F.explode("places").alias("x")).select("row", "x.*")
    starts = words.join(F.broadcast(_index(found)), "word").groupBy(
        "row", "notice", "label", "notice_words", "key_words", (F.col("at") - F.col("position")).alias("start")
    ).agg(F.count_if("rare").alias("rare"), F.count_if("in_key").alias("in_key"), F.count(F.lit(1)).alias("words"))
    candidates = starts.where(F.col("rare") * 2 > F.least("notice_words", F.lit(RARE)))
    standing = candidates.where(F.col("in_key") == F.col("key_words"))
    best = standing.groupBy("row", "label").agg(F.max(F.col("words") / F.col("notice_words")).alias("share"))
    return best.groupBy("row").agg(F.collect_list(F.struct("label", "share")).alias("aligned"))


def licence_scan(documents: DataFrame) -> DataFrame:
    """The licences each document names, with the places of the phrases that name them outright.

    Returns doc_id, n_words, n_base (places of outright phrases), first_word and
    last_word (the smallest and largest of them, NULL if none), base_labels,
    labels (those and the notices found by alignment; distinct, sorted, joined by
    commas) and score: 1 for an outright phrase, else the best share of a notice
    that lines up, else 0. NULL and empty texts have no words.
    """
    found = _licence_words(documents).withColumn("row", F.monotonically_increasing_id())
    found, _ = stored(found, "licence-words")

    def of_row(places: Column) -> Column:
        starts = {phrase: _phrase_starts(places, phrase) for phrase in PHRASES}
        named = [F.when(F.size(s) > 0, F.lit(PHRASES[p])) for p, s in starts.items()]
        return F.struct(
            F.flatten(F.array(*starts.values())).alias("starts"),
            F.array_compact(F.array(*named)).alias("named"),
        )

    marked = found.where(F.size("places") > 0).select("row", of_row(F.col("places")).alias("m")).select("row", "m.*")
    marked = marked.join(_aligned_notices(found), "row", "left")
    none = F.array().cast("array<string>")
    labels = F.array_sort(F.array_union("named", F.coalesce(F.transform("aligned", lambda x: x["label"]), none)))
    best = F.coalesce(F.array_max(F.transform("aligned", lambda x: x["share"])), F.lit(0.0))
    marked = marked.select(
        "row",
        F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").alias("first_word"),
        F.array_max("starts").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("named")), ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.size("named") > 0, 1.0).otherwise(best).alias("score"),
    )
    return found.join(marked, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")],
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
