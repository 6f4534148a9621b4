"""Secrets in text: known formats, and random-looking strings told from ordinary identifiers.

Two character Markov models, one of random strings and one of identifiers, are
learned from labelled samples. A string counts as a secret where the random
model explains it clearly better (log-likelihood ratio).
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.text import count_of, let, whole_text
from tavola.workspace import stored

#: Formats with a pattern of their own, in the order in which spans are listed: pattern, the group
#: that holds the secret, and its least length.
FORMATS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: The kind of span that the Markov models add, and the strings they judge.
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

#: Characters told apart by the models; all others share one more class.
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CLASSES = len(LETTERS) + 1
#: How many sightings of a character weigh as much as the frequencies of single characters.
LEAN = 5.0
#: Least log-likelihood ratio of a secret: in all, and for each pair of characters.
LEAST_RATIO = 8.0
LEAST_RATIO_PER_PAIR = 0.3


def _found(text: Column, kind: str, pattern: str, group: int) -> Column:
    """All matches from left to right, each with the length of the gap before it."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def with_gaps(found: Column) -> Column:
        gaps = F.when(F.size(found) > 0, F.split(text, pattern, -1))
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
        return let(
            F.struct(gaps.alias("gaps"), F.when(F.size(found) > 0, values).alias("values")),
            lambda x: F.transform(
                found,
                lambda m, i: F.struct(
                    F.lit(kind).alias("kind"), i.alias("i"), F.length(F.get(x["gaps"], i)).cast("long").alias("gap"),
                    F.length(m).cast("long").alias("size"), F.get(x["values"], i).alias("value"),
                ),
            ),
        )

    return let(matches, with_gaps)


def _spans(documents: DataFrame) -> DataFrame:
    """One row per match of a format or candidate: row, kind, start, end, value."""
    by_place = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.col("size")).over(by_place)
    found = documents.where(F.size("matches") > 0).select("row", F.explode("matches").alias("m")).select("row", "m.*")
    found = found.select("row", "kind", (end - F.col("size")).alias("start"), end.alias("end"), "value")
    long_enough = F.lit(False)
    for kind, (_, _, least) in FORMATS.items():
        long_enough |= (F.col("kind") == kind) & (F.length("value") >= least)
    return found.where(long_enough | (F.col("kind") == RANDOM))


def _pairs(value: Column) -> Column:
    """The classes of neighbouring characters, as one number each."""
    classes = F.transform(F.split(value, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(LETTERS), c)))
    return let(
        F.filter(classes, lambda c: c.isNotNull()),
        lambda x: F.transform(F.slice(x, 2, F.greatest(F.size(x) - 1, F.lit(0))), lambda c, i: F.get(x, i) * CLASSES + c),
    )


def pair_ratios(samples: DataFrame) -> list[float]:
    """log P(next | character) under the random model minus that under the identifier model.

    samples: value and `is_random`. Each distinct string counts once, and each of its
    pairs once, however many documents hold it: a leaked key doesn't become ordinary by
    being copied. A character rarely seen leans on how common the next one is by itself.
    Without samples of both kinds every ratio is 0.
    """
    counts = samples.distinct().select("is_random", F.explode(F.array_distinct(_pairs(F.col("value")))).alias("pair")).groupBy("pair").agg(
        count_of(F.col("is_random")).alias("random"), count_of(~F.col("is_random")).alias("ordinary")
    )
    seen = {r["pair"]: (r["random"], r["ordinary"]) for r in counts.collect()}  # at most CLASSES squared
    models = []
    for side in (0, 1):
        # The strings to judge are among the ordinary samples: one sighting less, so none vouches for itself.
        pairs = [max(seen.get(p, (0, 0))[side] - side, 0) for p in range(CLASSES**2)]
        if not any(pairs):
            return [0.0] * CLASSES**2
        single = [(sum(pairs[c::CLASSES]) + 1) / (sum(pairs) + CLASSES) for c in range(CLASSES)]
        totals = [sum(pairs[c * CLASSES : (c + 1) * CLASSES]) for c in range(CLASSES)]
        models.append([
            log((n + LEAN * single[p % CLASSES]) / (totals[p // CLASSES] + LEAN)) for p, n in enumerate(pairs)
        ])
    return [r - o for r, o in zip(*models)]


def _looks_random(value: Column, ratios: list[float]) -> Column:
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    pairs = _pairs(value)
    total = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + F.get(table, p))
    return let(total, lambda t: (t >= LEAST_RATIO) & (t >= LEAST_RATIO_PER_PAIR * (F.length(value) - 1)))


def secret_spans(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents numbered by `row`, and the secrets in them: row, kind, start, end (code points), value.

    The strings found by format are the samples of random strings; other long
    strings are those of identifiers. A random-looking string is added where it
    touches no format's span. NULL and empty texts have no secrets.
    """
    text = whole_text(F.col("text"))
    searched = {**{k: (p, g) for k, (p, g, _) in FORMATS.items()}, RANDOM: (CANDIDATE, 0)}
    matches = F.flatten(F.array(*[_found(text, kind, p, g) for kind, (p, g) in searched.items()]))
    numbered, _ = stored(
        documents.select("doc_id", F.monotonically_increasing_id().alias("row"), matches.alias("matches")), "matches"
    )
    known = F.col("kind") != RANDOM
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy("start", "end").rowsBetween(1, Window.unboundedFollowing)
    touched = F.coalesce(F.max(F.when(known, F.col("end"))).over(before) > F.col("start"), F.lit(False)) | F.coalesce(
        F.min(F.when(known, F.col("start"))).over(after) < F.col("end"), F.lit(False)
    )
    spans, _ = stored(_spans(numbered).withColumn("touched", touched).where(known | ~F.col("touched")), "spans")
    ratios = pair_ratios(spans.select("value", known.alias("is_random")))
    return numbered.select("doc_id", "row"), spans.where(known | _looks_random(F.col("value"), ratios)).drop("touched")


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def secret_digests(documents: DataFrame) -> DataFrame:
    """Per document: how many secrets of each format, a checksum of their places, and all places.

    A place reads kind:start:end; places are ordered by start, then kind.
    """
    rows, spans = secret_spans(documents)
    order = F.array_position(F.array(*[F.lit(k) for k in (*FORMATS, RANDOM)]), F.col("kind"))
    places = spans.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "end", "kind"))).alias("all")
    )

    def joined(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    found = F.coalesce(F.col("all"), F.array().cast(places.schema["all"].dataType))
    counts = [F.size(F.filter(found, _of_kind(k))).cast("long").alias(f"n_{k}") for k in FORMATS]
    return rows.join(places, "row", "left").select(
        "doc_id", *counts,
        F.sha2(joined(F.filter(found, lambda x: x["kind"] != RANDOM)), 256).alias("base_sha256"),
        joined(found).alias("spans"),
    )
