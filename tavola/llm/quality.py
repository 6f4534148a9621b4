"""Quality rules: text statistics, and readable rejection rules learned from labelled documents."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.text import WHITE_SPACE, count_of, let, split_words, whole_text
from tavola.workspace import remove_stored, stored

#: Words of a window whose repetition counts.
WINDOW = 3
#: Labelled documents that learning reads at most, in expectation.
TRAINING_ROWS = 50_000
#: Thresholds tried per statistic.
CUTS = 32
#: A rule has at most so many conditions, and must be right this often on documents it wasn't grown on.
CONDITIONS = 3
PRECISION = 0.95


def measures(counts: Column) -> dict[str, Column]:
    """What the rules may look at, worked out from a text's statistics."""

    def share(part: str, whole: str) -> Column:
        return counts[part] / F.greatest(counts[whole], F.lit(1))

    return {
        "words": counts["n_words"].cast("double"),
        "word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "exclamation_share": share("n_exclamations", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
    }


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window found at least twice in the text, the first place included."""
    last = F.size(words) - WINDOW
    hashes = F.when(
        last >= 1,
        F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(places: Column) -> Column:
        """Words in any of the windows that start at the ascending places."""
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            places,
            start,
            lambda acc, p: F.struct((acc["n"] + p + WINDOW - F.greatest(p, acc["end"])).alias("n"), (p + WINDOW).alias("end")),
            lambda acc: acc["n"],
        )

    def repeated(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        twins = let(
            ordered,
            lambda o: F.filter(
                o,
                lambda x, i: (x["hash"] == F.get(o, i - 1)["hash"]) | (x["hash"] == F.get(o, i + 1)["hash"]),
            ),
        )
        places = F.sort_array(F.transform(twins, lambda x: x["at"]))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(places))

    return let(hashes, repeated)


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole text; NULL counts as empty.

    n_words, word_chars (code points in words), n_symbols, n_exclamations,
    n_capitals, n_lines (lines with a word), n_dup_lines (of those, lines equal
    to an earlier one) and n_repeat_words (words in repeated three-word windows).
    """
    text = whole_text(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_exclamations": F.length(F.regexp_replace(text, "[^!]+", "")),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
    }
    of_lines = let(lines, lambda found: F.struct(
        F.size(found).alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines")
    ))
    of_words = let(split_words(text, WHITE_SPACE), lambda words: F.struct(
        F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
        _repeated_words(words).alias("n_repeat_words"),
    ))
    return F.struct(
        *[c.cast("long").alias(n) for n, c in counts.items()],
        *[of_lines[n].cast("long").alias(n) for n in ("n_lines", "n_dup_lines")],
        *[of_words[n].cast("long").alias(n) for n in ("n_words", "word_chars", "n_repeat_words")],
    )


@dataclass(frozen=True)
class Condition:
    """`measure` above (or, if not `above`, at most) `cut`."""

    measure: str
    above: bool
    cut: float

    def column(self, counts: Column) -> Column:
        value = measures(counts)[self.measure]
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


def _all(rule: Rule, counts: Column | None = None) -> Column:
    counts = F.col("counts") if counts is None else counts
    return reduce(and_, [c.column(counts) for c in rule], F.lit(True))


def base_failed(counts: Column) -> Column:
    """Fewer than 50 words, or over half of them in repeated windows."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def verdict(counts: Column, rules: list[Rule]) -> Column:
    """A struct: base_failed, the first learned rule that the text meets (in words, else NULL), and kept."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(_all(rule, counts), " and ".join(map(str, rule))).otherwise(found)
    met = let(F.struct(base_failed(counts).alias("failed"), found.alias("rule")), lambda x: F.struct(
        x["failed"].alias("base_failed"), x["rule"].alias("rule"), (~x["failed"] & x["rule"].isNull()).alias("kept")
    ))
    return met


def _gain(good: float, bad: float, before: float) -> float:
    """FOIL's gain: rejected documents times what the rule's purity improves, in bits."""
    return bad * (log2(bad / (bad + good)) - before) if bad else 0.0


def _place(value: Column, cuts: list[float]) -> Column:
    """How many of the ascending cuts lie below the value."""
    return F.size(F.filter(F.lit(cuts), lambda cut: cut < value))


def _safest(equal: dict[tuple[str, bool], list[float]], cuts: dict[str, list[float]]) -> Condition:
    """Of equally good cuts, the middle one of the measure that leaves the labels furthest apart.

    A gap counts as a share of all that the measure's cuts span, so that measures compare.
    """

    def gap(option: tuple[str, bool]) -> float:
        found, span = equal[option], cuts[option[0]][-1] - cuts[option[0]][0]
        return (found[-1] - found[0]) / span if span else 0.0

    measure, above = max(equal, key=gap)
    found = equal[measure, above]
    return Condition(measure, above, found[(len(found) - above) // 2])


def _grown(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    """Add the condition of highest gain until the rule is pure or nothing helps."""
    rule: Rule = ()
    while len(rule) < CONDITIONS:
        # One pass counts both labels between neighbouring cuts of every measure.
        places = [F.struct(F.lit(m).alias("measure"), _place(measures(F.col("counts"))[m], c).alias("place")) for m, c in cuts.items()]
        table = rows.where(_all(rule)).select("bad", F.explode(F.array(*places)).alias("at")).groupBy("at.measure", "at.place")
        counts: dict[str, dict[int, tuple[int, int]]] = {m: {} for m in cuts}
        for r in table.agg(count_of(F.col("bad")).alias("bad"), count_of(~F.col("bad")).alias("good")).collect():
            counts[r["measure"]][r["place"]] = (r["bad"], r["good"])
        bad, good = (sum(c[i] for c in next(iter(counts.values())).values()) for i in (0, 1))
        if not bad or not good:
            break
        before, gains = log2(bad / (bad + good)), {}
        for measure, by_place in counts.items():
            low_bad = low_good = 0
            for i, cut in enumerate(cuts[measure]):
                low_bad, low_good = low_bad + by_place.get(i, (0, 0))[0], low_good + by_place.get(i, (0, 0))[1]
                for above, b, g in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                    gains.setdefault(_gain(g, b, before), {}).setdefault((measure, above), []).append(cut)
        if max(gains) <= 0:
            break
        rule = (*rule, _safest(gains[max(gains)], cuts))
    return rule


def _pruned(rows: DataFrame, rule: Rule) -> tuple[Rule, float, int]:
    """The rule cut to its best beginning on documents that it wasn't grown on, with its precision and catch there."""
    if not rule:
        return rule, 0.0, 0
    starts = [rule[: i + 1] for i in range(len(rule))]
    sums = rows.agg(*[count_of(_all(s) & (F.col("bad") == b)) for s in starts for b in (True, False)]).first()
    scored = [(s, bad / max(bad + good, 1), bad) for s, bad, good in zip(starts, sums[::2], sums[1::2])]
    return max(scored, key=lambda x: (x[1] * x[2] / (x[2] + 1), -len(x[0])))


def learn_rules(documents: DataFrame, labels: DataFrame) -> list[Rule]:
    """An ordered list of rejection rules from documents whose label says `quality` 0 (reject) or 1.

    Sequential covering: grow a rule on two thirds of the documents, prune it on
    the rest, set aside what it covers, and go on while rules stay precise.
    Learning reads about TRAINING_ROWS labelled documents, chosen by hash, and
    leaves out those that the fixed rules reject anyway. Without documents of
    both labels there are no rules.
    """
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, TRAINING_ROWS / max(known.count(), 1))
    draw = F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(1_000_000))
    chosen = F.broadcast(known.where(draw < int(1_000_000 * share)))
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").select(
        text_statistics(F.col("text")).alias("counts"),
        (F.col("quality") == 0).alias("bad"),
        (F.pmod(F.xxhash64(F.lit("grow"), "doc_id"), F.lit(3)) > 0).alias("grow"),
    )
    rows, folder = stored(rows, "statistics")
    rows = rows.where(~base_failed(F.col("counts"))).persist()
    rules: list[Rule] = []
    if not rows.where("bad").isEmpty():
        points = [i / (CUTS + 1) for i in range(1, CUTS + 1)]
        values = measures(F.col("counts"))
        quantiles = rows.where("bad").agg(*[F.percentile_approx(c, points, 1000).alias(m) for m, c in values.items()]).first()
        # Half the lowest value leaves a margin on either side where a measure parts the labels cleanly.
        cuts = {m: sorted({0.0, quantiles[m][0] / 2, *quantiles[m]}) for m in values}
        left = rows
        while True:
            rule, precision, caught = _pruned(left.where(~F.col("grow")), _grown(left.where("grow"), cuts))
            if precision < PRECISION or not caught:
                break
            rules.append(rule)
            left = left.where(~_all(rule))
    rows.unpersist()
    remove_stored(documents.sparkSession, folder)
    return rules


def judged(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Each document's doc_id, statistics, base_failed, rule and kept."""
    both = let(text_statistics(F.col("text")), lambda c: F.struct(c.alias("counts"), verdict(c, rules).alias("verdict")))
    return documents.select("doc_id", both.alias("found")).select("doc_id", "found.counts.*", "found.verdict.*")


def good_documents(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that both the fixed and the learned rules keep, unchanged."""
    return documents.where(let(text_statistics(F.col("text")), lambda c: verdict(c, rules))["kept"])
