"""URL filtering: host and path rules first, a character model for all that no rule covers.

Two Markov models over characters, one of accepted and one of rejected URLs,
are counted with contexts of two, one and no characters; each context leans on
the next shorter one as far as it was rarely seen. A URL is judged by the
difference of its log-likelihoods per character against a threshold calibrated
on the labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.text import ascii_lower, count_of, let, whole_text

#: Characters told apart by the models; all others share one more class, which also stands before the start.
LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789/.-_:?=&%#+~"
CLASSES = len(LETTERS) + 1
#: How many sightings of a context weigh as much as the shorter context.
LEAN = 5.0
#: Steps per unit of the score at which thresholds are tried.
STEPS = 50


@dataclass(frozen=True)
class UrlRule:
    """`verdict` (allow or block) for a host with all its subdomains, where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path as it stands; both empty for NULL or where `://` is missing."""
    url = whole_text(url)
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return ascii_lower(host), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[UrlRule]) -> tuple[Column, Column]:
    """The longest fitting rule's text and verdict, NULL where none fits."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = rule.fits(host, path)
        text = F.when(fits, rule.host + rule.path).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def _triples(url: Column) -> Column:
    """Each character with the two before it, as one number: the classes are its digits."""
    letters = F.filter(F.split(ascii_lower(whole_text(url)), ""), lambda c: c != "")
    return let(
        F.transform(letters, lambda c: F.instr(F.lit(LETTERS), c)),
        lambda x: F.transform(
            x, lambda c, i: (F.coalesce(F.get(x, i - 2), F.lit(0)) * CLASSES + F.coalesce(F.get(x, i - 1), F.lit(0))) * CLASSES + c
        ),
    )


def _log_likelihoods(counts: dict[int, int]) -> list[float]:
    """log P(character | two before it) for every triple, each context smoothed by the next shorter one."""
    pairs, singles = [0] * CLASSES**2, [0] * CLASSES
    for triple, n in counts.items():
        pairs[triple % CLASSES**2] += n
        singles[triple % CLASSES] += n

    def smoothed(seen: list[int], shorter: list[float]) -> list[float]:
        total = sum(seen)
        return [(n + LEAN * p) / (total + LEAN) for n, p in zip(seen, shorter)]

    base = smoothed(singles, [1 / CLASSES] * CLASSES)
    after_one = [smoothed(pairs[c * CLASSES : (c + 1) * CLASSES], base) for c in range(CLASSES)]
    return [
        log(p)
        for context in range(CLASSES**2)
        for p in smoothed([counts.get(context * CLASSES + c, 0) for c in range(CLASSES)], after_one[context % CLASSES])
    ]


@dataclass(frozen=True)
class UrlModel:
    """Log-likelihood differences of all triples (accepted minus rejected), and the least score to accept."""

    differences: str
    threshold: float

    def score(self, url: Column) -> Column:
        """Mean difference per character; 0 for an empty URL."""
        table = F.split(F.lit(self.differences), ",").cast("array<float>")
        return let(
            _triples(url),
            lambda x: F.aggregate(x, F.lit(0.0), lambda acc, t: acc + F.get(table, t)) / F.greatest(F.size(x), F.lit(1)),
        )


def fit_url_model(labelled: DataFrame) -> UrlModel:
    """Count both models over all labelled URLs (url, accepted) and calibrate the threshold on them.

    The threshold is where accepted and rejected URLs are told apart best, each
    side counting as one half. If either side is missing, every URL is accepted.
    """
    labelled = labelled.where(F.col("accepted").isNotNull())
    triples = labelled.select("accepted", F.explode(_triples(F.col("url"))).alias("triple")).groupBy("triple").agg(
        count_of(F.col("accepted")).alias("accepted"), count_of(~F.col("accepted")).alias("rejected")
    )
    rows = triples.collect()  # at most CLASSES cubed
    accepted, rejected = ({r["triple"]: r[side] for r in rows if r[side]} for side in ("accepted", "rejected"))
    if not accepted or not rejected:
        return UrlModel("0", float("-inf"))
    pairs = zip(_log_likelihoods(accepted), _log_likelihoods(rejected))
    model = UrlModel(",".join(f"{a - r:.3f}" for a, r in pairs), 0.0)
    steps = labelled.select("accepted", F.floor(model.score(F.col("url")) * STEPS).alias("step")).groupBy("step").agg(
        count_of(F.col("accepted")).alias("accepted"), count_of(~F.col("accepted")).alias("rejected")
    ).orderBy("step").collect()  # scores are bounded, so the steps are too
    totals = {side: max(sum(r[side] for r in steps), 1) for side in ("accepted", "rejected")}
    best, told = (0.0, steps[0]["step"]), 0.0
    for row, following in zip(steps, [*steps[1:], steps[-1]]):  # refuse everything up to and including this step
        told += row["rejected"] / totals["rejected"] - row["accepted"] / totals["accepted"]
        best = max(best, (told, (row["step"] + 1 + max(following["step"], row["step"] + 1)) / 2))
    return UrlModel(model.differences, best[1] / STEPS)


def judged_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """`pages` (page_id, url) with host, path, the rule that decides, score and verdict.

    The URLs that rules decide are the labelled examples from which the models
    learn what to make of the others. A NULL or empty URL is blocked.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    ruled = parsed.select("*", rule.alias("rule"), verdict.alias("ruled"))
    model = fit_url_model(ruled.select("url", (F.col("ruled") == "allow").alias("accepted")))
    judged = F.when((whole_text(F.col("url")) != "") & (F.col("score") >= model.threshold), "allow").otherwise("block")
    return ruled.withColumn("score", model.score(F.col("url"))).withColumn("verdict", F.coalesce("ruled", judged)).drop("ruled")
