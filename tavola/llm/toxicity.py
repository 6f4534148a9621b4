"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

There are no trusted clean examples, so the risk of calling a text clean is
estimated from unlabelled text minus the share that toxic text has in it, and
kept from going below zero (non-negative positive-unlabelled learning,
Kiryo et al. 2017).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that training reads at most, in expectation: toxic examples and unlabelled texts.
TOXIC_SAMPLE = 4_000
UNLABELLED_SAMPLE = 12_000
#: Words the model may use, and how far (in standard errors) a word must lean to toxic text.
VOCABULARY = 400
LEAN = 4.0

WORDS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over which of its words a text holds."""

    bias: float = -10.0
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        found = self.weights.keys() & set(WORDS.findall((text or "").lower()))
        return float(1 / (1 + np.exp(-self.bias - sum(self.weights[w] for w in sorted(found)))))


def _sampled(key: Column, rows: int, wanted: int) -> Column:
    """Keep about `wanted` of `rows` rows, the same ones every time."""
    return F.pmod(F.xxhash64(key), F.lit(1_000_000)) < F.lit(int(1_000_000 * min(1.0, wanted / max(rows, 1))))


def _word_lists(sample: DataFrame) -> DataFrame:
    """Each sampled text's distinct words."""

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(set(WORDS.findall((t or "").lower()))))

    return sample.select("toxic", distinct_words("text").alias("words"))


def leaning_words(lists: DataFrame, toxic_rows: int, other_rows: int) -> list[str]:
    """The words that toxic texts hold clearly more often than unlabelled ones, strongest first."""
    counts = lists.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum(F.when(F.col("toxic"), 1).otherwise(0)).alias("p"), F.sum(F.when(F.col("toxic"), 0).otherwise(1)).alias("u")
    )
    share = (F.col("p") + F.col("u") + 1) / (toxic_rows + other_rows + 2)
    error = F.sqrt(share * (1 - share) * (1 / max(toxic_rows, 1) + 1 / max(other_rows, 1)))
    lean = (F.col("p") / max(toxic_rows, 1) - F.col("u") / max(other_rows, 1)) / error
    rows = counts.where((F.col("p") >= 3) & (lean > LEAN)).orderBy(lean.desc(), "word").limit(VOCABULARY)
    return [row["word"] for row in rows.collect()]


def fit_weights(held: np.ndarray, toxic: np.ndarray, prior: float, steps: int = 200) -> np.ndarray:
    """Minimise the non-negative PU risk of a logistic model by Adam; the last weight is the bias.

    held: one row per text, 1 where it holds a word; toxic: which rows are confirmed.
    """
    inputs = np.hstack([held, np.ones((len(held), 1), np.float32)])
    toxic_rows, other_rows = inputs[toxic], inputs[~toxic]
    weights = np.zeros(inputs.shape[1], np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    decay = np.full_like(weights, 1e-4)
    decay[-1] = 0

    def sigmoid(z):
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    for step in range(1, steps + 1):
        p, u = toxic_rows @ weights, other_rows @ weights  # all in 32 bits: no copies of the inputs
        called_clean = toxic_rows.T @ (sigmoid(p) - 1) / len(p)  # gradient of the loss for missing toxic text
        false_alarm = other_rows.T @ sigmoid(u) / len(u) - prior * (toxic_rows.T @ sigmoid(p)) / len(p)
        clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        gradient = (prior * called_clean + false_alarm if clean_risk >= 0 else -false_alarm) + decay * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        step_size = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights -= step_size.astype(np.float32)
    return weights


def fit_toxicity(documents: DataFrame, toxic_ids: DataFrame, prior: float) -> ToxicityModel:
    """Train on the documents named in `toxic_ids` (doc_id) and on unlabelled documents.

    prior: the share of toxic text among all text. Training reads a bounded
    sample, about TOXIC_SAMPLE and UNLABELLED_SAMPLE rows chosen by hash. With
    no toxic example, or no word that tells, every text scores close to 0.
    """
    chosen = toxic_ids.where(F.col("doc_id").isNotNull()).distinct()
    chosen = chosen.where(_sampled(F.col("doc_id"), chosen.count(), TOXIC_SAMPLE)).withColumn("toxic", F.lit(True))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
    wanted = F.col("toxic") | _sampled(F.concat_ws(":", F.lit("unlabelled"), "doc_id"), documents.count(), UNLABELLED_SAMPLE)
    lists = _word_lists(rows.where(wanted).select(F.coalesce("toxic", F.lit(False)).alias("toxic"), "text")).persist()
    sizes = {row["toxic"]: row["count"] for row in lists.groupBy("toxic").count().collect()}
    words = leaning_words(lists, sizes.get(True, 0), sizes.get(False, 0)) if len(sizes) == 2 else []
    if not words:
        lists.unpersist()
        return ToxicityModel()
    place = {w: i for i, w in enumerate(words)}
    known = lists.select("toxic", F.array_intersect("words", F.lit(words)).alias("words")).collect()
    lists.unpersist()
    held = np.zeros((len(known), len(words)), np.float32)
    for i, row in enumerate(known):
        held[i, [place[w] for w in row["words"]]] = 1
    weights = fit_weights(held, np.array([row["toxic"] for row in known]), min(max(prior, 0.001), 0.999))
    return ToxicityModel(float(weights[-1]), dict(zip(words, map(float, weights))))


def toxicity_scores(text: Column, model: ToxicityModel) -> Column:
    """Each whole text's score from 0 to 1; NULL and empty texts hold no word and score lowest."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
