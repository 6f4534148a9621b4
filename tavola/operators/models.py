"""Small learned models over the snapshot: rating text from rating, and missing price ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.operators.joins import size_checked
from tavola.operators.snapshot import pick_first
from tavola.workspace import cut_lineage


def _majority(rows: DataFrame, keys: list[str], label: str, out: str) -> DataFrame:
    """The most frequent `label` per key (ties: smallest label), as column `out`."""
    counts = rows.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("_n"))
    top = pick_first(counts, keys, [F.col("_n").desc(), F.col(label).asc()])
    return top.select(*keys, F.col(label).alias(out))


def _in_scale(c: str) -> F.Column:
    r = F.col(c)
    return r.isNotNull() & ~F.isnan(r) & (r >= 0) & (r <= 5)


def fit_rating_text(sightings: DataFrame) -> dict[str, DataFrame]:
    """Learn rating → text as majority votes: by exact rating, by rating to one decimal, and overall.

    The model is three small tables; the exact table has one row per distinct
    stored rating, so it stays small whatever the data volume.
    """
    train = sightings.where(F.col("rating_text").isNotNull() & _in_scale("aggregate_rating")).select(
        "aggregate_rating",
        F.round(F.col("aggregate_rating").cast("double"), 1).alias("_r1"),
        "rating_text",
    )
    # One pass over the sightings builds the (rating, text) counts; the three
    # small model tables are derived from that materialised table.
    counts = cut_lineage(
        train.groupBy("aggregate_rating", "_r1", "rating_text").agg(F.count(F.lit(1)).alias("_w"))
    )
    exact = cut_lineage(_weighted_majority(counts, ["aggregate_rating"], "_p_exact"))
    coarse = cut_lineage(_weighted_majority(counts, ["_r1"], "_p_coarse"))
    overall = cut_lineage(_weighted_majority(counts.withColumn("_all", F.lit(1)), ["_all"], "_p_all"))
    return {"exact": exact, "coarse": coarse, "overall": overall}


def _weighted_majority(counts: DataFrame, keys: list[str], out: str) -> DataFrame:
    """The text with the largest summed count per key (ties: smallest text)."""
    sums = counts.groupBy(*keys, "rating_text").agg(F.sum("_w").alias("_n"))
    top = pick_first(sums, keys, [F.col("_n").desc(), F.col("rating_text").asc()])
    return top.select(*keys, F.col("rating_text").alias(out))


def rating_text_model(summary: DataFrame, sightings: DataFrame) -> DataFrame:
    """Predict each summary restaurant's rating text from its rating and flag disagreements."""
    model = fit_rating_text(sightings)
    rows = summary.where(_in_scale("aggregate_rating")).select(
        "restaurant_id",
        "aggregate_rating",
        "rating_text",
        F.round(F.col("aggregate_rating").cast("double"), 1).alias("_r1"),
        F.lit(1).alias("_all"),
    )
    rows = rows.join(size_checked(model["exact"]), "aggregate_rating", "left")
    rows = rows.join(size_checked(model["coarse"]), "_r1", "left")
    rows = rows.join(F.broadcast(model["overall"]), "_all", "left")
    predicted = F.coalesce("_p_exact", "_p_coarse", "_p_all")
    return rows.select(
        "restaurant_id",
        "aggregate_rating",
        "rating_text",
        predicted.alias("predicted_text"),
        (predicted == F.col("rating_text")).alias("agrees"),
    )


def price_range_imputation(summary: DataFrame, seed: int = 7, max_depth: int = 10) -> DataFrame:
    """Fill missing price ranges with a decision tree on cost, currency and country.

    The tree is fitted on 80% of the labelled rows and checked on the other 20%
    against the baseline of each currency's most frequent price range; if it does
    not beat the baseline there, the baseline itself is used.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    cost = F.col("average_cost_for_two")
    # Materialised once: fitting, checking and predicting all read this small
    # table instead of recomputing the summary each time.
    base = summary.select(
        "restaurant_id",
        "price_range",
        F.coalesce(F.col("currency"), F.lit("")).alias("currency"),
        F.coalesce(F.col("country_code").cast("string"), F.lit("")).alias("country_key"),
        F.when(cost.isNotNull() & ~F.isnan(cost), cost.cast("double")).otherwise(F.lit(-1.0)).alias("cost"),
    )
    base = cut_lineage(base)
    labelled = base.where(F.col("price_range").isNotNull() & (F.col("cost") > 0))
    train, held = labelled.randomSplit([0.8, 0.2], seed=seed)

    currency_ix = StringIndexer(inputCol="currency", outputCol="currency_ix", handleInvalid="keep")
    country_ix = StringIndexer(inputCol="country_key", outputCol="country_ix", handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=["cost", "currency_ix", "country_ix"], outputCol="features", handleInvalid="keep"
    )
    indexers = Pipeline(stages=[currency_ix, country_ix]).fit(train)
    categories = max(len(m.labels) for m in indexers.stages) + 2
    tree = DecisionTreeClassifier(
        labelCol="label",
        featuresCol="features",
        maxDepth=max_depth,
        maxBins=max(64, categories),
        seed=seed,
    )

    def prep(df: DataFrame) -> DataFrame:
        return assemble.transform(indexers.transform(df))

    fitted = tree.fit(prep(train.withColumn("label", F.col("price_range").cast("double"))))

    baseline = _majority(train, ["currency"], "price_range", "_p_base")
    overall = _majority(train.withColumn("_all", F.lit(1)), ["_all"], "price_range", "_p_all")

    def baseline_predict(df: DataFrame) -> DataFrame:
        out = df.join(size_checked(baseline), "currency", "left").withColumn("_all", F.lit(1))
        out = out.join(F.broadcast(overall), "_all", "left")
        return out.withColumn("_pred", F.coalesce("_p_base", "_p_all").cast("int"))

    def tree_predict(df: DataFrame) -> DataFrame:
        return fitted.transform(prep(df)).withColumn("_pred", F.col("prediction").cast("int"))

    held_tree = tree_predict(held).select(*base.columns, F.col("_pred").alias("_tree"))
    scores = (
        baseline_predict(held_tree)
        .agg(
            F.sum((F.col("_tree") == F.col("price_range")).cast("int")).alias("tree"),
            F.sum((F.col("_pred") == F.col("price_range")).cast("int")).alias("base"),
        )
        .first()
    )
    use_tree = (scores["tree"] or 0) >= (scores["base"] or 0)
    predicted = tree_predict(base) if use_tree else baseline_predict(base)
    return predicted.select(
        "restaurant_id",
        F.coalesce(F.col("price_range"), F.col("_pred")).cast("int").alias("price_range"),
        F.col("price_range").isNull().alias("imputed"),
    )
