"""The restaurant market over time, and who competes with whom in a city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions import cuisine_items
from tavola.operators.reports import strip_space, valid_rating
from tavola.operators.snapshot import country_join, pick_first, snapshot_order, valid_sightings
from tavola.schemas import BATCH_COLUMN, MISSING_TEXT
from tavola.workspace import cut_lineage

#: Ratings are added and taken away as multiples of this, so that running sums stay exact.
RATING_STEP = 2.0**-30
#: Neighbours kept for each restaurant.
NEIGHBOURS = 5
#: Menus of up to this many cuisine items are looked up by every set of their items.
MOST_ITEMS = 8


def market_history(sightings: DataFrame, countries: DataFrame) -> DataFrame:
    """Per month and country: restaurants known by the month's end, newcomers, mean rating and votes.

    Each restaurant counts with its preferred sighting so far. Only months in which a
    restaurant was seen change anything: there its new figures are added to its
    country and its former ones taken away from where it was. Running sums of these
    changes give every month, so no row per restaurant and month is made.
    """
    rows = valid_sightings(sightings)
    month = F.to_date(F.concat(F.substring(BATCH_COLUMN, 1, 6), F.lit("01")), "yyyyMMdd")
    order = snapshot_order(sightings.columns)
    monthly = country_join(pick_first(rows.withColumn("month", month), ["restaurant_id", "month"], order), countries)

    rated = valid_rating()
    state = F.struct(
        F.coalesce("country", F.lit(MISSING_TEXT)).alias("p_country_name"),
        F.coalesce("votes", F.lit(0)).cast("long").alias("votes"),
        rated.cast("long").alias("rated"),
        F.when(rated, F.round(F.col("aggregate_rating").cast("double") / RATING_STEP)).otherwise(0).cast("long").alias("rating"),
    )
    seen = Window.partitionBy("restaurant_id").orderBy("month")
    states = monthly.select("restaurant_id", "month", state.alias("now")).withColumn("before", F.lag("now").over(seen))

    def change(of: str, sign: int, new: Column) -> Column:
        counts = [(F.col(f"{of}.{c}") * sign).alias(c) for c in ("votes", "rated", "rating")]
        return F.struct(F.col(f"{of}.p_country_name"), F.lit(sign).cast("long").alias("restaurants"), new.alias("new_restaurants"), *counts)

    first = F.when(F.col("before").isNull(), 1).otherwise(0).cast("long")
    leaves = F.when(F.col("before").isNotNull(), change("before", -1, F.lit(0).cast("long")))
    changes = states.select("month", F.explode(F.array_compact(F.array(change("now", 1, first), leaves))).alias("c")).select("month", "c.*")
    sums = ["restaurants", "votes", "rated", "rating"]
    changes = cut_lineage(
        changes.groupBy("month", "p_country_name").agg(*[F.sum(c).alias(c) for c in [*sums, "new_restaurants"]])
    )

    last = F.lit(changes.agg(F.max("month")).first()[0]).cast("date")
    by_country = Window.partitionBy("p_country_name").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_country), -1), last)
    running = changes.select(
        "p_country_name", "new_restaurants", F.col("month").alias("since"), until.alias("until"),
        *[F.sum(c).over(by_country).alias(c) for c in sums],
    )
    months = running.where("restaurants > 0").withColumn("month", F.explode(F.expr("sequence(since, until, interval 1 month)")))
    return months.select(
        "month", "p_country_name", "restaurants",
        F.when(F.col("month") == F.col("since"), F.col("new_restaurants")).otherwise(0).cast("long").alias("new_restaurants"),
        F.when(F.col("rated") > 0, F.col("rating") * RATING_STEP / F.col("rated")).alias("mean_rating"),
        "votes",
    )


def _share(both: Column, a: Column, b: Column) -> Column:
    """The share of common items of two menus, from their numbers of items."""
    return both / (a + b - both)


def _sets(items: str) -> Column:
    """Every set of one or more of a menu's items."""
    none = F.array(F.array().cast("array<string>"))
    sets = F.aggregate(items, none, lambda found, item: F.concat(found, F.transform(found, lambda s: F.concat(s, F.array(item)))))
    return F.filter(sets, lambda s: F.size(s) > 0)


def _best_first() -> list[Column]:
    return [F.col("votes").desc_nulls_last(), F.col("restaurant_id")]


def _near_by_sets(foremost: DataFrame, k: int) -> DataFrame:
    """Menus of up to MOST_ITEMS items, and for each set of their items the k + 1 best restaurants that serve it."""
    few = foremost.where(F.size("items") <= MOST_ITEMS)
    serving = few.select("city", "votes", "restaurant_id", F.size("items").alias("size"), F.explode(_sets("items")).alias("set"))
    place = F.row_number().over(Window.partitionBy("city", "set").orderBy("size", *_best_first()))
    serving = serving.withColumn("place", place).where(F.col("place") <= k + 1)
    serving = serving.groupBy("city", "set").agg(F.collect_list(F.struct("size", "votes", "restaurant_id")).alias("best"))
    sets = few.where("place = 1").select("city", "items", F.explode(_sets("items")).alias("set"))
    met = sets.join(serving, ["city", "set"]).select("city", "items", F.size("set").alias("both"), "best")
    # Moved to their menus while still in lists, which are much smaller than a row for each restaurant.
    near = met.repartition("city", "items").select("city", "items", "both", F.explode("best").alias("other"))
    similarity = _share(F.col("both"), F.size("items"), F.col("other.size"))
    return near.select("city", "items", similarity.alias("similarity"), "other.votes", "other.restaurant_id")


def _near_long_menus(foremost: DataFrame) -> DataFrame:
    """Menus and restaurants with a common item where either menu has more than MOST_ITEMS: too many sets, but few such menus."""
    menus = foremost.where("place = 1").select("city", "items")
    long = menus.where(F.size("items") > MOST_ITEMS).select("city", F.col("items").alias("long"), F.explode("items").alias("item"))
    common = long.join(menus.select("city", "items", F.explode("items").alias("item")), ["city", "item"])
    common = common.groupBy("city", "long", "items").agg(F.count(F.lit(1)).alias("both"))
    to_short = common.where(F.size("items") <= MOST_ITEMS).select("city", "items", F.col("long").alias("other"), "both")
    pairs = common.select("city", F.col("long").alias("items"), F.col("items").alias("other"), "both").union(to_short)
    similarity = _share(F.col("both"), F.size("items"), F.size("other"))
    near = pairs.withColumn("similarity", similarity).join(foremost.withColumnRenamed("items", "other"), ["city", "other"])
    return near.select("city", "items", "similarity", "votes", "restaurant_id")


def similar_restaurants(chosen: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For each restaurant the `k` in its city whose cuisines are most like its own: restaurant_id, rank, similar_id, similarity.

    `chosen` has each restaurant's row with its country name, before NULLs are filled.
    Similarity is the share of common cuisine items; ties go to more votes, then to the
    smaller id. Restaurants with the same items have the same neighbours but for
    themselves, so whole menus are compared, each standing for its k + 1 foremost
    restaurants.

    Menus aren't paired with each other. Among all that serve a given set of items, those with
    the fewest others are the most similar to any menu with just these items in common. So
    each set of items in a city keeps its k + 1 best restaurants, and a menu looks up its own sets.
    """
    city = F.lower(strip_space(F.col("city")))
    items = F.array_sort(cuisine_items(F.col("cuisines")))
    rows = chosen.where(F.col("restaurant_id").isNotNull() & (city != "")).select(
        "restaurant_id", "votes", F.struct(F.coalesce("country", F.lit(MISSING_TEXT)).alias("country"), city.alias("city")).alias("city"),
        items.alias("items"),
    )
    rows = cut_lineage(rows.where(F.size("items") > 0))
    menu = ["city", "items"]
    best_first = _best_first()
    foremost = rows.withColumn("place", F.row_number().over(Window.partitionBy(*menu).orderBy(*best_first))).where(F.col("place") <= k + 1)
    foremost = cut_lineage(foremost)

    # A restaurant is found by every set that it shares; the largest gives its similarity.
    near = _near_by_sets(foremost, k).union(_near_long_menus(foremost))
    found = near.groupBy(*menu, "restaurant_id", "votes").agg(F.max("similarity").alias("similarity"))
    ranking = Window.partitionBy(*menu).orderBy(F.col("similarity").desc(), *best_first)
    found = found.withColumn("place", F.row_number().over(ranking)).where(F.col("place") <= k + 1)
    nearest = found.groupBy(*menu).agg(F.array_sort(F.collect_list(F.struct("place", "restaurant_id", "similarity"))).alias("nearest"))
    lists = rows.join(nearest, menu).select("restaurant_id", F.filter("nearest", lambda x: x["restaurant_id"] != F.col("restaurant_id")).alias("nearest"))
    ranked = lists.select("restaurant_id", F.posexplode(F.slice("nearest", 1, k)).alias("at", "other"))
    return ranked.select("restaurant_id", (F.col("at") + 1).alias("rank"), F.col("other.restaurant_id").alias("similar_id"), "other.similarity")
