"""Following delivered restaurant entries from their feed lines to the summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions import is_valid_cuisines, type_text_columns
from tavola.operators.feed_audit import distinct_lines
from tavola.operators.snapshot import pick_first, snapshot_order, valid_cuisine_filter
from tavola.schemas import BATCH_COLUMN, SIGHTING_COLUMNS
from tavola.sources import feed


def line_entries(lines: DataFrame, stamps: DataFrame) -> DataFrame:
    """The typed entries of feed lines under their file's batch stamp: file_name, line_no and the snapshot columns.

    Only files listed in `stamps` (file_name, file_date) are read.
    """
    documents = distinct_lines(lines).join(stamps, "file_name").select(
        "file_name", "line_no", BATCH_COLUMN, F.explode(feed.loaded_documents(F.col("body"))).alias("document")
    )
    keep = ["file_name", "line_no", BATCH_COLUMN]
    entries = feed.explode_restaurants(documents.select(*keep, "document.restaurants"), keep=keep)
    return type_text_columns(feed.flatten_fields(entries, keep=keep)).select("file_name", "line_no", *SIGHTING_COLUMNS)


def summary_provenance(entries: DataFrame, landing: DataFrame) -> DataFrame:
    """For each restaurant's chosen row: its file, the file's feeder, the first line with that row, and how often it stands there.

    Equal entries of a file are counted before rows are chosen, so a hot restaurant's
    repeats don't travel. NULL ids form one group, as in the summary.
    """
    counted = valid_cuisine_filter(entries).groupBy("file_name", *SIGHTING_COLUMNS).agg(
        F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("copies")
    )
    chosen = pick_first(counted, ["restaurant_id"], snapshot_order())
    return chosen.join(landing.select("file_name", "feeder"), "file_name", "left").select(
        "restaurant_id", F.col(BATCH_COLUMN).alias("p_filedate"), "file_name", "feeder", "line_no", "copies"
    )


def feed_entry_fates(entries: DataFrame, landing: DataFrame) -> DataFrame:
    """Per feed file: its entries by what became of them in the summary.

    no_id and invalid entries never take part; superseded ones lose to another file's,
    outranked ones to an entry of their own file; in_summary are the chosen rows. Each
    file is a batch of its own, so a restaurant's row comes from its newest file.
    """
    counted = entries.groupBy("file_name", BATCH_COLUMN, "restaurant_id").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(is_valid_cuisines(F.col("cuisines"))).alias("valid")
    )
    known = F.col("restaurant_id").isNotNull()
    of_restaurant = Window.partitionBy("restaurant_id")
    newest = F.max(F.when(F.col("valid") > 0, F.col(BATCH_COLUMN))).over(of_restaurant)
    placed = counted.where(known).withColumn("wins", (F.col("valid") > 0) & (F.col(BATCH_COLUMN) == newest))
    zero = F.lit(0)
    fates = {
        "no_id": zero,
        "invalid": F.col("entries") - F.col("valid"),
        "superseded": F.when(F.col("wins"), zero).otherwise(F.col("valid")),
        "in_summary": F.when(F.col("wins"), 1).otherwise(zero),
        "outranked": F.when(F.col("wins"), F.col("valid") - 1).otherwise(zero),
    }
    nameless = [F.col("entries") if name == "no_id" else zero for name in fates]
    rows = placed.select("file_name", "entries", *[c.cast("long").alias(n) for n, c in fates.items()]).union(
        counted.where(~known).select("file_name", "entries", *nameless)
    )
    per_file = rows.groupBy("file_name").agg(*[F.sum(c).alias(c) for c in ("entries", *fates)])
    files = landing.where(F.col("file_name").endswith(".json")).select("file_name", "feeder")
    return files.join(per_file, "file_name", "left").select(
        "file_name", "feeder", *[F.coalesce(c, zero).cast("long").alias(c) for c in ("entries", *fates)]
    )
