"""Loading staged files with every record accounted for: stored, or set aside with its problems.

The plain load reads a file with line breaks inside quotes in one task, and turns what it
can't read into NULL. Here files are read line by line, in as many tasks as their size
asks for. A line with an odd number of quotes opens or closes a record that spans lines, so
counting such lines tells where each record begins, with one running sum for each block
of a file and one over the blocks.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.functions import type_text_columns
from tavola.runlog import record_file_runs, record_run
from tavola.schemas import FIELDS, SIGHTING_COLUMNS, SNAPSHOT_SCHEMA
from tavola.sources import staged, tables
from tavola.workspace import remove_stored, stored

LOAD_STEP = "checked_load"
REJECTED_TABLE = "rejected_records"
NUMBERS = [f.name for f in SNAPSHOT_SCHEMA.fields if isinstance(f.dataType, (T.IntegerType, T.FloatType))]


def staged_records(spark: SparkSession, folder: str, pattern: str = staged.STAGED_GLOB) -> DataFrame:
    """Every record of the staged files as text: file_name, line_no (the physical line it starts on, from 1) and record.

    Headers and blank lines aren't records. Quotes stand only where the staged format
    puts them: around a field, or behind a backslash.
    """
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).text(folder)
    quotes = F.regexp_count(F.regexp_replace("value", r"\\.", F.lit("")), F.lit('"'))
    lines = lines.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"),
        "value", (quotes % 2).alias("odd"),
    )
    blocks = lines.groupBy("path", "block").agg(F.count(F.lit(1)).alias("lines"), F.sum("odd").alias("odds"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "path", "block", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("lines", "odds")]
    )
    in_block = Window.partitionBy("path", "block").orderBy("at")
    so_far = in_block.rowsBetween(Window.unboundedPreceding, -1)
    placed = lines.select("*", F.row_number().over(in_block).alias("n"), F.coalesce(F.sum("odd").over(so_far), F.lit(0)).alias("odds"))
    placed = placed.join(blocks, ["path", "block"]).select(
        "path", "file_name", (F.col("lines_before") + F.col("n")).cast("int").alias("line_no"),
        F.col("value").alias("record"), "odd", (F.col("odds_before") + F.col("odds")).alias("odds"),
    )
    # An even number of odd lines before a line: it starts a record, and if it is even itself, it is all of it.
    whole = (F.col("odd") == 0) & (F.col("odds") % 2 == 0)
    spanning = placed.where(~whole).groupBy("path", "file_name", F.floor(F.col("odds") / 2)).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "record"))).alias("parts")
    )
    joined = spanning.select("file_name", F.col("parts")[0]["line_no"].alias("line_no"), F.array_join("parts.record", "\n").alias("record"))
    records = placed.where(whole).select("file_name", "line_no", "record").union(joined)
    return records.where((F.col("line_no") > 1) & (F.col("record") != ""))


def judged_records(records: DataFrame) -> DataFrame:
    """The records with their typed fields and `problems`: why a record would lose its place or a value.

    'width' stands alone, for a record without exactly as many fields as the table has.
    'no_id' marks a NULL id, 'unparsed:<column>' a number that can't be read.
    """
    schema = T.StructType([*(T.StructField(f, T.StringType()) for f in FIELDS), T.StructField(staged.BAD_RECORD, T.StringType())])
    options = {k: v for k, v in staged.read_options().items() if k != "multiLine"}
    texts = records.withColumn("text", F.from_csv("record", schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), options))
    typed = type_text_columns(texts.select("file_name", "line_no", "record", "text", *[F.col("text")[f].alias(f) for f in FIELDS]))
    problems = [
        F.when(F.col("text")[FIELDS[0]].isNull(), "no_id"),
        *[F.when(F.col("text")[c].isNotNull() & F.col(c).isNull(), f"unparsed:{c}") for c in NUMBERS],
    ]
    wrong_width = F.col("text")[staged.BAD_RECORD].isNotNull()
    found = F.when(wrong_width, F.array(F.lit("width"))).otherwise(F.array_compact(F.array(*problems)))
    return typed.withColumn("problems", found).drop("text")


def checked_load(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Append the sound records to the snapshot table and the others to `rejected_records`; return the latter.

    One run-log row per file: a file with rejected records still succeeds. A failure is logged and raised.
    """
    tables.create_tables(spark, database)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {tables.qualified(database, REJECTED_TABLE)} "
        "(file_name string, line_no int, record string, problems array<string>) USING parquet"
    )
    now = lambda: datetime.now(timezone.utc).replace(microsecond=0)
    start = now()
    try:
        judged, kept = stored(judged_records(staged_records(spark, folder)), "judged-records")
        sound = staged.stamp_staged(judged.where(F.size("problems") == 0))
        tables.append_snapshot(sound.select(*SIGHTING_COLUMNS), database)
        rejected = judged.where(F.size("problems") > 0).select("file_name", "line_no", "record", "problems")
        rejected.write.insertInto(tables.qualified(database, REJECTED_TABLE))
    except BaseException:
        record_run(spark, database, LOAD_STEP, f"{LOAD_STEP} {folder}", start, max(now(), start), "FAILED")
        raise
    remove_stored(spark, kept)
    record_file_runs(staged.list_files(spark, folder, staged.STAGED_GLOB), database, LOAD_STEP, start, max(now(), start), "SUCCEEDED")
    return tables.scan(spark, database, REJECTED_TABLE)
