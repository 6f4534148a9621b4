"""What each document filter removes, alone and behind others, in every order of the filters.

Each filter leaves a stored table of the rows that fail it. Semi-joins with these
tables tell which filters a row fails; rows that fail the same ones leave every
sequence of filters at the same step, so they are counted together. Semi- and
anti-joins of these few classes then give each prefix's removals and redundancies.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.groups import with_group
from tavola.llm.text import WHITE_SPACE, count_of, split_words, whole_text
from tavola.workspace import remove_stored, stored

#: What makes a document fail each filter that looks at the text alone: tests on the columns of `text_facts`.
TEXT_FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_chars",
    "D": "n_marks > 0",
}
#: The filter for texts that a smaller doc_id has too.
REPEATED = "E"


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def text_facts(text: Column) -> list[Column]:
    """The numbers that the text filters judge."""
    words = split_words(text, WHITE_SPACE)
    n_chars = F.length(text)
    return [
        F.size(words).cast("long").alias("n_words"),
        F.size(F.array_distinct(words)).cast("long").alias("n_distinct"),
        (n_chars - F.length(_without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))).cast("long").alias("n_capitals"),
        (n_chars - F.length(_without(text, "#$%&*|"))).cast("long").alias("n_marks"),
        n_chars.cast("long").alias("n_chars"),
    ]


def failing_rows(documents: DataFrame) -> tuple[DataFrame, dict[str, DataFrame], list[str]]:
    """The documents numbered by `row`, and for each filter a stored table of the rows that fail it.

    The documents come back as row, doc_id and part (their source, NULL as the empty
    text). Texts count as identical if their SHA-256 is. The folders of the tables
    come last, to be removed after use.
    """
    text = whole_text(F.col("text"))
    facts, folder = stored(
        documents.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", whole_text(F.col("source")).alias("part"),
            *text_facts(text), F.sha2(text, 256).alias("sha256"),
        ),
        "text-facts",
    )
    firsts = facts.groupBy("sha256").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts, grouped = stored(firsts, "text-firsts")
    failing = {name: facts.where(test) for name, test in TEXT_FILTERS.items()}
    failing[REPEATED] = with_group(facts.select("row", "doc_id", "sha256"), firsts, ["sha256"], "n").where("doc_id > first")
    tables, folders = {}, [folder, grouped]
    for name, rows in failing.items():
        tables[name], kept = stored(rows.select("row"), f"failing-{name}")
        folders.append(kept)
    return facts.select("row", "doc_id", "part"), tables, folders


def failure_classes(documents: DataFrame, failing: dict[str, DataFrame], labels: DataFrame) -> DataFrame:
    """How many documents of a part fail the same filters (`fails`, an array of names), and how many are good or toxic.

    A document is good, or toxic, if any of its label rows says so.
    """
    labelled = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.expr("quality = 1")).alias("good"), F.max(F.expr("toxic = 1")).alias("toxic")
    )
    marked = documents.join(labelled, "doc_id", "left").alias("documents")
    tests = [
        F.when(rows.where(F.col("row") == F.col("documents.row").outer()).exists(), F.lit(name)).alias(f"fails_{name}")
        for name, rows in failing.items()
    ]
    marked = marked.select("part", "good", "toxic", *tests)
    flags = [f"fails_{name}" for name in failing]
    counted = marked.groupBy("part", *flags).agg(
        F.count(F.lit(1)).alias("n"), count_of(F.col("good")).alias("n_good"), count_of(F.col("toxic")).alias("n_toxic")
    )
    return counted.select("part", F.array_compact(F.array(*flags)).alias("fails"), "n", "n_good", "n_toxic")


def filter_audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with what that step's filter does there.

    Within the part: kept (documents left after the step), removed (by it), redundant
    (they fail the filter but went earlier), unique_fails (they fail no other filter),
    good_lost and toxic_lost (removed ones with that label), and shapley (what the
    filter removes, summed over all orders). Steps that remove nothing have zeros.

    NULL texts are empty, a NULL source is the part "". A row without a doc_id is
    never a repeated text and has no labels. An empty table gives no rows.
    """
    rows, failing, folders = failing_rows(documents)
    classes, counted = stored(failure_classes(rows, failing, labels), "failure-classes")
    remove_stored(documents.sparkSession, *folders)

    orders = F.array(*[F.lit("".join(order)) for order in permutations(failing)])
    totals = classes.groupBy("part").agg(F.sum("n").alias("total"))
    steps = totals.select("part", "total", F.explode(orders).alias("filter_order")).select(
        "*", F.posexplode(F.split("filter_order", "")).alias("at", "filter")
    ).where("filter != ''")

    # A class meets each filter that it fails at that filter's step; the first of them removes it.
    met = classes.select("*", F.explode("fails").alias("filter")).select(
        "*", F.explode(orders).alias("filter_order")
    ).withColumn("at", F.instr("filter_order", F.col("filter")))
    later, earlier = met.alias("later"), met.alias("earlier")
    same = reduce(Column.__and__, [F.col(f"later.{c}") == F.col(f"earlier.{c}") for c in ("part", "fails", "filter_order")])
    before = same & (F.col("earlier.at") < F.col("later.at"))
    by_step = ["part", "filter_order", "filter"]
    removed = later.join(earlier, before, "left_anti").groupBy(*by_step).agg(
        F.sum("n").alias("removed"), F.sum("n_good").alias("good_lost"), F.sum("n_toxic").alias("toxic_lost")
    )
    redundant = later.join(earlier, before, "left_semi").groupBy(*by_step).agg(F.sum("n").alias("redundant"))
    alone = classes.where(F.size("fails") == 1).select("part", F.col("fails")[0].alias("filter"), F.col("n").alias("unique_fails"))

    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return (
        steps.join(removed, by_step, "left").join(redundant, by_step, "left").join(alone, ["part", "filter"], "left")
        .withColumn("step", F.instr("filter_order", F.col("filter")).cast("int"))
        .select(
            "part", "filter_order", "step",
            (F.col("total") - F.sum(zero("removed")).over(so_far)).cast("long").alias("kept"),
            *[zero(c).alias(c) for c in ("removed", "redundant", "unique_fails", "good_lost", "toxic_lost")],
            F.sum(zero("removed")).over(Window.partitionBy("part", "filter")).alias("shapley"),
        )
    )
