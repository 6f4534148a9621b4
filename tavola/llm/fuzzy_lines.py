"""Removing lines that repeat, exactly or nearly, across and within documents.

Lines are compared lower-cased and with single blanks. Each distinct line gets a
SimHash fingerprint in blocks: its distinct words are dealt into blocks by their hash,
and a block is the SimHash of its own words. A changed word thus touches two blocks at
most and leaves the others as they are, however long the line, where a SimHash of all words
would move a few bits anywhere. By the pigeonhole principle, lines with few changes
share untouched blocks: lines that agree in a block meet there, and are linked if their
edit similarity is high enough. Of each connected group the first place stays.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.edits import are_within_edits
from tavola.llm.groups import with_group
from tavola.llm.text import let
from tavola.operators.components import connected_components
from tavola.workspace import remove_stored, stored

#: A run of white space of any kind, which counts as one blank.
BLANKS = r"[\s\x85\p{Z}]+"
#: What makes the former worth looking for: most lines have single blanks only. Plain look-ups are much faster.
UNUSUAL_BLANKS = ["  ", *"\t\x0B\f\r\x1C\x1D\x1E\x1F\x85\xA0\u1680\u2028\u2029\u202F\u205F\u3000", *map(chr, range(0x2000, 0x200B))]
#: The least edit similarity of linked lines.
SIMILARITY = 0.8
#: The least share of common words among those of both lines. Unlike lines fail here, before their edits are counted.
COMMON_WORDS = 1 / 3
#: Blocks compared of each line. Short lines have fewer, and are dealt several times; of long ones some are left out.
BLOCKS = 20
#: The fewest blocks of one dealing. Longer lines have twice, four times ... as many, for about this many words each.
LEAST_BLOCKS = 5
WORDS_PER_BLOCK = 2.3
#: A line this close to having more or fewer blocks, as a share of its words, gets both fingerprints.
MARGIN = 0.1
#: A block needs this many letters, or this share of the line's, so that lines don't meet over "of the".
LETTERS, LETTERS_SHARE = 11, 0.12
#: Lines of up to this many words also meet where they agree but for one word.
SHORT = 4
#: Large tables are joined in so many parts, one after the other, so that only one part's shuffle lies on disk.
PARTS = 4
#: The lowest bit of all bytes of a long but the highest: sums of up to 127 words keep within their byte.
LOW_BITS = 0x0001010101010101


def _plain(line: Column) -> Column:
    """The line as it is compared: in lower case, with single blanks."""
    unusual = reduce(Column.__or__, [F.contains(line, F.lit(blank)) for blank in UNUSUAL_BLANKS])
    return F.trim(F.lower(F.when(unusual, F.regexp_replace(line, BLANKS, " ")).otherwise(line)))


def _lines(documents: DataFrame) -> DataFrame:
    """row, doc_id, line_no and plain text of every line that isn't blank."""
    plain = F.transform(F.split("document.text", "\n"), _plain)  # here, each line's is worked out once
    return documents.select("row", F.col("document.doc_id"), F.posexplode(plain).alias("line_no", "plain")).where("plain != ''")


def _in_parts(rows: DataFrame, column: str, work: Callable[[DataFrame], DataFrame], purpose: str) -> tuple[DataFrame, list[str]]:
    """`work(rows)` stored a part at a time, the rows divided by `column`; also the folders."""
    parts = [stored(work(rows.where(F.pmod(F.col(column), F.lit(PARTS)) == i)), purpose) for i in range(PARTS)]
    return reduce(DataFrame.union, [part for part, _ in parts]), [folder for _, folder in parts]


def _hashes() -> list[Column]:
    """Two hashes of a line, which stand for its text."""
    return [F.xxhash64("plain").alias("hash"), F.xxhash64(F.lit(1), F.col("plain")).alias("check")]


def _place() -> Column:
    """Where a line stands; rows that share a doc_id, or have none, stay apart by their number."""
    return F.struct("doc_id", "row", "line_no")


def _dealings(n_words: Column) -> Column:
    """How a line's words are dealt: the number of blocks (one, or two near a limit) and a number for each dealing.

    A short line also has one block for each word (dealings -1, -2, ...) that holds all others.
    """

    def doublings(n: Column) -> Column:
        return F.greatest(F.ceil(F.log2(n / (LEAST_BLOCKS * WORDS_PER_BLOCK * 2**0.5))), F.lit(0)).cast("int")

    most = (BLOCKS // LEAST_BLOCKS).bit_length() - 1

    def dealt(k: int) -> Column:
        return F.array(*[F.struct(F.lit(LEAST_BLOCKS << k).alias("of"), F.lit(i).alias("dealing")) for i in range(1 << max(most - k, 0))])

    # A line has fewer than 2**31 words.
    known = F.array(*[dealt(k) for k in range(31 - LEAST_BLOCKS.bit_length())])
    usual = F.flatten(F.array_distinct(F.array(*[F.get(known, doublings(n_words * share)) for share in (1 - MARGIN, 1 + MARGIN)])))
    short = F.slice(F.array(*[F.struct(F.lit(1).alias("of"), F.lit(-i).alias("dealing")) for i in range(1, SHORT + 1)]), F.lit(1), n_words)
    return F.when(n_words.between(2, SHORT), F.concat(usual, short)).otherwise(usual)


def _majority(sums: list[str], n: str) -> Column:
    """The bits set in more than half of `n` hashes, from sums of their bits held seven to a long."""
    least = (F.lit(127) - F.shiftright(n, 1)) * F.lit(LOW_BITS)
    bits = [F.shiftrightunsigned((F.col(s) + least).bitwiseAND(F.lit(LOW_BITS * 128)), 7 - i) for i, s in enumerate(sums)]
    return reduce(Column.bitwiseOR, bits)


def line_keys(lines: DataFrame) -> DataFrame:
    """hash and key of each distinct line of `lines`, a row for each key: lines that share a key may be near copies.

    Texts are shuffled once, each distinct one from a task once; their words are
    counted where they arrive.
    """
    texts = lines.groupBy(F.xxhash64("plain").alias("hash")).agg(F.min("plain").alias("plain"))
    words = texts.select("hash", F.length("plain").alias("letters"), F.array_distinct(F.split("plain", " ")).alias("words"))
    dealt = words.select("hash", "letters", "words", F.explode(_dealings(F.size("words"))).alias("by"))
    dealing = F.col("by.dealing")
    others = F.when(dealing < 0, F.array_remove("words", F.get("words", -dealing - 1))).otherwise(F.col("words"))
    dealt = dealt.select("hash", "letters", "by.*", F.explode(others).alias("word")).select(
        "hash", "letters", "of", "dealing", F.length("word").alias("size"), F.xxhash64(F.greatest("dealing", F.lit(0)), "word").alias("h")
    )
    sums = [f"s{i}" for i in range(4)]
    blocks = dealt.withColumn("block", F.pmod("h", "of")).where(F.col("block") < BLOCKS).groupBy("hash", "letters", "of", "dealing", "block").agg(
        F.count(F.lit(1)).alias("words"), F.sum("size").alias("size"),
        *[F.sum(F.shiftright("h", 4 + i).bitwiseAND(F.lit(LOW_BITS))).alias(s) for i, s in enumerate(sums)],
    )
    telling = blocks.where(F.col("size") >= F.least(F.lit(LETTERS), F.col("letters") * LETTERS_SHARE))
    bits = _majority(sums, "words")
    return telling.select("hash", F.xxhash64("of", F.greatest("dealing", F.lit(0)), "block", "words", "size", bits).alias("key"))


def _similar(a: Column, b: Column) -> Column:
    """Edit similarity of at least SIMILARITY, and of the words of at least COMMON_WORDS unless the lines are short."""
    allowed = F.floor(F.greatest(F.length(a), F.length(b)) * (1 - SIMILARITY) + 1e-9)
    words = [F.array_distinct(F.split(x, " ")) for x in (a, b)]
    together = F.size(words[0]) + F.size(words[1])
    enough = let(F.size(F.array_intersect(*words)), lambda common: common >= COMMON_WORDS * (together - common))
    worth = (F.greatest(*map(F.size, words)) <= SHORT) | enough
    return (F.abs(F.length(a) - F.length(b)) <= allowed) & worth & are_within_edits(a, b, allowed)


def _links(documents: DataFrame, distinct: DataFrame) -> DataFrame:
    """Links that join all distinct lines (by hash) which share a key and are similar in edits.

    Lines that share a key are first compared with one of them only. Pairs of the
    others are formed just between lines which that leaves in different groups, so a
    crowd of variants of one line costs a link for each, not for each pair.
    """
    keyed, searched = stored(line_keys(_lines(documents)), "line-keys")

    def meeting(keyed: DataFrame) -> DataFrame:
        leaders = keyed.groupBy("key").agg(F.min("hash").alias("leader"), F.max("hash").alias("last"))
        return keyed.join(leaders.where("leader < last").drop("last"), "key").where("hash != leader")

    met, spare = _in_parts(keyed, "key", meeting, "line-keys")
    remove_stored(documents.sparkSession, searched)
    compared = met.select("hash").union(met.select("leader")).distinct()
    wanted = distinct.join(compared, "hash").select("hash", "first.row", "first.line_no")
    wanted, found = stored(wanted, "line-places")
    texts, kept = _in_parts(
        documents, "row", lambda part: _lines(part).join(wanted, ["row", "line_no"]).select("hash", "plain"), "line-texts"
    )

    def similar(pairs: DataFrame) -> DataFrame:
        a, b = (texts.select(F.col("hash").alias(end), F.col("plain").alias(f"{end}_text")) for end in ("src", "dst"))

        def alike(pairs: DataFrame) -> DataFrame:
            with_texts = pairs.distinct().join(a, "src").join(b, "dst")
            return with_texts.where(_similar(F.col("src_text"), F.col("dst_text"))).select("src", "dst")

        return _in_parts(pairs, "src", alike, "line-links")[0]

    first = similar(met.select(F.col("hash").alias("src"), F.col("leader").alias("dst")))
    groups = connected_components(first).withColumnRenamed("node", "hash")
    members = met.join(groups, "hash", "left").select("key", "hash", F.coalesce("component", "hash").alias("component"))
    mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members, apart = stored(members.join(mixed.select("key"), "key"), "line-keys")
    a, b = (members.select("key", F.col("hash").alias(x), F.col("component").alias(f"{x}_group")) for x in ("src", "dst"))
    links = first.union(similar(a.join(b, "key").where("src_group < dst_group").select("src", "dst")))
    remove_stored(documents.sparkSession, found, apart, *spare, *kept)
    return links


def repeated_lines(documents: DataFrame) -> DataFrame:
    """row and line_no (from 0) of every line that repeats an earlier one, exactly or nearly.

    `documents` has the columns `row`, a fixed number for each row, and `document`, with
    doc_id and text. Earlier means a smaller doc_id, then a smaller row number, then a
    smaller line_no; rows with a NULL doc_id come first.
    """
    places, placed = stored(_lines(documents).select(*_hashes(), _place().alias("place")), "line-places")
    distinct = places.groupBy("hash", "check").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    distinct, folder = stored(distinct, "distinct-lines")
    groups = connected_components(_links(documents, distinct)).withColumnRenamed("node", "hash")
    grouped = distinct.join(groups, "hash", "left")
    firsts = grouped.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("first").alias("group_first"))
    repeated = (
        grouped.join(firsts, "component", "left")
        .select("hash", "check", F.coalesce("group_first", "first").alias("stays"), "n", "component")
        .where((F.col("n") > 1) | F.col("component").isNotNull())
    )
    repeated, looked_up = stored(repeated, "repeated-lines")
    found = with_group(places, repeated, ["hash", "check"], "n").where(F.col("place") != F.col("stays"))
    found, _ = stored(found.select("place.row", "place.line_no"), "repeated-lines")
    remove_stored(documents.sparkSession, folder, looked_up, placed)
    return found


def without_repeated_lines(documents: DataFrame, count_as: str | None = "removed_lines") -> DataFrame:
    """The documents with repeated lines taken out of their text.

    How many went is added as the column `count_as`; give another name, or None for no
    such column, where the documents have one of that name. Other lines, blank
    ones included, and all other columns stay as they are. A NULL text stays NULL. An
    empty table stays empty.
    """
    numbered, _ = stored(
        documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered"
    )
    gone = repeated_lines(numbered).groupBy("row").agg(F.collect_list("line_no").alias("gone"))

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("gone").isNull(), F.col("document.text")).otherwise(let(F.split("document.text", "\n"), rest))
    columns = [text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in documents.columns]
    count = [F.coalesce(F.size("gone"), F.lit(0)).alias(count_as)] if count_as else []
    return numbered.join(gone, "row", "left").select(*columns, *count)
