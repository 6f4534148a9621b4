"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.decontamination import benchmark_matches
from tavola.llm.exact_duplicates import exact_duplicates
from tavola.llm.filter_audit import filter_audit
from tavola.llm.fuzzy_lines import without_repeated_lines
from tavola.llm.licences import licence_scan
from tavola.llm.main_text import main_text, train_on
from tavola.llm.near_duplicates import near_duplicates
from tavola.llm.packing import pack
from tavola.llm.quality import judged, learn_rules
from tavola.llm.secrets import secret_digests
from tavola.llm.simhash import as_hex
from tavola.llm.toxicity import fit_toxicity, toxicity_scores
from tavola.llm.url_filter import UrlRule, judged_urls
from tavola.workspace import read_table

VOCABULARY = "word_bpe_49k.json"

#: Which sites and sections the crawl takes in, and which it leaves out.
URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def vocabulary_file() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into training sequences of at most 2048 tokens, with a checksum per piece."""
    pieces = pack(read_table(spark, data_dir, "documents"), vocabulary_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with small edits."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the ids is held out of training to measure it."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    learned = labels.where(~held_out)
    prior = learned.agg(F.avg("toxic")).first()[0] or 0.0
    model = fit_toxicity(documents.where(~held_out), learned.where(F.col("toxic") == 1).select("doc_id"), prior)
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_scores(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts, notices, forms and comments."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text(F.col("html"), train_on(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the fixed and the learned quality rules keep it."""
    documents = read_table(spark, data_dir, "documents")
    return judged(documents, learn_rules(documents, read_table(spark, data_dir, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names, and where."""
    return licence_scan(read_table(spark, data_dir, "documents"))


def secret_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other random-looking secrets."""
    return secret_digests(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is let in, by rule or by what it has in common with URLs that rules decide."""
    judged = judged_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines taken out that repeat an earlier line, exactly or nearly."""
    cleaned = without_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "removed_lines", "text")


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, and which one of them stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove from each source, in every order."""
    return filter_audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
