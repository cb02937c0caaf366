"""Prepare a training corpus: from the documents table to token ids in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
stored and read back as the next stage's documents.  All but the last return the
columns of documents and `row_key`, which the first stage gives each row.  Later
stages choose rows by it, as a doc_id can be null or stand for several texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm import byte_pairs, decontamination, language, passages, simhash
from linkgraph.llm.storage import Steps
from linkgraph.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the recognised language into `lang` and drop documents in which none can be recognised.

    If no document is labelled with a language, none can be learned and all stay as they are.
    """
    profiles = language.learn_profiles(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    if not profiles:
        return docs.withColumn("row_key", F.monotonically_increasing_id())
    others = F.struct(*(name for name in docs.columns if name != "text")).alias("others")
    found = language.identify(docs.select(others, "text"), profiles, id_column="others", with_text=True)
    return found.where(F.col("lang") != language.UNDETERMINED).select(
        *(F.col(name) if name in ("lang", "text") else F.col("id")[name].alias(name) for name in docs.columns),
        F.monotonically_increasing_id().alias("row_key"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest doc_id, or without any if none has one."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    groups = simhash.near_duplicate_groups(docs.select(order.alias("order"), "text"), shingle_words=3, max_bits=3, id_column="order")
    first = groups.where(F.col("id.row_key") == F.col("group.row_key")).select("id.row_key")
    return docs.join(first, "row_key", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once; documents left without words go."""
    others = [name for name in docs.columns if name != "text"]
    cut = passages.remove_repeated_passages(docs.select(F.struct(*others).alias("others"), "text"), id_column="others")
    values = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.where("n_removed < n_words").select(*(values.get(name, F.col("id")[name]).alias(name) for name in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"), id_column="row_key")
    return docs.join(leaks.select(F.col("id").alias("row_key")).distinct(), "row_key", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document."""
    return byte_pairs.encode_texts(docs, byte_pairs.default_ranks()).select(
        F.col("id").alias("doc_id"), "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    steps = Steps(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = steps.keep(name.replace(" ", "-"), stage(spark, docs, tables_dir))
    return docs
