"""Corpus preparation in five stages: language, near-duplicates, repeated passages, mix, tokens.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before
it kept.  Its result is written as Parquet and read again as the next stage's
``docs``, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksight.llm import bpe, jobs, language_id, mixing, repeats, simhash
from tracksight.llm.textbytes import with_own_columns
from tracksight.session import fresh_workspace
from tracksight.sources.parquet import read_table

SHINGLE_WORDS = 3


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language, and name the language of those that state none.

    Null, empty and letterless texts have no language.
    """
    model = language_id.fit_on_documents(docs)

    def step(rows: DataFrame) -> DataFrame:
        judged = language_id.identify_language(rows, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
        return judged.withColumn("lang", F.coalesce("lang", "lang_pred"))

    return with_own_columns(docs, ("lang_pred", "score"), step)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=SHINGLE_WORDS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of the texts that also occur elsewhere; documents keep their other text."""
    return repeats.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all documents into the order of the source mix."""
    return mixing.in_mix_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document with its slot in the source mix.

    Files come back in another order than they were written in, so the slots
    are worked out again; the same documents get the same slots.
    """
    mixed = mixing.schedule(docs.select("doc_id", "source", "text")).drop("mix_block")
    return bpe.encode_texts(mixed, jobs.tokenizer_path()).drop("text")


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    The result has doc_id, source, mix_slot and token_ids, in the order of the mix.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_workspace(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs.orderBy(*mixing.mix_order())
