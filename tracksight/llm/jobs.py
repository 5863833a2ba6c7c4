"""Corpus jobs over a data folder: each reads its tables, applies one operator and returns the result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksight.llm import (
    bpe, html_extract, language_id, mixing, quality, repeats, simhash, toxicity, url_filter, vector_groups,
    vector_search,
)
from tracksight.sources.parquet import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
)


def _fold(count: int) -> Column:
    """A document's cross-validation fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def language_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    documents = read_table(spark, sf_dir, "documents")
    model = language_id.fit_on_documents(documents.where(_fold(4) != 2))
    return language_id.identify_language(documents.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def vector_search_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def vector_groups_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return vector_groups.near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def toxicity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the documents is held out from learning."""
    documents = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(_fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_on_documents(documents, labels)
    return toxicity.score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with documents labelled as good for a target."""
    documents = read_table(spark, sf_dir, "documents")
    model = quality.fit_target(documents, read_table(spark, sf_dir, "labels").where("quality = 1"))
    return quality.judge_quality(documents.select("doc_id", "text"), model).drop("text")


def mixing_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Block and slot of every document in a mix whose shares follow the square root of source size."""
    documents = read_table(spark, sf_dir, "documents")
    return mixing.schedule(documents).select("doc_id", "source", "mix_block", "mix_slot")


def bpe_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, with checksums of its ids and of the text decoded from them."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    path = tokenizer_path()
    encoded = bpe.encode_texts(documents, path).select("doc_id", "token_ids")
    return bpe.decode_texts(encoded, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def url_filter_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_table(spark, sf_dir, "pages")
    return url_filter.judge_urls(pages.select("page_id", "url"), URL_RULES, url_filter.page_aliases(pages)).select(
        "page_id", "host", "path", "rule", "verdict")


def html_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return html_extract.extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def suffix_dedup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes removed from every document as repeated passages, with a checksum of the rest."""
    cut = repeats.cut_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
