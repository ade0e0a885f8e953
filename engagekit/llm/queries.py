"""Every operator of this package applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import (bpe, decontaminate, html, licences, quality, simhash, substrings, tokenfiles, topk,
                           urls, warc)
from engagekit.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether cleaning keeps it."""
    return quality.clean_lines(table(spark, folder, "documents"), keep=["doc_id"]).drop("clean_text")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return substrings.remove_repeated(docs, reflow=True).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    vocabulary = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode(docs, vocabulary, decoded="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions that documents hold, verbatim or with other values."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to compressed files and read them back."""
    path = scratch_path(spark, "tokens")
    tokenfiles.write_tokens(table(spark, folder, "documents"), path,
                            f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return tokenfiles.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by address rules and by the record of its host.

    A page's path names the document that it shows, whose labels tell how the page
    turned out: bad if it is toxic or of low quality.
    """
    pages = table(spark, folder, "pages")
    shown = F.regexp_extract("url", r"^[^?#]*://[^/?#]*/[a-z]+/(\d+)", 1)
    labels = table(spark, folder, "labels").select(
        F.col("doc_id").cast("string").alias("shown"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    outcomes = pages.select("url", shown.alias("shown")).join(labels, "shown").select("url", "bad")
    return urls.judge(pages.select("page_id", "url"), outcomes, [
        ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
        ("block", "net/es/"), ("block", "net/fr/")]).drop("url")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in every document."""
    return licences.scan(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page, laid out as on screen."""
    return html.page_text(table(spark, folder, "pages").select("page_id", "html")).select("page_id", "text")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, equal pages once, and read the archives back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        F.col("record").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors most like each hundredth one, exactly."""
    vectors = table(spark, folder, "embeddings")
    return topk.top_rows(vectors, vectors.where("vec_id % 100 = 0"))

