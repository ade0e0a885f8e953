"""From raw documents to token ids: clean, drop near-copies, repeated passages and
benchmark questions, then encode.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as
Parquet and read again as the next stage's input. All but the last return the columns
of ``documents``, further ones included; ``n_chars`` follows the text.

An id names one text. Rows that repeat an id stay or go together, and rows without one
are cleaned and encoded but never taken for copies. Null and empty texts go at the first
stage; the token stage alone would give them no ids. Empty tables give empty results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import bpe, decontaminate, quality, simhash, substrings
from engagekit.llm.rows import few_or_stored
from engagekit.session import reliable_checkpoint


def with_text(docs: DataFrame, changed: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` from ``changed``, which holds all but the text in ``row``."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return changed.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids of ``dropped``, which move no texts as long as they are few."""
    ids = few_or_stored(dropped.select("doc_id").distinct(), "dropped")
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bad lines go, and so do documents that are short, repetitive or mostly bad lines."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")
    return with_text(docs, quality.clean_lines(rows, keep=["row"]).where("kept"), "clean_text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group stays."""
    return without(docs, simhash.near_duplicates(docs).where("doc_id > component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of fifty words and more stay in the first document that holds them only."""
    return with_text(docs, substrings.remove_repeated(docs).where("n_removed < n_words"), "kept_text")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, reworded or not, go."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without(docs, leaks)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    vocabulary = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return bpe.encode(docs, vocabulary, decoded="text")


STAGES = [
    ("quality rules", clean),
    ("near-duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = reliable_checkpoint(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
