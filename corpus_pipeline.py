"""Turn a raw corpus into training tokens, stage by stage.

Each stage takes the documents that the one before left, as stored files, and
is written out before the next begins.  Decisions are made for rows, not for
ids: rows that share a ``doc_id``, have none or are exact repeats are
documents of their own, and each is kept or dropped for its own text.  Columns
besides ``text`` and ``n_chars`` pass through unchanged, whatever they are.  A
NULL text is an empty document; an empty table gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import byte_bpe, decontamination, quality_classifier, simhash, substring_dedup
from emporium.sources.storage import new_run_folder


def with_row_ids(documents: DataFrame) -> tuple[DataFrame, str]:
    """Add an id for each row, and return the name of its column.

    It is the row's place in its file, so every reading gives the same ids.
    Tables that are not read from files are stored first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    name = "row_id"
    while name in documents.columns:
        name += "_"
    try:
        return documents.withColumn(name, place), name
    except AnalysisException:
        folder = new_run_folder(documents.sparkSession, "documents")
        documents.write.parquet(folder)
        return documents.sparkSession.read.parquet(folder).withColumn(name, place), name


def _text_of(row_id: str) -> Column:
    """The row id as a text that sorts."""
    return F.concat_ws("-", F.hex(F.col(row_id)["file"]), F.col(row_id)["row"].cast("string"))


def _without(documents: DataFrame, row_id: Column, dropped: DataFrame) -> DataFrame:
    """``documents`` but for the rows whose id is a ``doc_id`` of ``dropped``."""
    gone = dropped.select(F.col("doc_id").alias("dropped_id")).distinct()
    return documents.join(gone, row_id == F.col("dropped_id"), "left_anti")


def keep_good_quality(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labels of ``source``.

    A label counts for every row with its ``doc_id``.
    """
    rows, row_id = with_row_ids(documents)
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "quality")
    labels = labels.join(rows.select("doc_id", _text_of(row_id).alias("id")), "doc_id").select(F.col("id").alias("doc_id"), "quality")
    scored = quality_classifier.score_quality(rows.select(_text_of(row_id).alias("doc_id"), "text"), labels)
    return _without(rows, _text_of(row_id), scored.filter("predicted = 0")).select(*_all(documents))


def keep_one_of_near_copies(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest ``doc_id``, none coming last."""
    rows, row_id = with_row_ids(documents)
    ranked = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row_id).alias("row_id"))
    copies = simhash.near_duplicates(rows.select(ranked.alias("doc_id"), "text")).filter("doc_id != component_id")
    return _without(rows, F.col(row_id), copies.select("doc_id.row_id").toDF("doc_id")).select(*_all(documents))


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
    """Cut passages that a document with a smaller ``doc_id`` has; texts without any stay as they are."""
    # Under names of their own, the other columns can't be mixed up with the operator's.
    places = {name: f"column{i}" for i, name in enumerate(documents.columns) if name != "text"}
    others = F.struct(*[F.col(f"`{name}`").alias(place) for name, place in places.items()])
    kept = substring_dedup.remove_repeated_windows(documents.select("doc_id", "text", others.alias("given")), keep=("text", "given"))
    cut = F.col("n_removed") > 0
    columns = {name: F.col("given")[place] for name, place in places.items()}
    columns["text"] = F.when(cut, F.col("kept_text")).otherwise(F.col("text"))
    columns["n_chars"] = F.when(cut, F.length("kept_text").cast("long")).otherwise(columns["n_chars"])
    return kept.select(*[columns[name].alias(name) for name in documents.columns])


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
    """Drop documents that contain a benchmark item of ``source``."""
    rows, row_id = with_row_ids(documents)
    leaks = decontamination.find_leaks(rows.select(_text_of(row_id).alias("doc_id"), "text"), spark.read.parquet(f"{source}/benchmark.parquet"))
    return _without(rows, _text_of(row_id), leaks).select(*_all(documents))


def tokenize(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
    """Token ids of what is left, as little-endian 32-bit integers, with their number and digests.

    The vocabulary's folder is the environment variable ``TOKENIZER_DIR``.
    """
    vocabulary = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode(documents, vocabulary, with_decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def _all(documents: DataFrame) -> list[Column]:
    return [F.col(f"`{name}`") for name in documents.columns]


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents of ``source``, storing each result in the shared folder."""
    folder = new_run_folder(spark, "corpus")
    documents = spark.read.parquet(f"{source}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, source).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
