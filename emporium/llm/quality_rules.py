"""Reject documents whose text statistics are outliers for their language and source.

Simple rules catch texts that are too short or mostly repetition.  For the
rest, a minimum-covariance-determinant estimate describes the bulk of each
group of documents, and those far from it by Mahalanobis distance go.  The
fewer documents a group has, the more its estimate leans on that of the whole
corpus, so no verdict hangs on a group passing some size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.text_arrays import Buffer, PrefixHashes, buffers, covered, mix, utf8, words

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"

#: Least spread of each transformed statistic that matters, as a standard deviation.
LEAST_SPREAD = (0.3, 0.1, 0.06, 0.1, 0.12)
#: Median of the chi-squared distribution with five degrees of freedom.
CHI2_MEDIAN = 4.351
#: Its 0.9999 quantile: one in 10,000 documents of a normal bulk lies farther out.
CHI2_FAR = 25.745
#: Share of a group's rows that its estimate rests on, and how often it is refined.
BULK, STEPS = 0.75, 4
#: Estimates are begun from the group's medians and from this many samples of its rows; the best counts.
SAMPLES = 2
#: The whole corpus weighs as much in a group's estimate as this many rows, and ``LEAST_SPREAD`` in the corpus's own.
LEANING_ROWS = 50
#: A group's rows are joined to its estimate in so many parts.
PARTS = 32


def text_statistics(documents: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of each text, with ``doc_id``, ``lang`` and ``source``.

    ``n_words``: runs of anything but ASCII white space; ``word_chars``: their
    characters; ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``:
    lines with a word that equal an earlier line; ``n_repeat_words``: words in
    five-word windows that occur more than once in the text.  All are 0 for
    NULL and empty texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch["text"])
            rows = [_counts(text) for text in texts]
            repeated = [n for buffer in buffers(texts) for n in _repeated_words(buffer)]
            columns = [pa.array(column, pa.int64()) for column in (*zip(*rows, strict=True), repeated)]
            kept = [batch[name] for name in ("doc_id", "lang", "source")]
            yield pa.RecordBatch.from_arrays([*kept, *columns], ["doc_id", "lang", "source", *STATISTICS])

    kinds = dict(documents.dtypes)
    schema = ", ".join([*(f"{name} {kinds[name]}" for name in ("doc_id", "lang", "source")), *(f"{name} long" for name in STATISTICS)])
    return documents.select("doc_id", "text", "lang", "source").mapInArrow(count, schema)


def _counts(text: bytes) -> tuple[int, int, int, int]:
    found = text.split()
    word_bytes = sum(map(len, found))
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(found), len(text.decode()) - len(text) + word_bytes, symbols, len(lines) - len(set(lines))


def _repeated_words(buffer: Buffer, width: int = 5) -> list[int]:
    """For each text, its words in windows that occur at least twice in it."""
    found = words(buffer)
    starts = np.flatnonzero(found.text[width - 1 :] == found.text[: max(0, len(found.text) - width + 1)])
    keys = mix(PrefixHashes(found.hashes, 2).windows(width)[starts]) ^ mix(found.text[starts].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
    inside = covered(starts[twice], width, len(found.starts))
    return np.bincount(found.text[inside], minlength=len(buffer.starts)).tolist()


def judge(documents: DataFrame, least_words: int = 10, most_repeated: float = 0.2, cutoff: float = CHI2_FAR) -> DataFrame:
    """Statistics of each document with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under ``least_words`` words or with more than
    ``most_repeated`` of them in repeated windows.  Other documents are kept
    unless their squared distance from the bulk of their language and source
    exceeds ``cutoff``, on the scale of a chi-squared value with five degrees
    of freedom.  NULL is a language or source like any other.  Rows that share
    a ``doc_id`` or have none are judged one by one; other columns are ignored.
    """
    stats = text_statistics(documents).checkpoint()
    share = F.lit(100) * F.col("n_repeat_words") > F.lit(round(100 * most_repeated)) * F.col("n_words")
    stats = stats.withColumn("base_failed", (F.col("n_words") < least_words) | share)
    n = F.greatest("n_words", F.lit(1))
    transformed = [
        F.log1p("n_words"),
        F.log1p(F.col("word_chars") / n),
        F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        F.sqrt(F.col("n_dup_lines") / n),
        F.sqrt(F.col("n_repeat_words") / n),
    ]
    cell = F.concat_ws("\t", *(F.coalesce(F.concat(F.lit("="), name), F.lit("")) for name in ("lang", "source")))
    values = stats.select("doc_id", *STATISTICS, "base_failed", cell.alias("cell"), F.array(*transformed).alias("x"))
    passed = values.filter("not base_failed").select("cell", "x")
    corpus = minimum_determinant(passed.select(F.lit("").alias("cell"), "x"))
    estimates = lean(minimum_determinant(passed), corpus)
    measured = with_estimate(passed, estimates).select("cell", _distance().alias("distance"))
    # The bulk's covariance is too small for the whole; the median distance tells by how much.
    excess = F.percentile_approx("distance", 0.5) / CHI2_MEDIAN
    weight = F.count("*") / (F.count("*") + LEANING_ROWS)
    scales = measured.groupBy("cell").agg(F.greatest(weight * excess + (1 - weight), F.lit(1.0)).alias("scale"))
    estimates = estimates.join(scales, "cell").checkpoint()
    far = ~F.col("base_failed") & (F.coalesce(_distance() / F.col("scale"), F.lit(0.0)) > cutoff)
    judged = with_estimate(values, estimates)
    return judged.select("doc_id", *STATISTICS, "base_failed", (~F.col("base_failed") & ~far).alias("kept"))


def _distance():
    """Squared Mahalanobis distance of ``x`` from ``center`` under ``precision``."""
    size = len(LEAST_SPREAD)
    away = [F.col("x")[i] - F.col("center")[i] for i in range(size)]
    return sum(F.col("precision")[i * size + j] * away[i] * away[j] for i in range(size) for j in range(size))


def with_estimate(values: DataFrame, estimates: DataFrame) -> DataFrame:
    """Left join on ``cell``; the rows of a frequent cell are spread over ``PARTS`` keys."""
    part = F.pmod(F.xxhash64("x"), F.lit(PARTS)).cast("int")
    copies = estimates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return values.withColumn("part", part).join(copies, ["cell", "part"], "left").drop("part")


def _moments() -> list:
    """Rows, mean and covariance of ``x``."""
    size = range(len(LEAST_SPREAD))
    mean = F.array(*(F.avg(F.col("x")[i]) for i in size))
    covariance = F.array(*(F.covar_pop(F.col("x")[i], F.col("x")[j]) for i in size for j in size))
    return [F.count("*").alias("rows"), mean.alias("center"), covariance.alias("covariance")]


def _inverted(estimates: DataFrame) -> DataFrame:
    """Add ``precision`` and ``determinant`` of each covariance, no spread being less than ``LEAST_SPREAD``."""
    floor = np.diag(np.square(LEAST_SPREAD))

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrices = [np.reshape(c, floor.shape) + floor for c in batch["covariance"]]
            yield batch.assign(precision=[np.linalg.inv(m).ravel().tolist() for m in matrices], determinant=[float(np.linalg.det(m)) for m in matrices])

    kinds = ", ".join(f"{name} {kind}" for name, kind in estimates.dtypes)
    return estimates.mapInPandas(invert, f"{kinds}, precision array<double>, determinant double")


def minimum_determinant(values: DataFrame) -> DataFrame:
    """``center`` and ``covariance`` of the ``BULK`` of each cell's rows that is packed most densely, and all its ``rows``.

    The search begins from several estimates: the cell's medians, and samples
    of its rows picked by a hash.  Each step keeps the rows closest to an
    estimate and estimates anew, which never increases the determinant of
    their covariance.  The smallest determinant counts in the end.
    """
    size = range(len(LEAST_SPREAD))
    median = F.array(*(F.percentile_approx(F.col("x")[i], 0.5) for i in size))
    wide = F.array(*map(F.lit, (4 * np.diag(np.square(LEAST_SPREAD))).ravel().tolist()))
    totals = values.groupBy("cell").agg(F.count("*").alias("total"), median.alias("center"))
    sample = (F.pmod(F.xxhash64("x"), F.lit(SAMPLES)) + 1).cast("int").alias("start")
    sampled = values.groupBy("cell", sample).agg(*_moments()).select("cell", "start", "center", "covariance")
    starts = totals.select("cell", F.lit(0).alias("start"), "center", wide.alias("covariance")).union(sampled)
    estimates = _inverted(starts).checkpoint()
    for _ in range(STEPS):
        # Every row meets all estimates of its cell.
        each = estimates.groupBy("cell").agg(F.collect_list(F.struct("start", "center", "precision")).alias("estimates"))
        met = with_estimate(values, each).select("cell", "x", F.inline("estimates")).withColumn("distance", _distance())
        limits = met.groupBy("cell", "start").agg(F.percentile_approx("distance", BULK).alias("limit"))
        limits = limits.groupBy("cell").agg(F.map_from_entries(F.collect_list(F.struct("start", "limit"))).alias("limits"))
        near = with_estimate(met, limits).filter(F.col("distance") <= F.col("limits")[F.col("start")])
        estimates = _inverted(near.groupBy("cell", "start").agg(*_moments())).checkpoint()
    best = estimates.groupBy("cell").agg(F.min_by(F.struct("center", "covariance"), F.struct("determinant", "start")).alias("best"))
    return best.join(totals.select("cell", "total"), "cell").select("cell", F.col("total").alias("rows"), "best.*")


def lean(estimates: DataFrame, corpus: DataFrame) -> DataFrame:
    """Mean of each cell's estimate, weighed by its rows, and the corpus's, which weighs ``LEANING_ROWS``."""
    corpus = corpus.select(F.col("center").alias("usual_center"), F.col("covariance").alias("usual_covariance"))
    weight = F.col("rows") / (F.col("rows") + LEANING_ROWS)

    def mean(name: str):
        return F.zip_with(name, f"usual_{name}", lambda own, usual: weight * own + (1 - weight) * usual).alias(name)

    # The corpus has a single estimate.
    return _inverted(estimates.crossJoin(F.broadcast(corpus)).select("cell", mean("center"), mean("covariance"))).select("cell", "center", "precision").checkpoint()


def judged_documents(spark, source: str) -> DataFrame:
    """Every document's statistics and whether it is kept."""
    return judge(spark.read.parquet(f"{source}/documents.parquet"))
