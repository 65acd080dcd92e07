"""A quality classifier learned from good examples and unlabelled text.

Bad text comes in ever new forms, so no set of bad examples covers it.  The
classifier learns from trusted good documents and from unlabelled ones, a mix of
good and bad, together with the share of good ones in the corpus (the class
prior).  It minimises the non-negative unbiased risk: what the model errs on
unlabelled text when all of it is called bad, less the part that the good
documents in it are answerable for, which must not fall below zero.

The model is linear in the shape of a text: how often each three kinds of
character follow each other, and how much its words and lines repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.corpus import fresh_name, held_out, read_corpus
from bazaar.llm.words import Block, WordHasher, white_space_words
from bazaar.operators.staging import stored

#: The most trusted documents to learn from, and the most unlabelled ones that the
#: steps between two passes over the whole corpus use.
SAMPLE_ROWS = 10_000
#: Passes over the vectors of all documents.
PASSES = 4
GOOD_FROM = 0.3

_KINDS = 7  # letter, capital, digit, blank, line end, comma or full stop, other sign


def _kind_table() -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[:128] = 6
    for kind, members in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b",.")):
        table[list(members)] = kind
    return table


def block_features(block: Block, kinds: np.ndarray) -> Iterator[np.ndarray]:
    """A vector for each text of the block."""
    for i in range(len(block.first) - 1):
        kind = kinds[block.data[block.border[i]:block.border[i + 1]]]
        words = block.hash[block.first[i]:block.first[i + 1]]
        shape = np.zeros(_KINDS ** 3)
        if len(kind) > 2:
            shape = np.bincount((kind[:-2] * _KINDS + kind[1:-1]) * _KINDS + kind[2:], minlength=_KINDS ** 3)
        n = max(1, len(words))
        distinct = len(np.unique(words)) / n
        size = np.log1p(len(words)) / 10
        yield np.concatenate([np.sqrt(shape / max(1, len(kind) - 2)),
                              [distinct, size, distinct * size, np.sum(words[1:] == words[:-1]) / n]])


def features(texts: pa.Array, hasher: WordHasher) -> np.ndarray:
    kinds = _kind_table()
    rows = [row for block in hasher.blocks(texts) for row in block_features(block, kinds)]
    return np.array(rows, np.float32).reshape(len(texts), _KINDS ** 3 + 4)


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((x - self.mean) / self.spread @ self.weights + self.bias, -30, 30)))


def with_one(x: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Scaled features, and a column of ones for the bias."""
    return np.hstack([(x - mean) / spread, np.ones((len(x), 1), np.float32)]).astype(np.float32)


def called_bad(u: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Sum of the loss of calling the rows bad, and of its derivatives."""
    score = u @ w
    return np.concatenate([[np.logaddexp(0, score).sum()], (1 / (1 + np.exp(-score))) @ u]).astype(np.float64)


def minimise(p: np.ndarray, u: np.ndarray, prior: float, w: np.ndarray, shift: np.ndarray, steps: int = 300,
             rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Minimise the non-negative unbiased risk of the logistic loss from ``w`` on (Adam, all rows a step).

    ``shift`` is added to what the unlabelled rows ``u`` give as loss and derivatives.
    """
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        fp = p @ w
        unlabelled = called_bad(u, w) / len(u) + shift
        bad_risk = unlabelled[0] - prior * np.logaddexp(0, fp).mean()
        bad = unlabelled[1:] - prior * ((1 / (1 + np.exp(-fp))) @ p) / len(p)
        as_good = -1 / (1 + np.exp(fp))
        # Below zero the risk is overfitted; it is then led back up.
        slope = (prior * (as_good @ p) / len(p) + bad if bad_risk >= 0 else -bad) + decay * w
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return w


def summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all documents of what ``measure`` makes of a batch of feature vectors."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(as_rows(batch.column(0))) for batch in batches if len(batch))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["i", "x"])

    sums = vectors.select("x").mapInArrow(partial, "i int, x double").groupBy("i").agg(F.sum("x").alias("x"))
    return np.array([r.x for r in sorted(sums.collect())])  # one number for each feature


def drawn(vectors: DataFrame, ids: DataFrame, rows: int) -> np.ndarray:
    """The vectors of at most ``rows`` of the documents, chosen by a hash of their ids."""
    chosen = F.broadcast(ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))  # bounded by the limit
    return as_rows(vectors.join(chosen, "doc_id").limit(rows).select("x").toArrow().column(0))


def as_rows(vectors: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float32).reshape(max(1, len(vectors)), -1)[:len(vectors)]


def fit(good: np.ndarray, vectors: DataFrame, prior: float, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from the vectors of trusted documents and those of all documents.

    Scaling and the unlabelled part of the risk come from all documents.  Between two
    passes over them the steps use a sample, corrected by how much its loss and
    derivatives differed from those of all documents in the last pass.
    """
    sums = summed(vectors, lambda x: np.concatenate(
        [[len(x)], x.sum(axis=0, dtype=np.float64), np.square(x, dtype=np.float64).sum(axis=0)]))
    n, (mean, square) = sums[0], np.split(sums[1:] / sums[0], 2)
    spread = np.sqrt(np.maximum(square - mean ** 2, 0)) + 0.01
    p, u = with_one(good, mean, spread), with_one(drawn(vectors, vectors, rows), mean, spread)
    w = minimise(p, u, prior, np.zeros(p.shape[1]), np.zeros(p.shape[1] + 1))
    for _ in range(PASSES if n > len(u) else 0):
        whole = summed(vectors, lambda x, w=w: called_bad(with_one(x, mean, spread), w)) / n
        w = minimise(p, u, prior, w, whole - called_bad(u, w) / len(u), steps=100, rate=0.01)
    return QualityModel(mean, spread, w[:-1], float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from at most ``rows`` trusted documents, drawn by a hash of their ids, and
    from all documents as unlabelled ones.  Labels of the held-out fold are never read.

    Without trusted documents every text gets the prior as its score; without
    any labels the prior is one half.
    """
    known = (labels.where(F.col("quality").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.min("quality").alias("y")))
    share = known.agg(F.avg("y")).first()[0]
    prior = 0.5 if share is None else min(0.99, max(0.01, share))

    @F.arrow_udf("binary")
    def vector(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(white_space_words())
        for batch in texts:
            yield pa.array([row.tobytes() for row in features(batch, hasher)], pa.binary())

    vectors = stored(docs.select("doc_id", vector("text").alias("x")), "quality-vectors")
    good = drawn(vectors, known.where("y = 1"), rows)
    if not len(good):
        width = _KINDS ** 3 + 4
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), float(np.log(prior / (1 - prior))))
    return fit(good, vectors, prior, rows)


def quality_score(model: QualityModel) -> Column:
    """Probability between 0 and 1 that ``text`` is good; a null text counts as empty."""
    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(white_space_words())
        for batch in texts:
            yield pa.array(model.score(features(batch, hasher)).astype(np.float64))

    return score("text")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = GOOD_FROM) -> DataFrame:
    """``docs`` without the documents whose score is below ``threshold``."""
    score = fresh_name(docs, "score")
    return (docs.withColumn(score, quality_score(train(docs, labels)))
            .where(F.col(score) >= threshold).drop(score))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was kept from training."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    model = train(docs, read_corpus(spark, base_dir, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))
