from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm.corpus import held_out, read_corpus
from bazaar.llm.quality import fit, quality_report, quality_score, train
from tests.llm.conftest import words


@pytest.fixture(scope="module")
def docs(spark):
    """Sentences are good; lists of numbers and repeated words are not."""
    rng = random.Random(6)

    def text(i: int) -> str:
        if i % 4:
            return " ".join(w.capitalize() + "." if rng.random() < 0.1 else "re" + w.strip("w0123456789") + "ading"
                            for w in words(rng, 60)) + " End."
        return rng.choice([" ".join(str(rng.random()) for _ in range(40)), "buy now " * 40, "!!! $$ ## " * 20])

    return spark.createDataFrame([(i, text(i), int(i % 4 > 0)) for i in range(1200)],
                                 "doc_id bigint, text string, quality int").cache()


def test_good_documents_of_the_held_out_fold_score_above_bad_ones(docs):
    model = train(docs, docs.select("doc_id", "quality"))
    scored = docs.where(held_out()).select("quality", quality_score(model).alias("score")).collect()
    assert min(r.score for r in scored if r.quality) > max(r.score for r in scored if not r.quality)


def test_predictions_for_held_out_labels(spark, sf001):
    labels = read_corpus(spark, sf001, "labels").where("quality IS NOT NULL").select("doc_id", "quality")
    rows = quality_report(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and sum(r.predicted == r.quality for r in rows) >= 0.97 * len(rows)


def test_labels_of_the_held_out_fold_do_not_count(docs):
    labels = docs.select("doc_id", F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality")).alias("quality"))
    one, other = train(docs, docs.select("doc_id", "quality")), train(docs, labels)
    assert np.allclose(one.weights, other.weights, atol=1e-3)


def test_without_trusted_documents_all_have_the_prior(docs):
    model = train(docs, docs.select("doc_id", F.lit(None).cast("int").alias("quality")))
    assert {r[0] for r in docs.select(quality_score(model)).distinct().collect()} == {0.5}


@pytest.mark.parametrize("rows", [400, 10_000])
def test_risk_of_positive_and_unlabelled_rows_finds_the_border(spark, rows):
    """With a small sample, too, as the passes over all rows correct it."""
    rng = np.random.default_rng(1)
    good, bad = (rng.normal(at, 1, (4000, 3)).astype(np.float32) for at in (1.5, -1.5))
    mixed = np.concatenate([good[:1500], bad[:3500]])
    vectors = spark.createDataFrame([(i, x.tobytes()) for i, x in enumerate(mixed)], "doc_id bigint, x binary")
    model = fit(good[1500:], vectors, 0.3, rows)
    assert np.allclose(model.mean, mixed.mean(axis=0), atol=1e-4) and np.allclose(model.spread, mixed.std(axis=0) + 0.01, atol=1e-3)
    assert (model.score(good[:1500]) > 0.5).mean() > 0.95 and (model.score(bad) < 0.5).mean() > 0.95


def test_passes_over_all_rows_lead_to_the_fit_on_all_rows(spark):
    rng = np.random.default_rng(2)
    good, bad = (rng.normal(at, 1, (3000, 3)).astype(np.float32) for at in (0.7, -0.7))
    vectors = spark.createDataFrame([(i, x.tobytes()) for i, x in enumerate(np.concatenate([good, bad]))],
                                    "doc_id bigint, x binary").cache()
    whole, sampled = (fit(good, vectors, 0.5, rows) for rows in (6000, 300))
    assert np.allclose(np.append(whole.weights, whole.bias), np.append(sampled.weights, sampled.bias), atol=0.1)
