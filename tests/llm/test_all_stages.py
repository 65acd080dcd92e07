"""What holds for every job that takes documents and returns them: odd rows, empty
tables and clashing column names do no harm."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bazaar.llm import decontaminate, exact_dups, line_dups, mixing, near_dups, pii, quality, toxicity
from tests.llm.conftest import CLASHING


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, 0) for i in range(50)] + [(3, None, None), (None, 1, 1), (9, 1, 0)],
                                 "doc_id bigint, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11"), (2, None), (None, "w1"), (3, "")],
                                 "item_id bigint, text string")


JOBS = {
    "toxicity": lambda docs, labels, items: toxicity.remove_toxic(docs, labels),
    "quality": lambda docs, labels, items: quality.keep_good(docs, labels, threshold=0.0),
    "exact copies": lambda docs, labels, items: exact_dups.drop_copies(docs),
    "near copies": lambda docs, labels, items: near_dups.keep_one(docs),
    "test passages": lambda docs, labels, items: decontaminate.remove_contaminated(docs, items),
    "test passages cut": lambda docs, labels, items: decontaminate.cut_contaminated(docs, items),
    "source mix": lambda docs, labels, items: mixing.emit_copies(docs),
    "repeated lines": lambda docs, labels, items: line_dups.drop_repeated_lines(docs),
    "personal data": lambda docs, labels, items: pii.redact(docs),
}


@pytest.mark.parametrize("job", JOBS)
def test_odd_rows_and_clashing_names(odd_docs, labels, benchmark, job):
    wide = odd_docs.select("*", *[F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in CLASHING])
    kept = JOBS[job](wide, labels, benchmark)
    assert kept.columns == wide.columns
    rows = kept.collect()
    assert rows
    # The other columns still belong to their documents.
    assert all(r[c] == (None if r.doc_id is None else f"{c}{r.doc_id}") for r in rows for c in CLASHING)


@pytest.mark.parametrize("job", JOBS)
def test_empty_table(no_docs, labels, benchmark, job):
    kept = JOBS[job](no_docs, labels.limit(0), benchmark.limit(0))
    assert kept.columns == no_docs.columns and kept.collect() == []


def test_pipeline(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    mixed = corpus_pipeline.run(spark, tiny)
    assert mixed.columns == docs.columns
    assert 0 < mixed.select("doc_id").distinct().count() < docs.count()
    assert mixed.exceptAll(docs).select("doc_id").join(docs, "doc_id", "left_anti").isEmpty()
