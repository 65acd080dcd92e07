"""The insults are invented words, written here only for the tests."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from bazaar.llm.toxicity import Restorer, choose_rules, log_probabilities, toxicity_score, train, trigram_counts
from tests.llm.conftest import DOCS

INSULTS = ["blorkface", "snarfling", "grudwit"]
NEUTRAL = ["the", "garden", "opens", "early", "seven", "people", "walked", "along", "river", "banks", "without", "noise"]
DISGUISES = [str, str.upper, " ".join, lambda w: w.replace("a", "4").replace("i", "1").replace("o", "0"),
             lambda w: w.replace("r", "rrrr", 1)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    made = []
    for i in range(900):
        own = [rng.choice(NEUTRAL) for _ in range(rng.randrange(5, 40))]
        toxic = int(i % 6 == 0)
        if toxic:
            own.insert(rng.randrange(1, len(own)), rng.choice(DISGUISES)(rng.choice(INSULTS)))
        made.append((i, " ".join(own), toxic))
    return made


@pytest.fixture(scope="module")
def model(spark, rows):
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text, _ in rows], DOCS)
    return train(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id bigint, toxic int"))


@pytest.fixture(scope="module")
def restore(spark):
    """Knows the words as they are mostly written."""
    texts = spark.createDataFrame([(" ".join(NEUTRAL + INSULTS),)] * 50, "text string")
    return Restorer(log_probabilities(trigram_counts(texts)))


def test_disguised_words_are_restored(restore):
    for disguise in DISGUISES:
        assert restore(f"you {disguise('blorkface')} there") == "you blorkface there"


def test_signs_in_a_row_and_at_the_end_are_restored(restore):
    for disguised, word in (("5n4rf11ng", "snarfling"), ("grudw17", "grudwit"), ("810rkf4c3", "blorkface")):
        assert restore(f"you {disguised} there") == f"you {word} there"


def test_borders_of_spaced_words_are_found(restore):
    assert restore("you " + " ".join("grudwitsnarfling") + " there") == "you grudwit snarfling there"


def test_plain_text_stays_as_it_is(restore):
    for text in ("in 1999 we paid $40, or 3.5 percent", "a b and c", "room 12b at 10:30", "the river..."):
        assert restore(text) == text


def test_codes_and_units_stay_where_numbers_are_usual(spark):
    usual = " ".join(NEUTRAL) + " in 1999 at 10:30, 2500 x 1080p, 500mb, 40kg"
    restore = Restorer(log_probabilities(trigram_counts(spark.createDataFrame([(usual,)] * 50, "text string"))))
    for text in ("1080p and 500mb", "h264", "b2b", "750mb"):
        assert restore(text) == text


def test_held_out_documents_are_told_apart(spark, rows, model):
    held_out = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0]
    scored = spark.createDataFrame(held_out, "doc_id bigint, text string, toxic int").select(
        "toxic", toxicity_score(model).alias("score")).collect()
    right = sum((r.score >= 0.5) == bool(r.toxic) for r in scored)
    assert right >= 0.97 * len(scored)


def test_labels_of_the_held_out_fold_do_not_count(spark, rows, model):
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text, _ in rows], DOCS)
    turned = spark.createDataFrame([(i, 1 - y if zlib.crc32(str(i).encode()) % 5 == 0 else y) for i, _, y in rows],
                                   "doc_id bigint, toxic int")
    assert train(docs, turned).rules == model.rules


def test_an_insult_that_always_came_with_others_counts_alone():
    toxic = [{"=grudwit", "=snarfling"}] * 20 + [{"=grudwit"}] * 20
    rules, otherwise = choose_rules({"=grudwit": (40, 40), "=snarfling": (20, 20)}, toxic, 400, 40)
    assert rules["=snarfling"] > 0.9 and otherwise < 0.1


def test_null_and_empty_texts_have_the_same_score(spark, model):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a" * 300_000)], "doc_id bigint, text string")
    scores = [r.score for r in docs.select(toxicity_score(model).alias("score")).collect()]
    assert scores[0] == scores[1] and all(0 <= s < 0.5 for s in scores)


def test_trigrams_are_counted_over_block_borders(spark):
    text = "ab" * ((1 << 19) + 10)
    counts = trigram_counts(spark.createDataFrame([(text,), (None,)], "text string").select(F.col("text")))
    assert counts.sum() == len(text) - 2
    assert log_probabilities(counts).shape == (28, 28, 28)
