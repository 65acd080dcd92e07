"""Text and JSON helpers against plain-Python versions of their rules.

All strings here are made up for the tests.
"""

from __future__ import annotations

import json
import re
import unicodedata

from pyspark.sql import functions as F

from bazaar.functions.jsontext import object_pairs
from bazaar.plans.catalog import review_chunks
from bazaar.sources.tables import read_table

SAMPLES = ["Straße  Café\t", "Café straSSe", " a\u00a0b\n\nc ", "", "ÀÉÎ ǰ x",
           "plain", "\tMIXED Case \u00a0 text\t"]


def test_object_pairs_keep_values_as_written(spark):
    texts = ['{"qty":1,"amount":129.00,"coupon":null,"ctx":{"ab":"B"},"s":"a\\"b\\u00e9","ok":true}',
             '{"page":"/p/1","r', '[1,2]', '{}', None, '5', '{"nested":[1.50,{"x":null}]}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(object_pairs("t").alias("p")).collect()]
    assert [(x.key, x.value) for x in got[0]] == [
        ("qty", "1"), ("amount", "129.00"), ("coupon", None), ("ctx", '{"ab":"B"}'),
        ("s", 'a"bé'), ("ok", "true")]
    assert got[1] is None and got[2] is None and got[3] == [] and got[4] is None and got[5] is None
    assert [(x.key, x.value) for x in got[6]] == [("nested", '[1.50,{"x":null}]')]


def _chunks(body: str, limit: int = 500) -> list[str]:
    out, cur = [], None
    for w in re.split(r"\s+", body):
        if not w:
            continue
        if cur is None:
            cur = w
        elif len(cur) + 1 + len(w) <= limit:
            cur = cur + " " + w
        else:
            out.append(cur)
            cur = w
    if cur is not None:
        out.append(cur)
    return out


def test_review_chunks_match_greedy_packing(spark, odd):
    got = {}
    for r in review_chunks(spark, odd).collect():
        got.setdefault(r.review_id, []).append((r.chunk_no, r.chunk, r.n_chars))
    bodies = {r.review_id: r.body for r in read_table(spark, odd, "reviews")
              .where(F.col("body").isNotNull()).collect()}
    for rid, body in bodies.items():
        want = _chunks(body)
        have = [c for _, c, _ in sorted(got.get(rid, []))]
        assert have == want, rid
        assert all(n == len(c) for _, c, n in got.get(rid, []))
        assert " ".join(have) == " ".join(w for w in re.split(r"\s+", body) if w)


def test_props_keyvalues_against_parsed_json(spark, odd):
    """Every valid object's members appear once with their value; numbers keep
    their source text, strings their content, nested values their meaning."""
    from bazaar.plans.activity import activity_props_keyvalues

    got = {}
    for r in activity_props_keyvalues(spark, odd).collect():
        got.setdefault(r.event_id, []).append((r.key, r.value))
    raw = read_table(spark, odd, "activity").select("event_id", "received_ts", "props").collect()
    first = {}
    for r in sorted(raw, key=lambda r: r.received_ts):
        first.setdefault(r.event_id, r.props)
    for eid, props in first.items():
        try:
            obj = json.loads(props) if props is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict) or not obj:
            assert eid not in got
            continue
        pairs = dict(got[eid])
        assert list(pairs) == list(obj)
        for key, value in obj.items():
            text = pairs[key]
            if value is None:
                assert text is None
            elif isinstance(value, str):
                assert text == value
            else:
                assert json.loads(text) == value
                if isinstance(value, (int, float)) and not isinstance(value, bool):
                    assert text in props


def test_review_unicode_normalized_on_table(spark, odd):
    """Checked with an independent spelling of the rule and its laws."""
    from bazaar.plans.catalog import review_unicode_normalized

    def rule(text):
        folded = unicodedata.normalize("NFC", text).casefold()
        return " ".join(w for w in re.split(r"[ \t\n\r\f\v\u00a0]+", folded) if w)

    got = {r.review_id: (r.body_norm, r.changed) for r in review_unicode_normalized(spark, odd).collect()}
    bodies = {r.review_id: r.body for r in read_table(spark, odd, "reviews")
              .where(F.col("body").isNotNull()).collect()}
    assert set(got) == set(bodies)
    for rid, body in bodies.items():
        norm, changed = got[rid]
        assert norm == rule(body)
        assert changed == (norm != body)
        assert rule(norm) == norm
        assert rule(unicodedata.normalize("NFD", body)) == norm
        assert rule(body.upper()) == rule(norm.upper())
