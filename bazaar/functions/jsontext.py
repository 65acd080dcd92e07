"""Splitting a JSON object's text into top-level (key, value text) pairs.

Values keep their text as written: strings are unescaped, JSON null becomes
null, numbers keep their digits exactly (``129.00`` stays ``129.00``), and
objects and arrays are re-written compactly with their numbers untouched.
Spark's JSON readers re-format numbers, hence this small helper; it runs in
Arrow batches on the executors.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _Num(str):
    """A JSON number kept as its source text."""


class _Obj(list):
    """A JSON object as its (key, value) members in order; repeated keys are an error."""

    def __init__(self, members=()):
        super().__init__(members)
        if len({key for key, _ in self}) < len(self):
            raise ValueError("repeated key")


def _compact(v) -> str:
    if isinstance(v, _Num):
        return str(v)
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if not isinstance(v, _Obj):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x)
                          for k, x in v) + "}"


def _pairs(text):
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_float=_Num, parse_int=_Num,
                         parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)),
                         object_pairs_hook=_Obj)
    except ValueError:
        return None
    if not isinstance(obj, _Obj):
        return None
    out = []
    for key, value in obj:
        if value is None:
            out.append({"key": key, "value": None})
        elif isinstance(value, str) and not isinstance(value, _Num):
            out.append({"key": key, "value": value})
        else:
            out.append({"key": key, "value": _compact(value)})
    return out


PAIRS_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]))


@F.pandas_udf(PAIRS_TYPE)
def _object_pairs(texts: pd.Series) -> pd.Series:
    return texts.map(_pairs)


def object_pairs(c) -> Column:
    """Array of (key, value) structs of a JSON object's top-level members;
    null when the text is not a JSON object."""
    return _object_pairs(F.col(c) if isinstance(c, str) else c)
