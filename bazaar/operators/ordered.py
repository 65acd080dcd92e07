"""Per-key ordered scans that stay parallel when one key is very large.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to a
single task.  When one account or product holds a large share of all rows
(a monitoring probe, a best-selling product) that task becomes the whole job.

The operators here split each key's rows into *chunks* by a value that never
decreases along the order (typically the hour of the ordering timestamp):

1. a window over ``(key, chunk)`` computes the answer inside each chunk;
2. a small per-chunk summary (row count, sums, first/last rows) is built from
   the same partitioning, so it costs no extra shuffle of the rows;
3. a window over the per-chunk summaries of each key carries values across
   chunk boundaries (offsets, last rows of earlier chunks);
4. the summaries are joined back on ``(key, chunk)`` and combined.

Only step 1 touches all rows, and it is spread over ``(key, chunk)``.  The
per-chunk table has at most one row per key and chunk, and is built from
plain aggregates of the rows wherever possible, so that the rows are shuffled
once.  Results are exact and identical to the plain window.

Sessions need even less: with buckets exactly one gap wide, two rows of a
bucket are always less than a gap apart, so a session can only start at a
bucket's first row and per-bucket aggregates decide everything
(``session_buckets``).

Keys are carried as one struct column: struct equality treats null fields as
equal, so a null key is one group like any other, and the same column drives
the window partitioning, the per-chunk aggregate and the join back, so the
rows are shuffled once.
The ``order`` columns must give a total order inside a key, and ``chunk``
must be a column that is non-decreasing along that order.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"
_LPOS = "_lpos"
_PK = "_pk"


def _as_cols(names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def _order_exprs(order) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def _with_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add the struct key column (a constant when there are no keys)."""
    return df.withColumn(_PK, F.struct(*keys) if keys else F.struct(F.lit(0).alias("_all")))


def _join_back(rows: DataFrame, chunks: DataFrame) -> DataFrame:
    """Attach per-chunk values to the rows on (key struct, chunk)."""
    renamed = chunks.withColumnRenamed(_PK, "_ck_pk").withColumnRenamed(_CHUNK, "_ck_chunk")
    cond = (rows[_PK] == renamed["_ck_pk"]) & (rows[_CHUNK] == renamed["_ck_chunk"])
    return rows.join(renamed, cond, "left").drop("_ck_pk", "_ck_chunk")


def running_sums(df: DataFrame, keys, order, chunk: Column,
                 sums: dict[str, Column]) -> DataFrame:
    """Add inclusive running sums per key along ``order``.

    ``sums`` maps output names to numeric expressions; use ``F.lit(1)`` for a
    running count (the 1-based position of the row within its key).
    """
    keys = _as_cols(keys)
    w = Window.partitionBy(_PK, _CHUNK).orderBy(*_order_exprs(order))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = _with_key(df, keys).withColumn(_CHUNK, chunk)
    for name, expr in sums.items():
        rows = rows.withColumn(f"_v_{name}", expr).withColumn(
            f"_l_{name}", F.sum(f"_v_{name}").over(running))
    per_chunk = rows.groupBy(_PK, _CHUNK).agg(
        *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums])
    wc = Window.partitionBy(_PK).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    for name in sums:
        per_chunk = per_chunk.withColumn(f"_o_{name}", F.sum(f"_t_{name}").over(wc))
    per_chunk = per_chunk.select(_PK, _CHUNK, *[f"_o_{name}" for name in sums])
    out = _join_back(rows, per_chunk)
    for name in sums:
        local = F.col(f"_l_{name}")
        offset = F.col(f"_o_{name}")
        out = out.withColumn(name, F.when(offset.isNull(), local).otherwise(local + offset))
    drop = [c for name in sums for c in (f"_v_{name}", f"_l_{name}", f"_o_{name}")]
    return out.drop(*drop, _CHUNK, _PK)


def neighbours(df: DataFrame, keys, order, chunk: Column,
               lags: dict[str, tuple[Column, int]] | None = None,
               leads: dict[str, tuple[Column, int]] | None = None) -> DataFrame:
    """Add values of earlier / later rows of the same key.

    ``lags`` maps an output name to ``(expression, k)``: the expression's value
    on the row ``k`` places earlier (null when there is none).  ``leads`` is
    the same for later rows.  Any ``k`` >= 1 is exact: each chunk carries its
    first and last ``k`` rows to its neighbours.
    """
    keys = _as_cols(keys)
    lags = lags or {}
    leads = leads or {}
    k_back = max([k for _, k in lags.values()], default=0)
    k_fwd = max([k for _, k in leads.values()], default=0)
    if k_back <= 1 and k_fwd <= 1:
        return _adjacent(df, keys, order, chunk, lags, leads)
    order_exprs = _order_exprs(order)
    w = Window.partitionBy(_PK, _CHUNK).orderBy(*order_exprs)
    rows = _with_key(df, keys).withColumn(_CHUNK, chunk).withColumn(_LPOS, F.row_number().over(w))
    rows = rows.withColumn("_csize", F.count(F.lit(1)).over(Window.partitionBy(_PK, _CHUNK)))
    names = list(lags) + list(leads)
    exprs = {**{n: e for n, (e, _) in lags.items()}, **{n: e for n, (e, _) in leads.items()}}
    value = F.struct(*[exprs[n].alias(n) for n in names])
    rows = rows.withColumn("_val", value)
    for name, (_, k) in lags.items():
        rows = rows.withColumn(f"_lag_{name}", F.lag(F.col("_val")[name], k).over(w))
    for name, (_, k) in leads.items():
        rows = rows.withColumn(f"_lead_{name}", F.lead(F.col("_val")[name], k).over(w))

    # Per chunk: its first k_fwd and last k_back values, in order.
    edge = (F.col(_LPOS) <= k_fwd) | (F.col(_LPOS) > F.col("_csize") - k_back)
    per_chunk = (rows.where(edge)
                 .groupBy(_PK, _CHUNK)
                 .agg(F.sort_array(F.collect_list(F.struct(F.col(_LPOS), F.col("_val"))))
                      .alias("_edge"), F.first("_csize").alias("_n")))
    per_chunk = per_chunk.select(
        _PK, _CHUNK,
        F.transform(F.filter("_edge", lambda e: e[_LPOS] > F.col("_n") - k_back),
                    lambda e: e["_val"]).alias("_tail"),
        F.transform(F.filter("_edge", lambda e: e[_LPOS] <= k_fwd),
                    lambda e: e["_val"]).alias("_head"))
    wc = Window.partitionBy(_PK).orderBy(_CHUNK)
    # Values before the chunk: tails of up to k_back earlier chunks, oldest first.
    per_chunk = per_chunk.withColumn(
        "_before", F.flatten(F.collect_list("_tail").over(wc.rowsBetween(-max(k_back, 1), -1))))
    per_chunk = per_chunk.withColumn(
        "_after", F.flatten(F.collect_list("_head").over(wc.rowsBetween(1, max(k_fwd, 1)))))
    per_chunk = per_chunk.select(_PK, _CHUNK, "_before", "_after")
    out = _join_back(rows, per_chunk)
    for name, (_, k) in lags.items():
        # Row at local position p needs the (k - p + 1)-th value from the end of _before.
        idx = F.size("_before") - (F.lit(k) - F.col(_LPOS))
        from_before = F.when(idx >= 1, F.element_at("_before", idx.cast("int"))[name])
        out = out.withColumn(name, F.when(F.col(_LPOS) > k, F.col(f"_lag_{name}"))
                             .otherwise(from_before))
    for name, (_, k) in leads.items():
        idx = F.lit(k) - (F.col("_csize") - F.col(_LPOS))
        from_after = F.when(idx <= F.size("_after"), F.element_at("_after", idx.cast("int"))[name])
        out = out.withColumn(name, F.when(F.col(_LPOS) + k <= F.col("_csize"),
                                          F.col(f"_lead_{name}")).otherwise(from_after))
    drop = [f"_lag_{n}" for n in lags] + [f"_lead_{n}" for n in leads]
    return out.drop(*drop, "_before", "_after", "_val", "_csize", _LPOS, _CHUNK, _PK)


def _adjacent(df: DataFrame, keys: list[str], order, chunk: Column,
              lags: dict, leads: dict) -> DataFrame:
    """``neighbours`` for distance 1: each chunk's first and last rows are
    aggregates (``min_by`` / ``max_by`` on the order), so the per-chunk table
    needs no window, and the window inside chunks runs on the rows as joined,
    which are shuffled once."""
    order_exprs = _order_exprs(order)
    names = list(lags) + list(leads)
    exprs = {**{n: e for n, (e, _) in lags.items()}, **{n: e for n, (e, _) in leads.items()}}
    base = (_with_key(df, keys).withColumn(_CHUNK, chunk)
            .withColumn("_val", F.struct(*[exprs[n].alias(n) for n in names])))
    rank = F.struct(*order_exprs)
    per_chunk = base.groupBy(_PK, _CHUNK).agg(
        F.min_by("_val", rank).alias("_head"), F.max_by("_val", rank).alias("_tail"))
    wc = Window.partitionBy(_PK).orderBy(_CHUNK)
    per_chunk = per_chunk.select(_PK, _CHUNK, F.lag("_tail").over(wc).alias("_before"),
                                 F.lead("_head").over(wc).alias("_after"))
    rows = _join_back(base, per_chunk)
    w = Window.partitionBy(_PK, _CHUNK).orderBy(*order_exprs)
    rows = (rows.withColumn(_LPOS, F.row_number().over(w))
            .withColumn("_csize", F.count(F.lit(1)).over(Window.partitionBy(_PK, _CHUNK))))
    for name in lags:
        rows = rows.withColumn(name, F.when(F.col(_LPOS) == 1, F.col("_before")[name])
                               .otherwise(F.lag(F.col("_val")[name]).over(w)))
    for name in leads:
        rows = rows.withColumn(name, F.when(F.col(_LPOS) == F.col("_csize"), F.col("_after")[name])
                               .otherwise(F.lead(F.col("_val")[name]).over(w)))
    return rows.drop("_val", "_before", "_after", _LPOS, "_csize", _CHUNK, _PK)


def carry_last(df: DataFrame, keys, order, chunk: Column, value: Column,
               name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` at or before each row of its key.

    This is the building block of backward as-of joins: union the lookup rows
    (carrying ``value``) with the probe rows (``value`` null), order them so
    that a lookup row sorts before a probe row it should match, and carry the
    last lookup value forward.

    Each chunk's last value is an aggregate of the rows themselves (``max_by``
    on the order), so it needs no window and the rows are shuffled once.
    """
    keys = _as_cols(keys)
    order_exprs = _order_exprs(order)
    w = Window.partitionBy(_PK, _CHUNK).orderBy(*order_exprs)
    base = _with_key(df, keys).withColumn(_CHUNK, chunk).withColumn("_cv", value)
    rank = F.when(F.col("_cv").isNotNull(), F.struct(*order_exprs))
    per_chunk = base.groupBy(_PK, _CHUNK).agg(F.max_by("_cv", rank).alias("_chunk_last"))
    wc = Window.partitionBy(_PK).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.select(
        _PK, _CHUNK, F.last("_chunk_last", ignorenulls=True).over(wc).alias("_carried"))
    rows = _join_back(base, per_chunk)
    rows = rows.withColumn("_local", F.last("_cv", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    out = rows.withColumn(name, F.coalesce(F.col("_local"), F.col("_carried")))
    return out.drop("_cv", "_local", "_carried", _CHUNK, _PK)


def session_buckets(df: DataFrame, keys, ts: str, gap_seconds: int,
                    aggs: dict[str, Column] | None = None) -> DataFrame:
    """Per key and gap-wide time bucket: first and last time, row count, any
    extra aggregates, and the bucket's session number.

    Buckets are ``gap_seconds`` wide, so two rows of one bucket are always
    less than a gap apart and belong to the same session: a session can only
    start at a bucket's first row, when it lies a gap or more after the last
    row of the key's previous non-empty bucket (or there is none).  Sessions
    are therefore found from per-bucket aggregates alone (combined map-side)
    and a window over each key's buckets; no task sorts a key's rows.

    Returns ``keys``, ``_bucket``, ``_first``, ``_last``, ``_n``, the extra
    aggregates and ``session_index`` (from 1 per key, in time order).
    """
    keys = _as_cols(keys)
    gap = gap_seconds * 1_000_000
    bucket = F.floor(F.unix_micros(F.col(ts)) / F.lit(gap)).cast("bigint")
    extra = [expr.alias(name) for name, expr in (aggs or {}).items()]
    per = df.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n"), *extra)
    w = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last = F.lag("_last").over(w)
    opens = F.when(prev_last.isNull()
                   | (F.unix_micros("_first") - F.unix_micros(prev_last) >= gap), 1).otherwise(0)
    per = per.withColumn("_open", opens)
    return per.withColumn("session_index", F.sum("_open").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")).drop("_open")


def session_numbers(df: DataFrame, keys, ts: str, gap_seconds: int,
                    name: str = "session_index") -> DataFrame:
    """Number each key's sessions from 1 in time order: a row opens a new
    session when it is the key's first or comes ``gap_seconds`` or more after
    the previous row.  Exact, via ``session_buckets`` and one join back."""
    keys = _as_cols(keys)
    gap = gap_seconds * 1_000_000
    numbered = session_buckets(df, keys, ts, gap_seconds).select(
        F.struct(*keys).alias("_sk"), "_bucket", F.col("session_index").alias(name))
    rows = (df.withColumn("_sk", F.struct(*keys))
            .withColumn("_bucket", F.floor(F.unix_micros(F.col(ts)) / F.lit(gap)).cast("bigint")))
    return rows.join(numbered, ["_sk", "_bucket"], "left").drop("_sk", "_bucket")


def _earlier_maxima(keyed: DataFrame, order: str, values: dict[str, Column], chunk: Column) -> DataFrame:
    """One row per key struct and distinct ``order``, with the greatest of each value
    over the key's rows whose ``order`` is strictly smaller (null when there is none)."""
    inst = keyed.groupBy(_PK, order).agg(*[F.max(v).alias(f"_m_{n}") for n, v in values.items()]).withColumn(_CHUNK, chunk)
    w = Window.partitionBy(_PK, _CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inst = inst.withColumns({f"_local_{n}": F.max(f"_m_{n}").over(w) for n in values})
    per_chunk = inst.groupBy(_PK, _CHUNK).agg(*[F.max(f"_m_{n}").alias(f"_cm_{n}") for n in values])
    wc = Window.partitionBy(_PK).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.select(_PK, _CHUNK, *[F.max(f"_cm_{n}").over(wc).alias(f"_prior_{n}") for n in values])
    return _join_back(inst, per_chunk).select(
        _PK, order, *[F.greatest(f"_local_{n}", f"_prior_{n}").alias(n) for n in values])


def maxima_before(df: DataFrame, keys, order: str, values: dict[str, Column], chunk: Column) -> DataFrame:
    """One row per key and distinct ``order``: the greatest of each of ``values`` over
    the key's rows whose ``order`` is strictly smaller (null when there is none).

    Works like ``max_before`` without going back to the rows.
    """
    keys = _as_cols(keys)
    found = _earlier_maxima(_with_key(df, keys), order, values, chunk)
    return found.select(*[F.col(_PK)[k].alias(k) for k in keys], order, *values)


def max_before(df: DataFrame, order: str, value: str, chunk: Column, name: str,
               keys=None) -> DataFrame:
    """Add ``name``: the greatest ``value`` over rows of the same key whose
    ``order`` is strictly smaller (null when there is none).  Without ``keys``
    the whole frame is one group.

    Computed on the distinct ``order`` instants of each key: a running maximum
    inside each chunk of instants plus the maxima of earlier chunks, so no
    task sorts a whole key.  ``chunk`` must be non-decreasing in ``order``.
    """
    base = _with_key(df, _as_cols(keys) if keys else [])
    inst = _earlier_maxima(base, order, {name: F.col(value)}, chunk).withColumnsRenamed({_PK: "_ik", order: "_o"})
    cond = (base[_PK] == inst["_ik"]) & (base[order] == inst["_o"])
    return base.join(inst, cond, "left").drop("_o", "_ik", _PK)
