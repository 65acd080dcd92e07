"""Groups of linked rows inside one task, for blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINKS = "a bigint, b bigint"


def link_sets(values: np.ndarray, first: np.ndarray,
              linked: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """A group number for every set; linked sets, directly or through others, share one.

    Set i is ``values[first[i]:first[i + 1]]``, without repeats.  ``linked(i, others,
    overlaps)`` says which of the sets ``others``, with so many values in common
    with i, are linked to it.  Sets already in one group are not compared again,
    so a group of near copies takes about as many steps as it has members.
    """
    n = len(first) - 1
    group = np.arange(n)
    known, code, times = np.unique(values, return_inverse=True, return_counts=True)
    # A value that one set alone has is in no overlap.
    shared = times[code] > 1
    first = np.concatenate(([0], np.cumsum(shared)))[first]
    code = code[shared]
    mark = np.zeros(len(known), bool)
    for i in range(n - 1):
        own = code[first[i]:first[i + 1]]
        rest = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        if not len(own) or not len(rest):
            continue
        mark[own] = True
        size = first[rest + 1] - first[rest]
        ends = np.cumsum(size)
        if 4 * ends[-1] < len(code) - first[i + 1]:
            # Few are left outside the group; only their values are looked at.
            at = np.arange(ends[-1]) + np.repeat(first[rest] - ends + size, size)
        else:
            at, ends = slice(first[i + 1], None), first[rest + 1] - first[i + 1]
        sums = np.concatenate(([0], np.cumsum(mark[code[at]], dtype=np.int32)))
        mark[own] = False
        overlap = sums[ends] - sums[ends - size]
        near = np.flatnonzero(overlap)
        if len(near):
            near = rest[near[linked(i, rest[near], overlap[near])]]
        if len(near):
            group[np.isin(group, group[near])] = group[i]
    return group


def stars(ids: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id with the smallest of its group, for all but the smallest themselves."""
    _, number = np.unique(group, return_inverse=True)
    least = np.full(number.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, number, ids)
    away = ids != least[number]
    return ids[away], least[number][away]


def runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows that agree in the first ``keys`` columns, from sorted batches."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
        turns = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        table = pa.Table.from_batches([batch])
        for start, end in zip([0, *turns], [*turns, batch.num_rows], strict=True):
            key = tuple(c[start] for c in columns)
            if key != last and held:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, end - start))
            last = key
    if held:
        yield pa.concat_tables(held)


def block_pairs(rows: DataFrame, key: str, blocks: Column, spread: Column) -> DataFrame:
    """``rows`` with columns one and two, so that rows that agree in ``key``, one and
    two make groups of bounded size in which every two rows of a key meet.

    A key has ``blocks`` blocks, most have one.  Of a larger one, every two blocks
    meet in a group of their own.
    """
    own = F.pmod(spread, F.col("blocks"))
    return (rows.withColumn("blocks", blocks.cast("bigint")).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .withColumn("one", F.least("own", "other")).withColumn("two", F.greatest("own", "other"))
            .drop("blocks", "own", "other"))
