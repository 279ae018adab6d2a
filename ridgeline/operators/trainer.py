"""Data-parallel iterative training.

Models fitted by many passes (gradient descent, EM, Lloyd's iterations, neural networks)
share one pattern: broadcast the current parameters with the task closure, let every
partition reduce its rows to a fixed-size vector of NumPy sums (gradients, losses,
moments), and merge those vectors with a tree reduction, so that neither the driver nor
a single task ever sees more than one parameter-sized vector per partition. The per-row
arithmetic runs vectorised on Arrow batches; no rows leave the executors.

Jobs built this way hold no code-generated plan per step (parameters change every
iteration and would otherwise be recompiled as literals), which keeps the cost of one
step close to the cost of scanning the cached input once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from ridgeline.session import ship_package

# Largest number of doubles (partitions × vector size) merged on the driver in one go;
# beyond it partial vectors are merged by executors in a tree first.
DRIVER_MERGE_LIMIT = 4_000_000
# Vectors up to this length are always merged on the driver (tens of thousands of
# partitions of them stay within a few hundred megabytes).
SMALL_VECTOR = 200
# Results of up to this many partitions are merged on the driver without a further stage.
FEW_PARTITIONS = 8
# Rows of a cached partition that an iterative fit reads in one task.
PASS_ROWS = 50_000


def packed(cached: DataFrame, rows: int = PASS_ROWS) -> DataFrame:
    """The rows of a cached table in as many partitions as they need, without a shuffle.

    A small table can come out of its joins in hundreds of nearly empty partitions, and a
    fit of many passes would start a task for each of them in every pass.
    """
    tasks = cached.sparkSession.sparkContext.defaultParallelism
    return cached.coalesce(max(tasks, math.ceil(cached.count() / rows)))


class _Shipped:
    """Parameters sent to the tasks of one job as a broadcast variable, released as soon
    as the job is done, so that repeated steps do not pile up copies in memory."""

    def __init__(self, df: DataFrame, payload):
        self.bc = df.sparkSession.sparkContext.broadcast(payload) if payload is not None else None

    def value(self):
        return None if self.bc is None else self.bc.value

    def release(self) -> None:
        if self.bc is not None:
            self.bc.destroy()


def partition_sum(df: DataFrame, fn: Callable[..., np.ndarray], size: int,
                  depth: int = 2, payload=None) -> np.ndarray:
    """Sum of ``fn(batch)`` over every Arrow batch of ``df``, a vector of length ``size``.

    ``fn`` must be additive over rows (a sum of per-row terms), which makes the result
    independent of how rows are split into partitions and batches. With ``payload``
    (large parameters) ``fn`` is called as ``fn(batch, payload)`` and the payload travels
    once per executor as a broadcast variable.
    """
    ship_package(df.sparkSession)
    shipped = _Shipped(df, payload)
    bc = shipped.bc

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        extra = () if bc is None else (bc.value,)
        acc = np.zeros(size)
        for pdf in batches:
            if len(pdf):
                acc += np.asarray(fn(pdf, *extra), dtype=float)
        yield pd.DataFrame({"g": [acc.tobytes()]})

    try:
        parts = df.mapInPandas(run, "g binary")
        if size <= SMALL_VECTOR or df.rdd.getNumPartitions() * size <= DRIVER_MERGE_LIMIT:
            # One small vector per partition: merging them on the driver saves a stage.
            return np.sum([np.frombuffer(r[0]) for r in parts.collect()] or
                          [np.zeros(size)], axis=0)
        vecs = parts.rdd.map(lambda r: np.frombuffer(r[0]))
        return vecs.treeReduce(np.add, depth=depth)
    finally:
        shipped.release()


def partition_results(df: DataFrame, fn: Callable[..., np.ndarray], size: int,
                      combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
                      depth: int = 2, payload=None) -> np.ndarray:
    """Like :func:`partition_sum` but merged with an associative ``combine``, within a
    partition as well as between them: a task holds one Arrow batch at a time."""
    def whole(frames: Iterator[pd.DataFrame], *extra) -> np.ndarray:
        return reduce(combine, (np.asarray(fn(f, *extra), dtype=float) for f in frames))

    return stream_results(df, whole, combine, depth, payload)


def stream_results(df: DataFrame, fn: Callable[..., np.ndarray],
                   combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
                   depth: int = 2, payload=None) -> np.ndarray:
    """Like :func:`partition_results`, but ``fn`` gets an iterator over all Arrow batches of the
    partition (used for local training that is then averaged)."""
    ship_package(df.sparkSession)
    shipped = _Shipped(df, payload)
    bc = shipped.bc

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        extra = () if bc is None else (bc.value,)
        frames = (b for b in batches if len(b))
        first = next(frames, None)
        if first is not None:
            yield pd.DataFrame({"g": [np.asarray(fn(chain([first], frames), *extra), dtype=float).tobytes()]})

    try:
        parts = df.mapInPandas(run, "g binary")
        if df.rdd.getNumPartitions() <= FEW_PARTITIONS:
            return reduce(combine, [np.frombuffer(r[0]) for r in parts.collect()])
        return parts.rdd.map(lambda r: np.frombuffer(r[0])).treeReduce(combine, depth=depth)
    finally:
        shipped.release()


def cached_matrices(df: DataFrame) -> tuple[RDD, RDD]:
    """The rows of a table of numbers as cached matrices, one per Arrow batch.

    A pass over them with :func:`matrix_sum` is a job without a query plan; planning a pass
    over a table that comes from many joins takes longer than the pass. The second
    result holds the matrices in as many partitions as they need, see :func:`packed`;
    unpersist the first when the fit is done.
    """
    ship_package(df.sparkSession)
    width = len(df.columns)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"g": [frame.to_numpy(dtype=float).tobytes()]})

    cached = df.mapInPandas(pack, "g binary").rdd.map(lambda r: np.frombuffer(r[0]).reshape(-1, width)) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    tasks = df.sparkSession.sparkContext.defaultParallelism
    return cached, cached.coalesce(max(tasks, math.ceil(cached.map(len).sum() / PASS_ROWS)))


def matrix_sum(matrices: RDD, fn: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of ``fn(matrix)``, a vector of length ``size``, over all matrices."""
    parts = matrices.mapPartitions(lambda own: [sum(map(fn, own), np.zeros(size))])
    if parts.getNumPartitions() * size <= DRIVER_MERGE_LIMIT:
        return np.sum(parts.collect(), axis=0)
    return parts.treeReduce(np.add)


def softmax_rows(Z: np.ndarray) -> np.ndarray:
    """Row-wise max-shifted softmax."""
    Z = Z - Z.max(axis=1, keepdims=True)
    E = np.exp(Z)
    return E / E.sum(axis=1, keepdims=True)
