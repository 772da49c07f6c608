"""The window chain: summary_n = summarize(window_n points + summary_{n-1}).

The chain is sequential inside a feed, so parallelism comes from running all
feeds at once and from keeping each unit of work bounded:

* every feed's windows are cut into blocks of consecutive windows holding at
  most ``max_block_bytes`` of points, whatever their dimension;
* one Spark job per block index hands each feed's block, sorted and after its
  carried summary, to one task in Arrow batches, so vectors never become Python
  objects;
* the task summarizes windows in order as their rows arrive, carrying the summary
  from window to window. It holds one window and one batch, not the block;
* the carried state between jobs is at most k rows per feed, written after
  each block as a small table under the shared checkpoint folder and read by
  the next job; it never passes through the driver. Block outputs are
  written there too, so the lineage of a long chain never grows.

When every feed fits in one block (the usual case) there is exactly one block job,
which reads the points where they are and writes the summaries where they stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from carrykm.operators import kernels
from carrykm.session import materialize, scratch_path

SUMMARY_SCHEMA = StructType(
    [
        StructField("dataset_id", LongType()),
        StructField("window_id", LongType()),
        StructField("prediction", IntegerType()),
        StructField("features", ArrayType(DoubleType())),
        StructField("weight", DoubleType()),
    ]
)

DEFAULT_MAX_BLOCK_BYTES = 128 << 20
#: What a point takes beside its coordinates: ids, weight and the vector's offset.
ROW_BYTES = 40
#: Stands for the missing window of carried rows, below any window.
CARRIED = np.iinfo(np.int64).min
#: Window summaries that a task puts into one batch.
SUMMARIES_HELD = 1000

RULE_FIRST = "first"
RULE_PARALLEL = "parallel"

#: What a centre weighs as a row of the next window's input.
CARRY_SUM = "sum"  # the total weight of the rows assigned to it
CARRY_COUNT = "count"  # their number, a carried row counting once
CARRY_UNIT = "unit"  # 1


def _rng(seed: int, dataset_id: int, window_id: int) -> np.random.Generator:
    digest = hashlib.blake2b(f"{seed}:{dataset_id}:{window_id}".encode(), digest_size=8).digest()
    return np.random.default_rng(int.from_bytes(digest, "little"))


def _stack(col: pd.Series) -> np.ndarray:
    if len(col) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in col.to_numpy()])


def summarize_window_rows(
    xc: np.ndarray, wc: np.ndarray, xp: np.ndarray, wp: np.ndarray, k: int, rule: str, rng=None
):
    """Summarize one window: carried rows (``xc``) first, then new points."""
    parts = [a for a in (xc, xp) if len(a)]
    x = np.vstack(parts) if parts else np.zeros((0, 0))
    w = np.concatenate([wc, wp]) if len(x) else np.zeros(0)
    if rule == RULE_PARALLEL:
        return kernels.summarize_parallel(x, w, k, rng)
    return kernels.summarize_first(x, w, k)


def carried_weights(x: np.ndarray, w: np.ndarray, centres: np.ndarray, weights: np.ndarray, carry: str) -> np.ndarray:
    """The centres' weights in the next window, from the input ``x``, ``w`` and
    the weight assigned to each centre."""
    if carry == CARRY_SUM:
        return weights
    if carry == CARRY_UNIT:
        return np.ones(len(centres))
    return kernels.final_weights(x, np.ones(len(x)), centres) if len(centres) else weights


def _vectors_of(features: pa.ListArray) -> Callable[[int, int], np.ndarray]:
    """A function that gives the vectors of some consecutive rows as a matrix."""
    values = features.flatten().to_numpy()
    starts = np.append(0, np.cumsum(pc.list_value_length(features).to_numpy()))
    return lambda first, end: values[starts[first]:starts[end]].reshape(end - first, -1)


def _whole_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int | None, int | None, np.ndarray, np.ndarray]]:
    """The rows of each window (feed, window, k, vectors, weights) from batches
    sorted by feed and window, however the batches cut them. Window None holds
    the rows carried into a feed's first window."""
    key, k, parts = None, None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        feeds = batch.column("dataset_id").to_numpy()
        windows = pc.fill_null(batch.column("window_id"), CARRIED).to_numpy()
        weights = batch.column("weight").to_numpy().astype(float)
        vectors = _vectors_of(batch.column("features"))
        changes = np.flatnonzero((np.diff(feeds) != 0) | (np.diff(windows) != 0)) + 1
        for first, end in pairwise([0, *changes.tolist(), len(feeds)]):
            own = int(feeds[first]), int(windows[first])
            if own != key:
                if parts:
                    yield _window_rows(key, k, parts)
                key, k, parts = own, batch.column("k")[first].as_py(), []
            parts.append((vectors(first, end), weights[first:end]))
    if parts:
        yield _window_rows(key, k, parts)


def _window_rows(key: tuple[int, int], k: int | None, parts: list[tuple[np.ndarray, np.ndarray]]):
    x, w = (np.concatenate(column) for column in zip(*parts))
    return key[0], None if key[1] == CARRIED else key[1], k, x, w


def _summary_batch(found: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Summaries (feed, window, predictions, centres, weights) as rows of SUMMARY_SCHEMA."""
    feeds, windows, preds, centres, weights = zip(*found)
    sizes = [len(own) for own in preds]
    lengths = np.repeat([own.shape[1] for own in centres], sizes)
    features = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(np.concatenate([own.ravel() for own in centres]))
    )
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.repeat(feeds, sizes), pa.int64()), pa.array(np.repeat(windows, sizes), pa.int64()),
            pa.array(np.concatenate(preds), pa.int32()), features, pa.array(np.concatenate(weights), pa.float64()),
        ],
        names=SUMMARY_SCHEMA.fieldNames(),
    )


def _chain_rows(rule: str, seed: int, carry: str = CARRY_SUM):
    """Summarize windows in order as they are read, holding one window at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros((0, 0)), np.zeros(0)
        feed, (xc, wc), found = None, none, []
        for dataset_id, window_id, k, x, w in _whole_windows(batches):
            if dataset_id != feed:
                feed, (xc, wc) = dataset_id, none
            if window_id is None:
                xc, wc = x, w
                continue
            rng = _rng(seed, dataset_id, window_id) if rule == RULE_PARALLEL else None
            centres, weights, preds = summarize_window_rows(xc, wc, x, w, k, rule, rng)
            if carry != CARRY_SUM:
                weights = carried_weights(np.vstack([a for a in (xc, x) if len(a)]), np.append(wc, w), centres, weights, carry)
            found.append((dataset_id, window_id, preds, centres, weights))
            xc, wc = centres, weights
            if len(found) == SUMMARIES_HELD:
                yield _summary_batch(found)
                found = []
        if found:
            yield _summary_batch(found)

    return run


def _empty_state(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SUMMARY_SCHEMA)


def run_chain(
    spark: SparkSession,
    points: DataFrame,
    feeds: DataFrame,
    rule: str = RULE_FIRST,
    initial_state: DataFrame | None = None,
    seed: int = 42,
    max_block_bytes: int = DEFAULT_MAX_BLOCK_BYTES,
    output_dir: str | None = None,
    carry: str = CARRY_SUM,
) -> DataFrame:
    """Run the window chain for every feed and return all window summaries.

    ``points``: dataset_id, id, window_id, features, weight (windows of a
    feed are consecutive). ``feeds``: dataset_id, k, window_size.
    ``initial_state``: summary rows carried into each feed's first window
    present in ``points`` (for a resumed run). Returns dataset_id, window_id,
    prediction, features, weight: what the centre weighs in the next window, by
    the ``carry`` rule (by default the total weight assigned to it). They are
    written under ``output_dir``, which must be new, by default a fresh folder.
    """
    if carry not in (CARRY_SUM, CARRY_COUNT, CARRY_UNIT):
        raise ValueError(f"unknown carry rule: {carry}")
    names = SUMMARY_SCHEMA.fieldNames()
    spans = points.groupBy("dataset_id").agg(
        F.min("window_id").alias("first"), F.max("window_id").alias("last"), F.max(F.size("features")).alias("dims")
    )
    window_bytes = (F.col("window_size") + 1) * (8 * F.greatest("dims", F.lit(1)) + ROW_BYTES)
    per_block = F.greatest(F.lit(1), F.floor(F.lit(max_block_bytes) / window_bytes)).cast("long")
    plan = materialize(
        spans.join(F.broadcast(feeds.select("dataset_id", "k", "window_size")), "dataset_id").select("dataset_id", "k", "first", "last", per_block.alias("per_block")),
        "chain-plan", spread=False,
    )
    last_block = plan.agg(F.max(F.floor((F.col("last") - F.col("first")) / F.col("per_block")))).first()[0]
    if last_block is None:
        return _empty_state(spark)
    blocked = (
        points.select("dataset_id", "id", "window_id", "features", "weight")
        .join(F.broadcast(plan.drop("last")), "dataset_id")
        .withColumn("block", F.floor((F.col("window_id") - F.col("first")) / F.col("per_block")).cast("long"))
        .drop("first", "per_block")
    )
    state = initial_state.select(*names) if initial_state is not None else _empty_state(spark)
    fn = _chain_rows(rule, seed, carry)
    out_dir = output_dir or scratch_path(spark, "chain-summaries")

    def one_block(block_points: DataFrame, carried: DataFrame) -> DataFrame:
        first = carried.select(
            "dataset_id", F.lit(None).cast("long").alias("window_id"), F.col("prediction").cast("long").alias("id"),
            "features", "weight", F.lit(None).cast("int").alias("k"),
        )
        rows = block_points.select(*first.columns).unionByName(first)
        return rows.repartition("dataset_id").sortWithinPartitions("dataset_id", "window_id", "id").mapInArrow(fn, SUMMARY_SCHEMA)

    def written(summaries: DataFrame) -> DataFrame:
        summaries.write.parquet(out_dir)
        return spark.read.schema(SUMMARY_SCHEMA).parquet(out_dir).select(*names)

    if not last_block:
        return written(one_block(blocked, state))
    staged_points, block_dir, state_dir = (scratch_path(spark, f"chain-{name}") for name in ("points", "blocks", "state"))
    blocked.write.partitionBy("block").parquet(staged_points)
    state.write.parquet(f"{state_dir}/0")
    for b in range(int(last_block) + 1):
        block_points = spark.read.parquet(staged_points).where(F.col("block") == b)
        carried = spark.read.parquet(f"{state_dir}/{b}")
        one_block(block_points, carried).write.parquet(f"{block_dir}/block={b}")
        if b < last_block:
            done = spark.read.parquet(f"{block_dir}/block={b}")
            last = done.groupBy("dataset_id").agg(F.max("window_id").alias("window_id"))
            latest = done.join(last, ["dataset_id", "window_id"]).select(*names)
            # Feeds that ran in this block carry their last window; the others keep their state.
            kept = carried.join(latest.select("dataset_id").distinct(), "dataset_id", "left_anti")
            kept.unionByName(latest).write.parquet(f"{state_dir}/{b + 1}")
    return written(spark.read.parquet(block_dir).select(*names))


def _window_group(rule: str, seed: int):
    def run(points: pd.DataFrame) -> pd.DataFrame:
        points = points.sort_values("id", kind="stable")
        dataset_id = int(points["dataset_id"].iloc[0])
        window_id = int(points["window_id"].iloc[0])
        k = int(points["k"].iloc[0])
        x, w = _stack(points["features"]), points["weight"].to_numpy(dtype=np.float64)
        rng = _rng(seed, dataset_id, window_id) if rule == RULE_PARALLEL else None
        empty = np.zeros((0, x.shape[1]))
        centres, weights, preds = summarize_window_rows(empty, np.zeros(0), x, w, k, rule, rng)
        return pd.DataFrame(
            {
                "dataset_id": [dataset_id] * len(preds),
                "window_id": [window_id] * len(preds),
                "prediction": preds.astype(np.int32),
                "features": [[float(v) for v in c] for c in centres],
                "weight": weights.astype(np.float64),
            },
            columns=[f.name for f in SUMMARY_SCHEMA.fields],
        )

    return run


def summarize_groups(points: DataFrame, keys: list[str], rule: str = RULE_FIRST, seed: int = 42) -> DataFrame:
    """Summarize bounded groups (one window each) independently, all in parallel.

    ``points``: dataset_id, window_id, id, features, weight, k. Every group
    holds one window, so its size is bounded by the window size.
    """
    return (
        points.select("dataset_id", "window_id", "id", "features", "weight", "k")
        .groupBy(*keys)
        .applyInPandas(_window_group(rule, seed), SUMMARY_SCHEMA)
    )
