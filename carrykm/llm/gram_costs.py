"""Modified Kneser-Ney models over runs of five characters, as large as the corpus
makes them.

All counts and probabilities are tables. Texts are read twice and never moved: once
to count their runs, and once to add up their costs. For that, tasks share the costs
of the most common runs, a table of limited size. The few other runs of a text are
joined to the table of all costs.

Texts are dealt to two folds by their hash. Each fold is measured by what was
counted in the other one: a text, with all its exact copies, can't vouch for itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from carrykm.llm.texts import slices
from carrykm.session import materialize

ORDER = 5
#: Bytes of text that are hashed at once.
PIECE = 1 << 20
#: Different runs that a task gathers before it passes their counts on.
GATHERED = 1_000_000
#: Runs whose costs all tasks share: 16 bytes each.
COMMON = 2_000_000


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of some texts, with four blanks before each text, and the
    place in ``gram_hashes`` of each text's first run."""
    blanks = " " * (ORDER - 1)
    points = np.frombuffer("".join(blanks + text for text in texts).encode("utf-32-le"), np.uint32)
    return points, np.cumsum([0, *(len(text) + ORDER - 1 for text in texts)])


def lang_seeds(langs: Iterable[str | None]) -> np.ndarray:
    """A number for each language, so that equal runs of two languages differ."""
    seeds = {lang: 0 if lang is None else xxh64_intdigest(lang) for lang in set(langs)}
    return np.array([seeds[lang] for lang in langs], np.uint64)


def gram_hashes(seeds: np.ndarray, chars: Iterable[np.ndarray]) -> np.ndarray:
    """64-bit hashes of runs, whose first, second, ... characters are ``chars``."""
    hashes = seeds.copy()
    for points in chars:
        hashes += points
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def own_runs(starts: np.ndarray, size: int) -> np.ndarray:
    """Which runs lie within one text, not across the start of the next one."""
    within = np.ones(size, bool)
    for back in range(1, ORDER):
        across = starts[1:-1] - back
        within[across[across >= 0]] = False
    return within


def text_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """The characters of a batch's texts, where each run in them starts, the runs'
    hashes, and the row that each one is in."""
    points, starts = code_points([text or "" for text in batch.column("text").to_pylist()])
    size = max(len(points) - ORDER + 1, 0)
    row = np.repeat(np.arange(batch.num_rows, dtype=np.int32), np.diff(starts))[:size]
    hashes = gram_hashes(lang_seeds(batch.column("lang").to_pylist())[row], (points[k:k + size] for k in range(ORDER)))
    within = np.flatnonzero(own_runs(starts, size))
    return points, within, hashes[within], row[within]


def gram_strings(points: np.ndarray) -> pa.Array:
    """Runs as strings, from an array with a row of characters for each."""
    sizes = (1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)).sum(axis=1)
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(points), pa.py_buffer(ends), pa.py_buffer(points.tobytes().decode("utf-32-le").encode()))


class RunCounts:
    """How often runs occur in either fold, added up as texts come."""

    def __init__(self) -> None:
        self.langs, self.added, self.size, self.waiting = {}, [], 0, 0

    def add(self, batch: pa.RecordBatch) -> None:
        points, within, hashes, row = text_runs(batch)
        lang = np.array([self.langs.setdefault(name, len(self.langs)) for name in batch.column("lang").to_pylist()], np.int32)
        place, found = pd.factorize(hashes)
        first = np.zeros(len(found), np.int64)
        first[place] = np.arange(len(place))
        fold = batch.column("fold").to_numpy().astype(np.int64)[row]
        counts = np.bincount(2 * place + fold, minlength=2 * len(found)).reshape(-1, 2)
        self.added.append([found, lang[row[first]], points[within[first][:, None] + np.arange(ORDER)], counts])
        self.waiting += len(found)
        if self.waiting > self.size // 2 + 50_000:
            self.merge()

    def merge(self) -> None:
        place, found = pd.factorize(np.concatenate([part[0] for part in self.added]))
        first = np.zeros(len(found), np.int64)
        first[place] = np.arange(len(place))
        merged = [found]
        for column in (1, 2):
            merged.append(np.concatenate([part[column] for part in self.added])[first])
        counts = np.zeros((len(found), 2), np.int64)
        start = 0
        for part in self.added:  # the runs of one part are all different
            counts[place[start:start + len(part[0])]] += part[3]
            start += len(part[0])
        self.added, self.size, self.waiting = [[*merged, counts]], len(found), 0

    def rows(self) -> Iterator[pa.RecordBatch]:
        """What was counted since the last call: lang, gram, n0, n1."""
        if self.added:
            self.merge()
            _, lang, points, counts = self.added.pop()
            names = pa.array(list(self.langs), pa.string())
            for at in range(0, len(lang), 100_000):
                some = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays([names.take(pa.array(lang[some])), gram_strings(points[some]), *(pa.array(counts[some, fold]) for fold in (0, 1))], names=["lang", "gram", "n0", "n1"])
        self.size = self.waiting = 0


def count_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the runs in some texts. A run can come more than once."""
    counts = RunCounts()
    for batch in slices(batches, PIECE):
        counts.add(batch)
        if counts.size > GATHERED:
            yield from counts.rows()
    yield from counts.rows()


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each language's runs occur in either fold: lang, gram, n0, n1.
    ``docs`` has the columns lang, text and fold. Few tasks read many partitions
    each, as a run that occurs in all of them is then passed on less often."""
    fewer = docs.coalesce(max(docs.sparkSession.sparkContext.defaultParallelism, docs.rdd.getNumPartitions() // 16))
    counted = fewer.select("lang", "text", "fold").mapInArrow(count_runs, "lang string, gram string, n0 long, n1 long")
    return counted.groupBy("lang", "gram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def discounts(level: DataFrame) -> DataFrame:
    """What modified Kneser-Ney smoothing takes from counts of 1, 2 and more: one
    row for each language, with an array for either fold."""
    times = [F.count_if(F.col(name) == k).alias(f"{name}_{k}") for name in ("n0", "n1") for k in range(1, 5)]
    steps = []
    for name in ("n0", "n1"):
        n = [F.col(f"{name}_{k}") for k in range(1, 5)]
        share = n[0] / (n[0] + 2 * n[1])
        whole = (n[0] > 0) & (n[1] > 0) & (n[2] > 0) & (n[3] > 0)
        steps.append(F.array(*(F.when(whole, F.least(F.greatest(k - (k + 1) * share * n[k] / n[k - 1], F.lit(0.1)), F.lit(k - 0.05))).otherwise(0.75) for k in (1, 2, 3))).alias(f"step_{name}"))
    return level.groupBy("lang").agg(*times).select(F.col("lang").alias("of_lang"), *steps)


def gram_costs(counts: DataFrame) -> DataFrame:
    """The cost (negative logarithm of the probability) of each run's last
    character after those before it, for texts of either fold.

    ``counts`` has one row for each language and run: lang, gram, n0, n1.
    A shorter run counts in how many different places it occurs, not how often.
    Characters without any count share what is left, evenly over the language's
    alphabet. Columns: lang, gram, n (in both folds), cost0 (from n1) and cost1
    (from n0).
    """
    levels = [counts]
    for _ in range(ORDER - 1):
        shorter = levels[-1].groupBy("lang", F.expr("substring(gram, 2)").alias("gram"))
        levels.append(materialize(shorter.agg(*(F.count_if(F.col(name) > 0).alias(name) for name in ("n0", "n1"))), "grams", spread=False))
    priced = None
    for size, level in enumerate(reversed(levels), start=1):
        same = Window.partitionBy("lang", F.expr(f"substring(gram, 1, {size - 1})"))
        taken = {f"taken_{name}": F.when(F.col(name) > 0, F.element_at(f"step_{name}", F.least(name, F.lit(3)).cast("int"))).otherwise(0.0) for name in ("n0", "n1")}
        level = level.join(discounts(level), F.col("lang").eqNullSafe(F.col("of_lang"))).withColumns(taken).drop("of_lang", "step_n0", "step_n1")
        if priced is None:
            level = level.withColumns({name: 1 / F.count("*").over(same) for name in ("lower0", "lower1")})
        else:
            lower = priced.select(F.col("lang").alias("of_lang"), F.col("gram").alias("end"), F.col("p0").alias("lower0"), F.col("p1").alias("lower1"))
            level = level.join(lower, F.col("lang").eqNullSafe(F.col("of_lang")) & (F.expr("substring(gram, 2)") == F.col("end"))).drop("of_lang", "end")

        def chance(name: str, lower: str) -> Column:
            n, taken = F.col(name), F.col(f"taken_{name}")
            total = F.sum(n).over(same)
            return F.when(total > 0, (n - taken + F.sum(taken).over(same) * F.col(lower)) / total).otherwise(F.col(lower))

        kept = [(F.col("n0") + F.col("n1")).alias("n")] if size == ORDER else []
        priced = level.select("lang", "gram", *kept, chance("n0", "lower0").cast("float").alias("p0"), chance("n1", "lower1").cast("float").alias("p1"))
    return priced.select("lang", "gram", "n", (-F.log("p1")).cast("float").alias("cost0"), (-F.log("p0")).cast("float").alias("cost1"))


def common_costs(costs: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most common runs, ``most`` at most, and a row of their
    costs for either fold."""
    step = F.floor(4 * F.log2("n"))
    least, total = None, 0
    for row in sorted(costs.groupBy(step.alias("step")).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        least = row["step"]
    found = costs.filter(step >= least if least is not None else F.lit(False)).select("lang", "gram", "cost0", "cost1").toArrow()
    points = np.frombuffer("".join(found.column("gram").to_pylist()).encode("utf-32-le"), np.uint32).reshape(-1, ORDER)
    hashes = gram_hashes(lang_seeds(found.column("lang").to_pylist()), points.T)
    order = np.argsort(hashes)
    return hashes[order], np.stack([found.column(name).to_numpy()[order] for name in ("cost0", "cost1")])


def with_text_costs(docs: DataFrame, finish: Callable[[pa.RecordBatch], pa.RecordBatch], schema: T.StructType) -> DataFrame:
    """Apply ``finish`` to batches of ``docs`` and add ``cost``, the mean cost of a
    character in each text (null for empty and null texts).

    ``docs`` has the columns lang and text; each language has its own model, and
    so have the rows without one. ``finish`` returns batches of ``schema``, with a
    row for each text in the same order and the column lang.
    """
    docs = docs.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int"))
    costs = materialize(gram_costs(materialize(count_grams(docs), "grams", spread=False)), "gram-costs", spread=False)
    shared = docs.sparkSession.sparkContext.broadcast(common_costs(costs, COMMON))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        hashes, cost = shared.value
        made = TaskContext.get().partitionId() << 40
        for batch in slices(batches, PIECE):
            points, within, wanted, row = text_runs(batch)
            fold = batch.column("fold").to_numpy()
            place, found = pd.factorize(wanted)
            at = np.searchsorted(hashes, found)
            known = np.zeros(len(found), bool)
            known[at < len(hashes)] = hashes[at[at < len(hashes)]] == found[at < len(hashes)]
            each = np.zeros((2, len(found)))
            each[:, known] = cost[:, at[known]]
            sums = np.bincount(row, each[fold[row], place], batch.num_rows).astype(float)
            rare = np.flatnonzero(~known[place])
            ends = np.searchsorted(row[rare], np.arange(batch.num_rows + 1)).astype(np.int32)
            grams = pa.ListArray.from_arrays(pa.array(ends), gram_strings(points[within[rare][:, None] + np.arange(ORDER)]))
            done = finish(batch.drop_columns(["fold"]))
            own = [np.arange(made, made + batch.num_rows), fold, np.bincount(row, minlength=batch.num_rows), sums]
            made += batch.num_rows
            yield pa.RecordBatch.from_arrays([*done.columns, *map(pa.array, own), grams], names=whole.names)

    parts = {"text_id": T.LongType(), "text_fold": T.IntegerType(), "text_size": T.LongType(), "text_cost": T.DoubleType(), "text_rare": T.ArrayType(T.StringType())}
    whole = T.StructType([*schema, *(T.StructField(name, kind) for name, kind in parts.items())])
    measured = materialize(docs.mapInArrow(run, whole), "text-costs", spread=False)
    shared.destroy()
    rare = measured.select("text_id", "text_fold", F.col("lang").alias("of_lang"), F.explode("text_rare").alias("of_gram"))
    joined = rare.join(costs, F.col("lang").eqNullSafe(F.col("of_lang")) & (F.col("gram") == F.col("of_gram")))
    others = materialize(joined.groupBy("text_id").agg(F.sum(F.when(F.col("text_fold") == 0, F.col("cost0")).otherwise(F.col("cost1"))).alias("rare_cost")), "rare-costs", spread=False)
    total = F.col("text_cost") + F.coalesce("rare_cost", F.lit(0.0))
    return measured.join(others, "text_id", "left").select(*schema.names, F.when(F.col("text_size") > 0, total / F.col("text_size")).alias("cost"))
