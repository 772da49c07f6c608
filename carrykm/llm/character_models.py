"""Kneser-Ney language models over characters, one per language.

Characters fall into 64 classes, so a model of three characters has at most
64 ** 3 entries (2 MB) for a language, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrykm.llm.texts import slices

CLASSES, ORDER = 64, 3


def character_classes(cased: bool = False) -> np.ndarray:
    """The class of each code point: 0 white space, 1 digits, 2 sentence marks,
    3 other signs, 4 to 29 the letters a to z, 30 to 62 all other characters. A
    capital letter has the class of its small one or, if ``cased``, class 63."""
    classes = (30 + np.arange(0x110000) % 33).astype(np.uint8)
    for point in range(0x590):
        char = chr(point).lower()[0]
        if char.isspace():
            classes[point] = 0
        elif cased and chr(point) != char:
            classes[point] = CLASSES - 1
        elif "a" <= char <= "z":
            classes[point] = 4 + ord(char) - ord("a")
        elif point < 128:
            classes[point] = 1 if char.isdigit() else 2 if char in ".,;:!?'\"()-" else 3
        else:
            classes[point] = 30 + ord(char) % 33
    return classes


def grams(texts: list[str], classes: np.ndarray) -> list[np.ndarray]:
    """For each text, a number for every character with the two before it. Two
    blanks stand before a text."""
    blanks = " " * (ORDER - 1)
    points = np.frombuffer((blanks + blanks.join(texts)).encode("utf-32-le"), np.uint32)
    kind = classes[points].astype(np.int32)
    code = (kind[:-2] << 12) | (kind[1:-1] << 6) | kind[2:]
    ends = np.cumsum([len(text) + ORDER - 1 for text in texts]) - (ORDER - 1)
    return [code[end - len(text):end] for end, text in zip(ends.tolist(), texts)]


def is_prose(codes: np.ndarray) -> bool:
    """At most one character in 50 is a sign other than sentence marks, and at
    most three in ten are capitals of cased classes."""
    kinds = np.bincount(codes & (CLASSES - 1), minlength=CLASSES)
    return 50 * kinds[3] <= len(codes) and 10 * kinds[CLASSES - 1] <= 3 * len(codes)


def count_grams(docs: DataFrame, cased: bool) -> pa.Table:
    """Counts of every gram of every text by language, which can be null. Each
    task adds up its own texts first. With ``cased`` classes, prose is counted
    apart from other texts. Columns: lang, prose, gram, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, counts = character_classes(cased), {}
        for batch in slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            kinds = {}
            for lang, codes in zip(batch.column("lang").to_pylist(), grams(texts, classes)):
                kinds.setdefault((lang, cased and bool(is_prose(codes))), []).append(codes)
            for kind, codes in kinds.items():
                found = np.bincount(np.concatenate(codes), minlength=CLASSES ** ORDER)
                counts[kind] = counts[kind] + found if kind in counts else found
                if len(counts) > 16:
                    yield from table(counts)
        yield from table(counts)

    def table(counts: dict[tuple[str | None, bool], np.ndarray]) -> Iterator[pa.RecordBatch]:
        while counts:
            (lang, prose), n = counts.popitem()
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array([prose] * len(seen), pa.bool_()), pa.array(seen, pa.int32()), pa.array(n[seen], pa.int64())], names=["lang", "prose", "gram", "n"])

    return docs.select("lang", "text").mapInArrow(run, "lang string, prose boolean, gram int, n long").groupBy("lang", "prose", "gram").agg(F.sum("n").alias("n")).toArrow()


def discount(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from each count: one amount for
    counts of 1, of 2 and of more, by how many grams have counts 1 to 4."""
    n = [int((counts == k).sum()) for k in range(1, 5)]
    steps = [0.0, 0.75, 0.75, 0.75]
    if all(n):
        y = n[0] / (n[0] + 2 * n[1])
        steps[1:] = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.05) for k in (1, 2, 3)]
    return np.array(steps)[np.minimum(counts, 3).astype(np.int64)]


def smooth(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Interpolated probabilities of the last character given those before it;
    the share that each context leaves to shorter contexts; and the
    probabilities under those. Shorter contexts count in how many different
    places a gram occurs, not how often."""
    lower = smooth((counts > 0).sum(axis=0))[0] if counts.ndim > 1 else np.full(CLASSES, 1 / CLASSES)
    total = np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    kept = (counts - discount(counts)) / total
    left = 1 - kept.sum(axis=-1, keepdims=True)
    return kept + left * lower, left, lower


@dataclass(frozen=True)
class CharacterModels:
    """Costs (negative logarithms of probabilities) with a column for each
    language. ``seen`` is a sorted array of the grams that occur in any of them;
    other grams cost ``gap`` of their context and ``lower`` without its first
    character."""

    languages: list[str | None]
    seen: np.ndarray
    costs: np.ndarray
    gap: np.ndarray
    lower: np.ndarray

    def costs_of(self, codes: np.ndarray, column: int | slice = slice(None)) -> np.ndarray:
        """Mean cost of a text's characters in each language, or in that of one
        ``column``."""
        found, n = np.unique(codes, return_counts=True)
        at = np.minimum(np.searchsorted(self.seen, found), len(self.seen) - 1)
        new = self.seen[at] != found
        costs = self.costs[at, column]
        costs[new] = self.gap[found[new] >> 6, column] + self.lower[found[new] & (CLASSES ** 2 - 1), column]
        return n @ costs / len(codes)


def smooth_models(counted: pa.Table) -> CharacterModels | None:
    """One model for each language in a table of ``count_grams``, in the order of
    their names, and last one named ``None`` for rows without a language if there
    are any. ``None`` if nothing was counted. Counts of equal grams are added."""
    if not counted.num_rows:
        return None
    lang = counted.column("lang").combine_chunks()
    names = sorted(pc.unique(lang).drop_null().to_pylist())
    place = pc.fill_null(pc.index_in(lang, pa.array(names, pa.string())), len(names)).to_numpy()
    if lang.null_count:
        place, names = np.where(lang.is_null().to_numpy(zero_copy_only=False), len(names), place), [*names, None]
    order = np.argsort(place, kind="stable")
    gram, n = (counted.column(name).to_numpy()[order] for name in ("gram", "n"))
    bounds = np.searchsorted(place[order], np.arange(len(names) + 1))
    seen = np.unique(gram)
    costs = CharacterModels(names, seen, *(np.empty((size, len(names)), np.float32) for size in (len(seen), CLASSES ** 2, CLASSES ** 2)))
    for column, (start, end) in enumerate(pairwise(bounds)):
        counts = np.bincount(gram[start:end], n[start:end], CLASSES ** ORDER).astype(np.int64)
        chance, left, lower = smooth(counts.reshape((CLASSES,) * ORDER))
        for part, values in ((costs.costs, chance.ravel()[seen]), (costs.gap, left.ravel()), (costs.lower, lower.ravel())):
            part[:, column] = -np.log(np.maximum(values, 1e-12))
    return costs


def fit_prose_models(docs: DataFrame) -> CharacterModels | None:
    """Models, of cased classes, of all languages in ``docs``, whatever their
    share of the rows.

    Junk that was counted would look usual, so a language's model is of its texts
    that are prose by their characters. Where these are the smaller part, as in
    code, tables or capitals, it is of all its texts. Reads ``lang`` and ``text``.
    Only the sums reach the driver. They grow with the number of languages, by at
    most 1 MB of model for each, but not with the number of rows.
    """
    counted = count_grams(docs, cased=True)
    sizes = {(row["lang"], row["prose"]): row["n_sum"] for row in counted.group_by(["lang", "prose"]).aggregate([("n", "sum")]).to_pylist()}
    mostly_prose = [lang for lang, prose in sizes if prose and sizes[lang, True] >= sizes.get((lang, False), 0)]
    others = pc.invert(pc.is_in(counted.column("lang"), value_set=pa.array(mostly_prose, pa.string())))
    return smooth_models(counted.filter(pc.or_(counted.column("prose"), others)))
