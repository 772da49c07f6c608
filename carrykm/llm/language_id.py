"""Tells the language of texts by character models of each language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrykm.llm.character_models import CharacterModels, character_classes, count_grams, grams, smooth_models
from carrykm.llm.texts import slices

UNDETERMINED = "und"


def cheapest_languages(docs: DataFrame, key: str, models: CharacterModels | None, most: dict[str, float]) -> DataFrame:
    """Columns: ``key`` of ``docs``, lang_pred, score, cost and accepted.
    ``most`` has the highest cost accepted in each language; those that it lacks
    have the highest of all."""
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()), T.StructField("cost", T.DoubleType()), T.StructField("accepted", T.BooleanType()),
    ])
    kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
    highest = max(most.values(), default=np.inf)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = character_classes()
        for batch in slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            rows = []
            for text, codes in zip(texts, grams(texts, classes)):
                if not models or not any(map(str.isalpha, text)):
                    rows.append((UNDETERMINED, 0.0, None, False))
                    continue
                costs = models.costs_of(codes)
                best = int(np.argmin(costs))
                name, cost = models.languages[best], float(costs[best])
                rows.append((name, float(1 / np.exp((cost - costs) * min(len(text), 50)).sum()), cost, cost <= most.get(name, highest)))
            yield pa.RecordBatch.from_arrays([batch.column(key), *(pa.array(column, kind) for column, kind in zip(zip(*rows), kinds))], names=schema.names)

    return docs.select(key, "text").mapInArrow(run, schema)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language in which each whole text costs least per character.

    Models are learned from ``lang`` and ``text`` of ``labelled``, for every
    language that isn't null. Of ``docs`` only ``doc_id`` and ``text`` are read. A
    text that is null or has no letter is ``und`` with score 0, and so is every
    text if nothing was learned. Ties go to the language that sorts first.

    What a language's texts usually cost is learned from a tenth of the labelled
    texts, chosen by their hash, under models that were learned from the others.
    Those not recognised as what their label says don't count. The final models
    learn from all.

    Columns: doc_id, lang_pred, score (0 to 1: the prediction's share among all
    languages, given the first 50 characters' worth of evidence), cost, and
    accepted: false where the cost is above what 999 of 1000 texts of that
    language have by more than a quarter, as in a language that no model knows. A
    language with too few texts to tell has the highest limit of the others.
    """
    known = labelled.filter(F.col("lang").isNotNull()).select("lang", "text")
    apart = F.xxhash64("text") % 10 == 0
    learned, others = count_grams(known.filter(~apart), cased=False), count_grams(known.filter(apart), cased=False)
    trial = cheapest_languages(known.filter(apart), "lang", smooth_models(learned), {}).filter("lang = lang_pred")
    most = trial.groupBy("lang").agg((1.25 * F.percentile_approx("cost", 0.999)).alias("most"))
    limits = {row["lang"]: row["most"] for row in most.collect()}
    return cheapest_languages(docs, "doc_id", smooth_models(pa.concat_tables([learned, others])), limits)
