"""Finds credentials in texts with one automaton for all rules."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from carrykm.llm.automaton import Automaton
from carrykm.llm.texts import slices, text_bytes


@dataclass(frozen=True)
class Rule:
    """``pattern`` is matched greedily from the left, without overlaps; matches
    whose ``group`` has fewer than ``least`` characters are then dropped.
    ``trigger`` is the pattern to look for first, if a narrower one will do."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    any_case: bool = False
    trigger: str = ""


#: Values assigned to a credential's name, access key ids, long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=\-]+)""", 12, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16, trigger=r"[0-9a-f]{16}"),
)
#: Private key headers and prefixed service tokens.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----", 1),
    Rule("service_token", r"(gh[pousr]_|github_pat_|xox[abprs]-|sk_live_)[A-Za-z0-9_\-]+", 24),
)
RULES = BASE_RULES + MORE_RULES
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


class SecretFinder:
    """Byte spans of secrets: one backward pass of the automaton finds where
    rules can match, and a rule's own expression gives the match's end."""

    def __init__(self, rules: tuple[Rule, ...], automaton: Automaton) -> None:
        self.rules = rules
        self.scanner = automaton.scanner()
        self.match = [re.compile(rule.pattern.encode(), re.IGNORECASE if rule.any_case else 0).match for rule in rules]

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end), by start and then by rule."""
        found, free = [], [0] * len(self.rules)
        for place, matching in self.scanner.starts(data):
            for number, rule in enumerate(self.rules):
                if matching >> number & 1 and place >= free[number]:
                    match = self.match[number](data, place)
                    free[number] = match.end()
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        found.append((place, number, match.end()))
        return found


def compile_rules(rules: tuple[Rule, ...]) -> Automaton:
    return Automaton([(rule.trigger or rule.pattern, rule.any_case) for rule in rules])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans of secrets in whole texts, one row per document.

    Reads ``doc_id`` and ``text``; other columns are ignored. A null or empty
    text has no spans. Columns: doc_id, spans (array of kind, start, end; code
    points, end exclusive; by start and then in the order of the rules).
    """
    automaton = compile_rules(rules)
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("spans", SPANS)])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder(rules, automaton)
        for batch in slices(batches):
            rows = []
            for data in text_bytes(batch):
                spans, place, points = [], 0, 0
                for start, number, end in finder.spans(data):
                    points += len(data[place:start].decode())
                    place = start
                    spans.append({"kind": rules[number].kind, "start": points, "end": points + end - start})
                rows.append(spans)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same rows and columns with each secret in ``text`` replaced by its
    kind in square brackets. Of overlapping secrets, the first one names the
    whole stretch. Null texts stay null."""
    automaton = compile_rules(rules)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder(rules, automaton)
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            for row, text in enumerate(texts):
                data, parts, done = (text or "").encode(), [], 0
                for start, number, end in finder.spans(data):
                    if start >= done:
                        parts += [data[done:start], f"[{rules[number].kind}]".encode()]
                    done = max(done, end)
                if parts:
                    texts[row] = b"".join([*parts, data[done:]]).decode()
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)
