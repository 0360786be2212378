"""Scanning texts for secrets by regular expressions behind a trigram index.

From each expression follows a Boolean query over trigrams that every match must hold, such as
"``aki`` and ``kia``". A block of texts is indexed by the trigrams that any query names. Combining their
posting lists leaves the candidates, and only these are searched with the expression itself. An
expression without a necessary trigram searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from candlewick.llm.pieces import chunks

# A query is None (nothing necessary), a trigram, or ("and" | "or", queries).
Query = bytes | tuple | None
# Most alternative spellings of a part of an expression that are told apart.
MOST_SPELLINGS = 64
FINDINGS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` count if ``group`` has ``least`` characters; only A-Z has two cases."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


def combined(how: str, queries: Sequence[Query]) -> Query:
    if how == "or" and (None in queries or not queries):
        return None
    parts = [q for q in dict.fromkeys(queries) if q is not None]
    return (how, tuple(parts)) if len(parts) > 1 else parts[0] if parts else None


def spelled(strings: set[str]) -> Query:
    """The trigrams necessary if one of the strings occurs, in lower case."""
    found = []
    for text in sorted(strings):
        raw = text.encode().lower()
        found.append(combined("and", [raw[i:i + 3] for i in range(len(raw) - 2)]))
    return combined("or", found)


def trigram_query(pattern: re.Pattern) -> Query:
    """What every match of the expression must hold."""
    exact, query = _needs(_parser.parse(pattern.pattern, pattern.flags))
    return combined("and", [query, spelled(exact) if exact is not None else None])


def _needs(tree) -> tuple[set[str] | None, Query]:
    """All spellings of a sequence if they are few, else None, and a query for what they leave out."""
    before: set[str] = {""}
    whole, queries = True, []
    for kind, value in tree:
        own, query = _needs_one(kind, value)
        queries.append(query)
        if own is not None and len(own) * len(before) <= MOST_SPELLINGS:
            before = {a + b for a in before for b in own}
        else:
            queries += [spelled(before), spelled(own) if own is not None else None]
            before, whole = {""}, False
    if whole:
        return before, combined("and", queries)
    return None, combined("and", [*queries, spelled(before)])


def _needs_one(kind, value) -> tuple[set[str] | None, Query]:
    if kind is op.LITERAL:
        return {chr(value)}, None
    if kind is op.AT or kind in (op.ASSERT, op.ASSERT_NOT):
        return {""}, None
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}, None
    if kind is op.SUBPATTERN:
        return _needs(value[-1])
    if kind is op.BRANCH:
        ways = [_needs(way) for way in value[1]]
        if all(own is not None and query is None for own, query in ways):
            return set().union(*(own for own, _ in ways)), None
        return None, combined("or", [combined("and", [query, spelled(own) if own is not None else None]) for own, query in ways])
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, inner = value
        own, query = _needs(inner)
        if own is not None and query is None and most == 1:
            return own | ({""} if least == 0 else set()), None
        return None, combined("and", [query, spelled(own) if own is not None else None]) if least else None
    return None, None


class TrigramIndex:
    """Posting lists of a block of texts for the trigrams that the queries name."""

    def __init__(self, queries: Sequence[Query]):
        self.queries = queries
        self.number = {t: i + 1 for i, t in enumerate(sorted({t for q in queries for t in self._named(q)}))}
        self.table = np.zeros(1 << 24, np.uint16)
        for trigram, i in self.number.items():
            self.table[int.from_bytes(trigram)] = i

    def _named(self, query: Query) -> Iterator[bytes]:
        if isinstance(query, bytes):
            yield query
        elif query:
            for part in query[1]:
                yield from self._named(part)

    def candidates(self, texts: Sequence[str]) -> list[np.ndarray]:
        """For each query, the places of the texts that satisfy it."""
        raw = [t.encode().lower() for t in texts]
        ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)) + 1)
        data = np.frombuffer(b"\n".join(raw) + b"\n\n\n", np.uint8).astype(np.int32)
        named = self.table[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
        at = np.flatnonzero(named)
        held = np.zeros((len(self.number) + 1, len(texts) + 1), bool)
        held[named[at], np.searchsorted(ends, at, side="right")] = True

        def answer(query: Query) -> np.ndarray:
            if query is None:
                return np.ones(len(texts) + 1, bool)
            if isinstance(query, bytes):
                return held[self.number[query]]
            join = np.logical_and if query[0] == "and" else np.logical_or
            return join.reduce([answer(part) for part in query[1]])

        return [np.flatnonzero(answer(query)[:len(texts)]) for query in self.queries]


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule], text: str = "text", secrets: str = "secrets") -> DataFrame:
    """Replace the text column by its secrets: kind, start and end in code points, end exclusive.

    Matches of one rule don't overlap; those of different rules may. They are in order of start, then of
    the rules. Texts that are null or hold no secret get an empty array.
    """
    kept = docs.drop(*{secrets} - {text})
    schema = StructType([*(f for f in kept.schema.fields if f.name != text), StructField(secrets, FINDINGS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [rule.compiled() for rule in rules]
        index = TrigramIndex([trigram_query(pattern) for pattern in patterns])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for a, b in chunks(texts):
                for number, (rule, pattern, places) in enumerate(zip(rules, patterns, index.candidates(texts[a:b]), strict=True)):
                    for i in places:
                        found[a + i] += [(m.start(), number, m.end()) for m in pattern.finditer(texts[a + i])
                                         if m.end(rule.group) - m.start(rule.group) >= rule.least]
            rows = [[{"kind": rules[n].kind, "start": s, "end": e} for s, n, e in sorted(own)] for own in found]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns([text]).columns, pa.array(rows, pa.list_(kind))], schema.names)

    return kept.mapInArrow(run, schema)
