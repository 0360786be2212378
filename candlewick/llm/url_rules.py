"""Allow and block rules for URLs, matched all at once by a bit-parallel wildcard automaton.

Rules are globs: ``*`` stands for any characters but a slash, ``**`` for any at all, and ``^`` for one
that separates words in a host: a dot, hyphen, underscore, colon or at sign. The places in all globs
are bits of a few machine words. Reading one character of a URL moves every glob on by a shift and a mask
(Shift-And), and places before a wildcard stay set. Whole batches of URLs advance together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from candlewick.llm.common import free_name

# Words of automaton state held at once; a long rule list makes the batches of URLs smaller.
STATE_WORDS = 1 << 21
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SEPARATORS = b".-_:@"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A named glob over ``.host/path`` and what to do with URLs that fit it."""

    name: str
    verdict: str
    glob: str

    @classmethod
    def for_host(cls, verdict: str, place: str) -> Rule:
        """A rule for a host, its subdomains and a start of the path, such as ``example.org/en/``."""
        return cls(place, verdict, f"*.{place}**")

    @classmethod
    def for_host_word(cls, name: str, verdict: str, word: str) -> list[Rule]:
        """Rules for hosts with this whole word, whatever the path, also if there is none."""
        return [cls(name, verdict, f"*^{word}{rest}") for rest in ("^**", "/**", "")]


class Automaton:
    """All globs as one row of bits, each with a start bit and one more for each literal byte."""

    def __init__(self, globs: Sequence[str]):
        parts = [re.findall(rb"\*\*|\*|[^*]", glob.encode(), re.DOTALL) for glob in globs]
        bits = sum(1 + sum(p[:1] != b"*" for p in glob) for glob in parts)
        self.move = np.zeros((256, bits), bool)
        self.stay = np.zeros((256, bits), bool)
        begin, self.end, at = np.zeros(bits, bool), [], 0
        for glob in parts:
            begin[at] = True
            for part in glob:
                if part == b"**":
                    self.stay[:, at] = True
                elif part == b"*":
                    self.stay[np.arange(256) != ord("/"), at] = True
                else:
                    at += 1
                    self.move[list(SEPARATORS) if part == b"^" else part[0], at] = True
            self.end.append(at)
            at += 1
        self.begin, self.move, self.stay = map(self._packed, (begin, self.move, self.stay))

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        pad = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
        return np.packbits(np.pad(bits, pad), axis=-1, bitorder="little").view(np.uint64)

    def fits(self, urls: Sequence[bytes]) -> np.ndarray:
        """A row for each URL and a column for each glob: whether the whole URL fits it."""
        most = max(1, STATE_WORDS // max(len(self.begin), 1))
        if len(urls) > most:
            return np.concatenate([self.fits(urls[i:i + most]) for i in range(0, len(urls), most)])
        sizes = np.fromiter(map(len, urls), np.int64, len(urls))
        order = np.argsort(-sizes, kind="stable")
        start, falling = (np.cumsum(sizes) - sizes)[order], -sizes[order]
        data = np.frombuffer(b"".join(urls), np.uint8)
        state = np.tile(self.begin, (len(urls), 1))
        for i in range(int(sizes.max(initial=0))):
            n = int(np.searchsorted(falling, -i))
            now, char = state[:n], data[start[:n] + i]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (shifted & self.move[char]) | (now & self.stay[char])
        fit = np.empty((len(urls), len(self.end)), bool)
        fit[order] = np.stack([state[:, e // 64] >> np.uint64(e % 64) & np.uint64(1) for e in self.end], axis=1).astype(bool) if self.end else False
        return fit


def rules_of(table: DataFrame, most: int = 100_000) -> list[Rule]:
    """The rules listed in a table with the columns ``name, verdict, glob``, in order of name and glob.

    Every task holds all rules, so more than ``most`` are an error. Rows with a null are left out.
    """
    rows = table.select("name", "verdict", "glob").dropna().distinct().limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"more than {most} URL rules")
    return [Rule(*row) for row in sorted(rows)]


def judge_urls(pages: DataFrame, rules: Sequence[Rule], fallback: Sequence[Rule] = (), otherwise: str = "allow",
               url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    Of the rules that fit, the one with the longest name wins, the first listed on a tie. Where none fits, ``rule``
    is null and the first fitting ``fallback`` rule gives the verdict, else ``otherwise``. Null
    URLs and those without ``://`` have an empty host and path. Existing columns of these names are replaced.
    """
    ranked = [*sorted(rules, key=lambda r: -len(r.name)), *fallback]
    names = np.array([r.name for r in ranked[:len(rules)]] + [None] * (len(fallback) + 1), object)
    verdicts = np.array([r.verdict for r in ranked] + [otherwise], object)
    automaton = Automaton([r.glob for r in ranked])
    parsed = F.coalesce(url, F.lit(""))
    canonical = free_name(pages, "canonical")
    rows = (pages.withColumn(canonical, parsed).drop("host", "path", "rule", "verdict")
            .withColumn("host", F.translate(F.regexp_extract(canonical, URL, 1), UPPER, LOWER))
            .withColumn("path", F.regexp_extract(canonical, URL, 2)).drop(canonical))
    schema = StructType([*rows.schema.fields, StructField("rule", StringType()), StructField("verdict", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)
            fit = automaton.fits([f".{host}{path}".encode() for host, path in pairs])
            first = np.hstack([fit, np.ones((len(fit), 1), bool)]).argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[first], pa.string()), pa.array(verdicts[first], pa.string())], schema.names)

    return rows.mapInArrow(run, schema)
