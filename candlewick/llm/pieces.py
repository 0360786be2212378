"""Piece lattices of words over a fixed public SentencePiece vocabulary.

A lattice holds every way to cut a text into vocabulary pieces. No piece of the vocabularies used
here has a blank after another character or holds a line break, so a text falls apart into short
units (a word with the blanks before it) whose lattices are independent, and equal units share one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

# A longer run of blanks or of other characters is more than one unit, which bounds the work on unbroken text.
LONGEST_RUN = 1 << 16
UNIT = re.compile(r" {0,%d}[^ \n]{1,%d}|\n| {1,%d}" % ((LONGEST_RUN,) * 3))
# Ids that mark, in a lattice, "no piece ends here" and "spell this character as bytes".
NONE, BYTES = -1, -2
# Weight of a character outside the vocabulary, below that of any piece.
BYTES_WEIGHT = 1e-9
# Characters handled at once; bounds the memory of a task whatever the batch size.
CHUNK_CHARS = 2_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as a trie: ``edges[i]`` leads from a node over a code point to node ``i + 1``."""

    edges: np.ndarray
    piece_at: np.ndarray
    spelled: tuple[bytes, ...]
    byte_ids: np.ndarray
    longest: int
    prior: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file.

        The prior weight of a piece follows Zipf's law over its rank in the vocabulary, as a
        merge-based model stores ranks and no probabilities.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        texts = [model.id_to_piece(i).replace("▁", " ") for i in range(size)]
        spelled, byte_ids, normal = [], np.zeros(256, np.int32), {}
        for i, text in enumerate(texts):
            if model.is_byte(i):
                value = int(text[3:5], 16)
                byte_ids[value] = i
                spelled.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                spelled.append(b"")
            else:
                normal[text] = i
                spelled.append(text.encode())
        prefixes = sorted({t[:n] for t in normal for n in range(1, len(t) + 1)}, key=lambda p: (len(p), p))
        node = {"": 0} | {p: i + 1 for i, p in enumerate(prefixes)}
        prior = np.zeros(size)
        known = np.fromiter(normal.values(), np.int64)
        prior[known] = 1.0 / (np.argsort(np.argsort(known)) + 10.0)
        return cls(
            edges=np.array([node[p[:-1]] << 21 | ord(p[-1]) for p in prefixes], np.int64),
            piece_at=np.array([NONE] + [normal.get(p, NONE) for p in prefixes], np.int32),
            spelled=tuple(spelled),
            byte_ids=byte_ids,
            longest=max(map(len, normal)),
            prior=prior / prior.sum(),
        )

    def decode(self, ids: Sequence[int]) -> str:
        """The text of a list of piece ids; the blank that encoding puts first is taken off."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode()[1:]


class Lattice:
    """The lattices of many units at once.

    Units are ordered by falling length and characters by their place in the unit, so that the
    characters at place ``e`` of all units long enough are one slice starting at ``first[e]``.
    ``ids[i, k]`` is the piece of ``k + 1`` characters that ends at character ``i``.
    """

    def __init__(self, vocabulary: Vocabulary, index: pd.Index, units: Sequence[str]):
        self.lengths = np.fromiter(map(len, units), np.int64, len(units))
        order = np.argsort(-self.lengths, kind="stable")
        self.rank = np.empty_like(order)
        self.rank[order] = np.arange(len(units))
        longest = int(self.lengths.max(initial=0))
        self.count = np.searchsorted(-self.lengths[order], -np.arange(longest + 1), side="left")
        self.first = np.concatenate([[0], np.cumsum(self.count[:-1])])
        total = int(self.first[-1])
        place = np.arange(total) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        chars = np.empty(total, np.int64)
        chars[self.first[place] + np.repeat(self.rank, self.lengths)] = np.frombuffer(
            "".join(units).encode("utf-32-le"), np.uint32)

        column = np.repeat(np.arange(longest), self.count[:-1])
        row = np.arange(total) - self.first[column]
        after = np.where(row < self.count[column + 1], self.first[column + 1] + row, -1)
        self.ids = np.full((total, vocabulary.longest), NONE, np.int32)
        at, node = np.arange(total), np.zeros(total, np.int64)
        for k in range(vocabulary.longest):
            found = index.get_indexer(node << 21 | chars[at])
            at, node = at[found >= 0], found[found >= 0] + 1
            self.ids[at, k] = vocabulary.piece_at[node]
            at = after[at]
            at, node = at[at >= 0], node[at >= 0]
        self.ids[self.ids[:, 0] == NONE, 0] = BYTES

    def forward(self, weights: np.ndarray, choices: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Log of the summed weight of all segmentations of each unit.

        With ``choices``, also the cumulative chance, for each character, that the piece ending
        there has 1, 2, ... characters. ``before[:, k]`` is the sum up to ``k`` characters
        back, relative to the newest one, which keeps long units clear of underflow.
        """
        table = np.concatenate([weights, [BYTES_WEIGHT, 0.0]])
        longest = self.ids.shape[1]
        score = np.zeros(len(self.lengths))
        chance = np.ones(self.ids.shape, np.float32) if choices else None
        before = np.zeros((len(self.lengths), longest))
        before[:, 0] = 1.0
        for place, (start, n) in enumerate(zip(self.first[:-1], self.count[:-1], strict=True)):
            reach = min(place + 1, longest)
            ways = table[self.ids[start:start + n, :reach]]
            ways *= before[:n, :reach]
            if choices:
                np.cumsum(ways, axis=1, out=ways)
                total = ways[:, -1].copy()
                np.divide(ways, total[:, None], out=chance[start:start + n, :reach], casting="same_kind")
            else:
                total = ways.sum(axis=1)
            score[:n] += np.log(total)
            np.divide(before[:n, :reach], total[:, None], out=ways)
            before[:n, 1:reach + 1] = ways[:, :longest - 1]
            before[:n, 0] = 1.0
        return score[self.rank], chance


def chunks(texts: Sequence[str | None], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of whole texts with about ``limit`` characters each, or one text that is longer."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


@dataclass(frozen=True)
class Sections:
    """Parts of texts, each text led by one blank: the text's number, the place in it, and the part itself."""

    text_of: np.ndarray
    places: np.ndarray
    parts: list[str]


def sections(texts: Sequence[str | None], limit: int = CHUNK_CHARS) -> Iterator[Sections]:
    """All texts in groups of parts with about ``limit`` characters each; a part ends where a unit does."""
    group: list[tuple[int, int, str]] = []
    size = 0
    for i, text in enumerate(texts):
        led, start = " " + text if text else "", 0
        while start < len(led):
            end = len(led) if len(led) - start <= limit else _last_end(led, start, start + limit)
            group.append((i, start, led[start:end] if end - start < len(led) else led))
            size += end - start
            start = end
            if size >= limit:
                yield _grouped(group)
                group, size = [], 0
    if group:
        yield _grouped(group)


def _grouped(group: list[tuple[int, int, str]]) -> Sections:
    numbers, places, parts = zip(*group)
    return Sections(np.array(numbers), np.array(places), list(parts))


def _last_end(text: str, start: int, limit: int) -> int:
    """The end of the last unit from ``start`` on that ends by ``limit``, or of the first unit."""
    line = text.rfind("\n", start, limit)
    blank = text.rfind(" ", start, limit)
    if blank > line:
        line = blank = start + len(text[start:blank].rstrip(" "))
    at = max(line, start)
    while at < len(text) and ((end := UNIT.match(text, at).end()) <= limit or at == start):
        at = end
    return at


def units_of(parts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of parts of texts: number per part, code per unit, distinct units."""
    found: list[str] = []
    per_part = np.zeros(len(parts), np.int64)
    for i, part in enumerate(parts):
        own = UNIT.findall(part)
        per_part[i] = len(own)
        found += own
    codes, distinct = pd.factorize(np.array(found, object))
    return per_part, codes, distinct
