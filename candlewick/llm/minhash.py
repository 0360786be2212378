"""Document fingerprints by one-permutation MinHash with packed low-order bits.

Each shingle is hashed once. The top bits of a hash choose a bin and the smallest hash of a bin
represents it. An empty bin borrows from another one, found by trying the bins in an order of
its own, which is the same for all texts. Of each bin the lowest byte is stored; the share of equal bytes of
two fingerprints, less the share that chance makes equal, estimates the similarity of their shingles.
"""

from __future__ import annotations

import json
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from candlewick.llm.common import let, words

BIN_BITS = 7
BINS = 1 << BIN_BITS
SHINGLE = 5
CHANCE = 1 / 256


@cache
def _borrowing_orders() -> str:
    """For each bin, all bins in the order in which it tries to borrow from them, as JSON."""
    return json.dumps([sorted(range(BINS), key=lambda b: xxh64_intdigest(f"{own} {b}")) for own in range(BINS)])


def shingle_hashes(w: Column, size: int) -> Column:
    """Hash of each run of ``size`` words; fewer words are one run, and no words give none."""
    runs = F.transform(F.sequence(F.lit(1), F.size(w) - (size - 1)),
                       lambda i: F.xxhash64(*[F.get(w, i + (k - 1)) for k in range(size)]))
    return (F.when(F.size(w) >= size, runs).when(F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " "))))
            .otherwise(F.array().cast("array<bigint>")))


def fingerprint(text: str | Column, shingle: int = SHINGLE) -> Column:
    """The packed bytes of a text's bins in hexadecimal; an empty string for a text without words."""
    bin_of = lambda h: F.shiftright(h, 64 - BIN_BITS).cast("int") + BINS // 2
    orders = F.from_json(F.lit(_borrowing_orders()), "array<array<int>>")

    def smallest(ordered: Column) -> Column:
        return F.filter(ordered, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(ordered, i - 1))))

    def filled(least: Column) -> Column:
        return let(F.transform(least, bin_of), lambda bins: F.transform(
            F.sequence(F.lit(0), F.lit(BINS - 1)),
            lambda own: F.get(least, F.array_position(bins, F.when(F.array_contains(bins, own), own).otherwise(
                F.get(F.array_intersect(F.get(orders, own), bins), 0))).cast("int") - 1)))

    def packed(least: Column) -> Column:
        every = F.when(F.size(least) == BINS, least).otherwise(filled(least))
        return F.array_join(F.transform(every, lambda h: F.lpad(F.hex(h.bitwiseAND(255)), 2, "0")), "")

    hashes = let(words(text), lambda w: shingle_hashes(w, shingle))
    return let(let(F.sort_array(hashes), smallest), lambda least: F.when(F.size(least) == 0, F.lit("")).otherwise(packed(least)))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated similarity (0 to 1) of the shingle sets behind two fingerprints.

    Two texts without words are alike (1); such a text is unlike any other (0).
    """
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))

    def share(pair: Column) -> Column:
        byte = lambda side, i: F.substring(pair[side], i, F.lit(1))
        equal = F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: byte("a", i) == byte("b", i))
        return F.greatest(F.lit(0.0), (F.size(equal) / BINS - CHANCE) / (1 - CHANCE))

    return (F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0))
            .otherwise(let(F.struct(F.unhex(a).alias("a"), F.unhex(b).alias("b")), share)))
