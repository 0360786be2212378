"""How five document filters interact: what each removes in any order, and its fair share of all removals.

What matters of a document is the set of filters that it fails, so documents are counted by that set. From the
counts follow the removals of all 32 coalitions of filters. The difference of two coalitions is what one filter
removes after others. A filter's Shapley value, its share averaged over all orders, solves a least squares
problem over the coalitions. Its solution is linear in their removals, so it is found once, in exact fractions,
and applied to every part of the table.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import let, staged, words

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ORDERS = factorial(len(FILTERS))


def shares_of_removals(players: int) -> list[list[Fraction]]:
    """For each filter, the weight that every coalition's removals have in its Shapley value.

    The values x minimise the sum, over coalitions S neither empty nor full, of k(S) * (removals(S) - x(S))^2
    with the Shapley kernel k, while adding up to the removals of all filters. Setting the derivatives to zero,
    with a multiplier for that condition, gives one linear equation per filter and one more.
    """
    everyone = (1 << players) - 1
    held = lambda coalition, i: coalition >> i & 1
    kernel = {s: Fraction(players - 1, comb(players, n) * n * (players - n)) for s in range(1, everyone) if (n := s.bit_count())}
    rows = [[sum(k for s, k in kernel.items() if held(s, i) and held(s, j)) for j in range(players)] + [Fraction(1)]
            + [kernel.get(s, Fraction(0)) * held(s, i) for s in range(everyone + 1)] for i in range(players)]
    rows.append([Fraction(1)] * players + [Fraction(0)] + [Fraction(s == everyone) for s in range(everyone + 1)])
    for i in range(players + 1):
        pivot = next(r for r in range(i, players + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(players + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[players + 1:] for row in rows[:players]]


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as bits: few words, repeated words, capitals, symbols."""
    def bits(w: Column) -> Column:
        failures = [F.size(w) < 200, 100 * F.size(F.array_distinct(w)).cast("long") < 50 * F.size(w).cast("long"),
                    100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 3 * F.length(text).cast("long"), text.rlike("[#$%&*|]")]
        return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)), F.lit(0))
    return let(words(text), bits)


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """What each filter removes at each step of every order of the filters, by part of the table.

    Documents fail A with under 200 words, B if under half of their words are distinct, C with over 3% capitals A-Z, D
    with any of ``#$%&*|`` and E if an earlier document, by key, has the same text. Null texts are empty, null parts are
    the empty string. Of rows equal in key and text one counts as the first, the rest as its copies; a null key comes before all others.
    ``labels`` says by key which documents are good (``quality`` 1) or toxic (``toxic`` 1); others are neither.
    Returns ``part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley``, the last one
    summed over all orders. An empty table gives no rows.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    judged = docs.select(F.col(key).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                         text_failures(whole).alias("fails"), F.sha2(whole, 256).alias("digest"))
    marks = labels.groupBy(F.col(key).alias("id")).agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    marked = staged(judged.join(marks, "id", "left").fillna(0, ["good", "toxic"]), "judged")

    # Copies fail the same filters but for E, so it's enough to count all as copies and set the first of each text right.
    groups = ["part", "fails", "good", "toxic"]
    firsts = marked.groupBy("digest").agg(F.min(F.struct("id", *groups)).alias("first")).select("first.*").groupBy(*groups).count()
    corrections = firsts.select(*groups, F.col("count").alias("n")).unionByName(
        firsts.select("part", (F.col("fails") + COPY).alias("fails"), "good", "toxic", (-F.col("count")).alias("n")))
    every = marked.groupBy(*groups).count().select("part", (F.col("fails") + COPY).alias("fails"), "good", "toxic", F.col("count").alias("n"))

    coalitions = range(1 << len(FILTERS))
    removals = lambda n: F.array(*[F.sum(F.when(F.col("fails").bitwiseAND(s) != 0, n).otherwise(0)) for s in coalitions])
    n = F.col("n")
    parts = every.unionByName(corrections).groupBy("part").agg(
        F.sum(n).alias("total"), removals(n).alias("removed"), removals(n * F.col("good")).alias("good"), removals(n * F.col("toxic")).alias("toxic"),
        F.array(*[F.sum(F.when(F.col("fails") == 1 << i, n).otherwise(0)) for i in range(len(FILTERS))]).alias("alone"))
    shares = [[int(ORDERS * x) for x in row] for row in shares_of_removals(len(FILTERS))]
    value = lambda row: sum((F.col("removed")[s] * F.lit(x) for s, x in enumerate(row) if x), F.lit(0))
    parts = parts.withColumn("shapley", F.array(*map(value, shares)))

    at = lambda c, mask: F.get(c, F.col("s")[mask])
    step = lambda c: at(c, "after") - at(c, "before")
    failing = F.get("removed", F.pow(2, F.col("s.filter")).cast("int"))
    steps = F.from_json(F.lit(json.dumps(all_steps())), "array<struct<filter_order: string, step: int, filter: int, before: int, after: int>>")
    return parts.withColumn("s", F.explode(steps)).select(
        "part", "s.filter_order", "s.step", (F.col("total") - at("removed", "after")).alias("kept"), step("removed").alias("removed"),
        (failing - step("removed")).alias("redundant"), F.get("alone", F.col("s.filter")).alias("unique_fails"),
        step("good").alias("good_lost"), step("toxic").alias("toxic_lost"), F.get("shapley", F.col("s.filter")).alias("shapley"))


def all_steps() -> list[dict]:
    """Every step of every order: the filter applied, and the coalitions applied before and after it, as bits."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": "".join(FILTERS[j] for j in order), "step": step, "filter": i, "before": before, "after": before | 1 << i})
            before |= 1 << i
    return steps
