"""Removal of passages that were seen before, by windows of three lines.

Every run of three consecutive lines is hashed. Of the places where a window occurs, the first one
over the whole table stays, and the lines of all later ones go. Overlapping windows merge, so a
repeated passage of any length from three lines goes as a whole, wherever it starts. A text of one or
two lines is a window by itself, between marks for its start and end, so later copies of it go too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import WORD, free_name, let

# A line break before a line with a word; blank lines stay with the line before them.
LINE_BREAK = r"\n(?=[^\n]*[^\x20\x09-\x0D])"


def lines_of(text: Column) -> Column:
    return F.split(text, LINE_BREAK)


def window_hashes(lines: Column, size: int) -> Column:
    """Hash of each window of lines, white space at their ends aside.

    Fewer than ``size`` lines are one window, which only equals that of the same lines as a whole text.
    Texts without a word have none.
    """
    def joined(h: Column) -> Column:
        at = F.sequence(F.lit(1), F.size(h) - (size - 1))
        return F.transform(at, lambda i: F.xxhash64(*[F.get(h, i + (k - 1)) for k in range(size)]))

    hashed = F.transform(lines, lambda line: F.xxhash64(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))))
    whole = F.array(F.xxhash64(F.lit("start"), hashed, F.lit("end")))
    return (F.when((F.size(lines) < size) & F.exists(lines, lambda line: line.rlike(WORD)), whole)
            .when(F.size(lines) < size, F.array().cast("array<bigint>")).otherwise(let(hashed, joined)))


def remove_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 3,
                          removed: str = "lines_removed") -> DataFrame:
    """Cut later occurrences of every window of ``size`` lines, and later copies of shorter texts; add the number of lines cut.

    Occurrences are ordered by key (null first), then text hash, then place. A text can become
    empty, and texts that are null or without a word stay as they are. Rows equal in key and text are one
    document: they are treated alike and don't count as repeats of each other.
    """
    columns = [c for c in docs.columns if c != removed]
    own = free_name(docs, "text_hash")
    rows = docs.select(*columns, F.xxhash64(text).alias(own))
    places = rows.select(
        F.col(key).alias("key"), F.col(own).alias("own"),
        F.posexplode(let(lines_of(F.col(text)), lambda lines: window_hashes(lines, size))).alias("place", "window"))
    first = F.min(F.struct("key", "own", "place"))
    repeated = (places.groupBy("window").agg(first.alias("first"), F.max(F.struct("key", "own", "place")).alias("last"))
                .where("first != last").select("window", "first"))
    later = places.join(repeated, "window").where(~F.struct("key", "own", "place").eqNullSafe(F.col("first")))
    cuts = later.groupBy(F.col("key").alias("cut_key"), F.col("own").alias("cut_own")).agg(F.collect_set("place").alias("cut_at"))

    def without(lines: Column) -> Column:
        covered = F.flatten(F.transform("cut_at", lambda p: F.sequence(p, p + (size - 1))))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
        return let(kept, lambda k: F.struct(F.array_join(F.transform(k, lambda i: F.get(lines, i)), "\n").alias("text"),
                                            (F.size(lines) - F.size(k)).alias("n")))
    edit = free_name(docs, "edit")
    same = F.col(key).eqNullSafe(F.col("cut_key")) & (F.col(own) == F.col("cut_own"))
    edited = rows.join(cuts, same, "left").withColumn(edit, F.when(F.col("cut_at").isNotNull(), let(lines_of(F.col(text)), without)))
    return edited.select(*[F.coalesce(F.col(edit)["text"], text).alias(c) if c == text else F.col(c) for c in columns],
                         F.coalesce(F.col(edit)["n"], F.lit(0)).alias(removed))
