"""Quality rules for documents, and verdicts on the hosts they come from.

Every document is measured and tested on its own. Failures are then counted by host, and each host's
failure rate is shrunk towards the rate of all hosts by a beta prior fitted to the hosts themselves,
so that a few bad pages don't condemn a small host. Hosts over the limit lose all their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import WORD, free_name, let, staged, words

WINDOW = 5
SYMBOL = r"[#*$%&|<>]"
RESULTS = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "host_fail_rate", "kept"}


def repeated_words(w: Column, size: int = WINDOW) -> Column:
    """Number of words inside windows of ``size`` words that occur at least twice in the array.

    Windows are compared by 64-bit hashes. Only arrays with a repeat pay for finding its places: the
    hashes are sorted with their places, and equal neighbours are repeats.
    """
    hashes = F.transform(F.sequence(F.lit(1), F.size(w) - (size - 1)),
                         lambda i: F.xxhash64(*[F.get(w, i + (k - 1)) for k in range(size)]))

    def places(pairs: Column) -> Column:
        same = lambda i, j: F.get(pairs, i)["h"] == F.get(pairs, j)["h"]
        return F.sort_array(F.transform(
            F.filter(pairs, lambda p, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False))),
            lambda p: p["i"]))

    def covered(at: Column) -> Column:
        steps = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.least(F.coalesce(b - a, F.lit(size)), F.lit(size)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(let(let(pairs, places), covered))

    return F.when(F.size(w) < size, F.lit(0)).otherwise(let(hashes, count))


def measures(text: str = "text") -> Column:
    """A struct of counts over the whole text; all are 0 for a null text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` the lines with a word that equal an
    earlier line, and ``n_repeat_words`` the words in windows of five that occur again.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(whole, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
    ))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source", min_words: int = 10,
                    max_repeat_percent: int = 20, max_symbol_percent: int = 10, max_host_failures: float = 0.5,
                    carry: list[str] | None = None) -> DataFrame:
    """Measures, own verdict (``base_failed``), host failure rate and final verdict (``kept``) of all rows.

    A document fails the base rules with fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` of them in repeated windows. It also fails with more than
    ``max_symbol_percent`` symbols per hundred words, as markup remains and garbled text have. Repeated
    lines are counted but fail no document, since good texts have them too. A document is kept if it
    passes all rules and its host's shrunk failure rate, over the same rules, is at most
    ``max_host_failures``. Null is a host like any other. ``carry`` names the
    input columns to return, all by default; those with the name of a result are replaced.
    """
    names = [c for c in (docs.columns if carry is None else carry) if c.lower() not in RESULTS]
    own, m = free_name(docs, "host_name"), free_name(docs, "measured")
    measured = docs.select(*names, F.col(host).alias(own), measures(text).alias(m)).select(*names, own, f"{m}.*")
    few, repetitive = F.col("n_words") < min_words, 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    symbols = 100 * F.col("n_symbols") > max_symbol_percent * F.col("n_words")
    failed = free_name(measured, "failed")
    measured = measured.withColumn("base_failed", few | repetitive).withColumn(failed, F.col("base_failed") | symbols)
    measured = staged(measured, "measured")
    hosts = staged(host_failure_rates(measured, own, failed), "hosts").withColumnRenamed(own, "host_")
    judged = measured.join(hosts, F.col(own).eqNullSafe(F.col("host_")), "left")
    return judged.withColumn("kept", ~F.col(failed) & (F.col("host_fail_rate") <= max_host_failures)).drop(own, "host_", failed)


def host_failure_rates(docs: DataFrame, host: str, failed: str) -> DataFrame:
    """``host_fail_rate`` by host: the mean of its rate under a beta prior fitted to all hosts.

    The prior's mean is the overall rate. Its weight, in documents, follows from how much more the
    hosts' rates vary than chance alone explains; if they don't, all hosts get nearly that mean.
    """
    hosts = docs.groupBy(host).agg(F.count("*").alias("n"), F.count_if(failed).alias("bad"))
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum("bad").alias("bad"),
                      F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares")).first()
    if not total.n:
        return hosts.select(host, F.lit(0.0).alias("host_fail_rate"))
    mean = total.bad / total.n
    chance = mean * (1 - mean)
    # Chance adds to the variance of observed rates what it takes from that of true ones, one part in each host's size.
    single = total.hosts / total.n
    spread = (total.squares / total.n - mean**2 - chance * single) / (1 - single) if single < 1 else 0.0
    weight = min(max(chance / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
    return hosts.select(host, ((F.col("bad") + weight * mean) / (F.col("n") + weight)).alias("host_fail_rate"))
