"""A corpus pipeline: from raw documents to sampled token sequences of a weighted mix.

Each stage reads what the one before it kept, as a stored table, and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.common import free_name, shuffled, staged
from candlewick.llm.host_quality import judge_documents
from candlewick.llm.line_dedup import remove_repeated_lines
from candlewick.llm.mixing import mix_sources
from candlewick.llm.queries import piece_vocabulary
from candlewick.llm.segmentation import encode
from candlewick.llm.simhash import fingerprints, near_duplicate_groups


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def leaving_other_columns(stage: Stage) -> Stage:
    """The stage with all but the columns of ``documents`` put under other names, out of its operators' way.

    So an input column that shares its name with an operator's result comes out as it went in.
    """
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aside = {f"column_{i}_of_input": c for i, c in enumerate(docs.columns) if c not in COLUMNS}
        out = stage(spark, docs.withColumnsRenamed({c: name for name, c in aside.items()}), sf_dir)
        new = {c.lower() for c in out.columns if c not in aside}
        return out.drop(*(name for name, c in aside.items() if c.lower() in new)).withColumnsRenamed(aside)
    return run


@leaving_other_columns
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host does too.

    Null and empty texts have too few words and go. Repeated rows are judged alike.
    """
    return judge_documents(docs).where("kept").select(*docs.columns)


@leaving_other_columns
def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines of passages seen before; ``n_chars`` follows the text.

    Null and empty texts stay as they are, and so do repeated rows: rows equal in id and text are one document.
    """
    cut = remove_repeated_lines(docs)
    return cut.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


@leaving_other_columns
def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Documents are told apart by id and text hash, so rows without an id or with a repeated one are
    grouped as well; of rows equal in both, one stays. Null, empty and blank texts are near-duplicates of each other.
    """
    own = F.struct("doc_id", F.xxhash64("text"))
    hashed = staged(fingerprints(docs.select(own.alias("own"), "text"), shingle=3), "simhash")
    groups = near_duplicate_groups(hashed, key="own", distance=3)
    firsts = groups.where(F.col("own") == F.col("component_id")).select("own").distinct()
    name = free_name(docs, "own")
    kept = docs.withColumn(name, own).join(shuffled(firsts.withColumnRenamed("own", name)), name)
    return kept.dropDuplicates([name]).select(*docs.columns)


@leaving_other_columns
def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the weighted mix, each as often as the mix takes it.

    Texts without a word, null ones included, are never taken; null is a source. Repeated rows are taken or left together.
    """
    mixed = mix_sources(docs)
    return mixed.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*docs.columns)


@leaving_other_columns
def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with sampled piece ids, ``pieces``, in place of the text, which can be decoded exactly.

    A null text has null pieces and an empty one none; rows equal in id and text get equal pieces. An
    input column named ``pieces`` gives way to the result.
    """
    return encode(docs, piece_vocabulary()).drop("text")


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("source_mixing", source_mixing),
    ("sentencepiece", sentencepiece),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a data folder, storing the result of each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
