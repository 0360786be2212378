"""The text operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.common import staged
from candlewick.llm.filter_audit import audit_filters
from candlewick.llm.host_quality import judge_documents
from candlewick.llm.importance import resample_towards
from candlewick.llm.language_id import fit, identify
from candlewick.llm.line_dedup import remove_repeated_lines
from candlewick.llm.mixing import mix_sources
from candlewick.llm.pieces import Vocabulary
from candlewick.llm.secret_scan import SecretRule, find_secrets
from candlewick.llm.segmentation import decode, encode
from candlewick.llm.simhash import fingerprints, near_duplicate_groups
from candlewick.llm.url_rules import Rule, judge_urls
from candlewick.llm.vector_dedup import near_duplicate_vectors

PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = (
    Rule.for_host("block", "net/"),
    Rule.for_host("allow", "example.net/en/"),
    Rule.for_host("block", "example.com/de/"),
    Rule.for_host("allow", "org/fr/"),
)
# Unwanted sites that no rule for a host names, by whole words in the host. Words that wanted sites bear
# too, such as tracker, pharmacy or the country code ad, are left out or narrowed by a second word.
UNWANTED_WORDS = {
    "advertising and tracking": "ads adserver adservers adservice adsrv advert adverts adclick adtrack adtracker adtracking clicktrack "
                                "clicktracker popads popunder popunders",
    "spam": "spam spammer spammers clickbait linkfarm link-farm backlinks",
    "pharmacy": "pill pills viagra cialis levitra tramadol xanax cheap-meds online-meds cheap-pharmacy online-pharmacy canadian-pharmacy",
    "gambling": "bet bets betting gamble gambling poker slots roulette blackjack jackpot jackpots sportsbook",
    "adult": "xxx sex porn porno nude nudes nsfw hentai camgirls escorts",
    "malware": "malware phishing warez keygen keygens",
}
# The same by parts of words, where they are telling enough.
UNWANTED_PARTS = {
    "advertising and tracking": "doubleclick googlesyndication", "pharmacy": "viagra", "gambling": "casino -bets", "adult": "adult pornhub xvideos",
}
UNWANTED_HOSTS = (
    *(rule for kind, terms in UNWANTED_WORDS.items() for word in terms.split() for rule in Rule.for_host_word(kind, "block", word)),
    *(Rule(kind, "block", f"*{part}**") for kind, parts in UNWANTED_PARTS.items() for part in parts.split()),
)

BASE_SECRETS = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, any_case=True),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# A private key reaches to its END line. Where the next such line is another one or none follows, it reaches over
# header lines and long runs of base64, with breaks that may be escaped, and the shorter line that ends them.
KEY_LABEL = r"[A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
KEY_TO_END = r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END " + KEY_LABEL
KEY_LINES = (r"(?:\s*\n[A-Za-z-]+: [^\n]*)*+(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{16,}+)++"
             r"(?:[ \t\r]*(?:\n|\\n)[A-Za-z0-9+/]++=*+(?=\s*(?:\n|\Z)|[\\\"']))?")
MORE_SECRETS = (
    SecretRule("private_key", f"-----BEGIN {KEY_LABEL}(?:{KEY_TO_END}|{KEY_LINES})?"),
    SecretRule("forge_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    # A token starts where no character of one stands before it, so that a long run is tried only once.
    SecretRule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def piece_vocabulary(folder: str | None = None) -> Vocabulary:
    """The public vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return Vocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def sample_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A sampled segmentation of each document, and the text that its pieces decode to."""
    vocabulary = piece_vocabulary()
    return decode(encode(documents(spark, sf_dir).select("doc_id", "text"), vocabulary).drop("text"), vocabulary)


def judge_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's URL."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, URL_RULES, UNWANTED_HOSTS).drop("url")


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of each document, with its own and its host's verdict."""
    return judge_documents(documents(spark, sf_dir), carry=["doc_id"])


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spans of secrets in each document, and their number and digest for the three base kinds."""
    found = find_secrets(documents(spark, sf_dir).select("doc_id", "text"), BASE_SECRETS + MORE_SECRETS)
    base = [rule.kind for rule in BASE_SECRETS]
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(number, base),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def drop_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without the passages that an earlier place in the table holds."""
    return remove_repeated_lines(documents(spark, sf_dir).select("doc_id", "text"))


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    mixed = mix_sources(documents(spark, sf_dir), carry=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document by models learnt from three quarters of the labels."""
    docs = documents(spark, sf_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out).select("text", "lang"), piece_vocabulary())
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id of its near-duplicate group."""
    hashed = staged(fingerprints(documents(spark, sf_dir).select("doc_id", "text"), shingle=3), "simhash")
    groups = near_duplicate_groups(hashed, distance=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def group_near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all vectors at a cosine of 0.9."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")).drop("embedding")


def audit_document_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five common document filters remove, alone and in every order, by language."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return audit_filters(documents(spark, sf_dir), labels)


def resample_towards_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents weighted and drawn by their likeness to the benchmark's texts."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return resample_towards(documents(spark, sf_dir).select("doc_id", "text"), benchmark)
