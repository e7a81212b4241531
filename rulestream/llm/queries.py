"""Ready-made jobs over a folder of tables: ``documents``, ``labels``, ``embeddings`` and ``pages``."""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.llm import ann, bpe, language, mixing, near_dedup, phrases, pii, quality, repeated_text, toxicity, urls, vector_dedup

log = logging.getLogger(__name__)

#: Sites with a fixed verdict: host, with its subdomains, and start of the path.
SITES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: One document in five is kept from training, by its id.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"
#: One document in four is kept from learning languages.
LANGUAGE_HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def surrogate_key(spark: SparkSession) -> str:
    """The secret that fixes the replacements, from ``spark.rulestream.surrogateKey``.

    Without it each session draws a secret of its own, so its replacements can't be repeated later.
    """
    name = "spark.rulestream.surrogateKey"
    if not spark.conf.get(name, None):
        log.warning("%s is unset; this session uses a random secret", name)
        spark.conf.set(name, secrets.token_hex(32))
    return spark.conf.get(name)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    definition = bpe.read_definition()
    tokens = bpe.decoded(bpe.encoded(table(spark, sf_dir, "documents"), definition), definition)
    return tokens.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256")
    )


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents that aren't held out."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels.where(f"not {HELD_OUT}")))
    return scored.select(
        "doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score", F.expr("cast(score >= 0.3 as int)").alias("predicted")
    )


def link_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return vector_dedup.linked_vectors(table(spark, sf_dir, "embeddings"), 0.95)


def link_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_dedup.near_duplicates(table(spark, sf_dir, "documents"), width=3, share=85)


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document in a training sequence that keeps each source at its share throughout."""
    return mixing.mixed(table(spark, sf_dir, "documents").select("doc_id", "source", "text")).drop("text")


def grade_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected toxicity grade of every document."""
    docs = table(spark, sf_dir, "documents")
    return toxicity.score_severity(docs, toxicity.fit_severity(docs, table(spark, sf_dir, "labels")))


def remove_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur again somewhere.

    ``text`` is the remaining text; a character cut in two by a removal shows as U+FFFD there.
    """
    return repeated_text.without_repeats(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    return ann.nearest(table(spark, sf_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def replace_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with surrogates for the personal data in it."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return pii.with_surrogates(docs, surrogate_key(spark))


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    rules = [urls.site_rule(verdict, site) for verdict, site in SITES]
    rules += [urls.pattern_rule("block", pattern) for pattern in urls.PAGE_PATTERNS]
    return urls.judged(table(spark, sf_dir, "pages"), rules)


def identify_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document by its text alone, learned from the named languages of documents that aren't held out."""
    docs = table(spark, sf_dir, "documents")
    found = language.identified(docs, language.fit_language(docs.where(f"not {LANGUAGE_HELD_OUT}")))
    return found.select("doc_id", F.coalesce(F.expr(LANGUAGE_HELD_OUT), F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous")


def mine_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language that most exceed chance."""
    return phrases.collocations(table(spark, sf_dir, "documents"))
