"""The operators on the tables of a corpus, with the settings meant for production.

Each function takes the session and the folder that holds the tables, and returns one result for all their rows.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import bpe, language_model, neighbours, packing, quality_classifier, quality_rules, secret_scan, sharding, simhash, url_filter, vector_dedup

SITE_RULES = [
    url_filter.site_rule("allow", "org/"), url_filter.site_rule("block", "example.org/es/"),
    url_filter.site_rule("block", "example.org/en/1"), url_filter.site_rule("allow", "com/fr/"),
    url_filter.site_rule("block", "com/de/"),
]
SHARDS = 40
GOOD = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _in_fold(folds: int) -> Column:
    """Rows kept out of training: the crc32 of the id as text leaves a remainder of 2."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 2, F.lit(False))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used: site rules first, then patterns of useless or harmful sites."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, [*SITE_RULES, *url_filter.BLOCKED_PATTERNS])
    url = F.col("url")
    return judged.select(
        "page_id", url_filter.host(url).alias("host"), url_filter.path(url).alias("path"), F.col("site_rule").alias("rule"),
        F.coalesce("site_action", "pattern_action", F.lit("allow")).alias("verdict"), "pattern_rule",
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, and how many of each kind."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(documents, secret_scan.train(secret_scan.labelled_samples(documents)))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(secret_scan.span_text(fixed).cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("secrets")).alias("spans"),
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document encoded and decoded again, as counts and digests."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(documents, _tokenizer()).select(
        "doc_id", (F.octet_length("coded.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.token_ids", 256).alias("ids_sha256"), F.sha2(F.col("coded.decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )


def shard_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of 40 shards of nearly equal bytes each document goes to, and its place there."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = (F.octet_length(data) + 16).cast("long")
    return sharding.shard_rows(documents, SHARDS, size, F.col("text")).select(
        "doc_id", size.alias("size"), F.crc32(data).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is good, learned without the held-out quarter."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_classifier.train(documents, _table(spark, tables_dir, "labels").where(~_in_fold(4)))
    score = F.col("quality_score")
    return quality_classifier.score_documents(documents, model).select(
        "doc_id", _in_fold(4).alias("held_out"), score.alias("score"), (score >= GOOD).cast("int").alias("predicted")
    )


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a language model of six sevenths of the corpus."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = language_model.train(documents.where(~_in_fold(7)))
    return language_model.score_documents(documents, model).select(
        "doc_id", _in_fold(7).alias("held_out"), "lm.n_tokens", "lm.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "lm.base_score", "lm.score",
    )


def _target_ratios(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Ratios of all documents labelled as good to all documents."""
    # Only the labels' keys are held in memory: sorting both sides would sort, and often spill, all texts.
    trusted = documents.join(labels.where("quality = 1").hint("shuffle_hash"), "doc_id", "left_semi")
    return quality_rules.likelihood_ratios(quality_rules.gram_counts(trusted), quality_rules.gram_counts(documents))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts behind the text rules for each document, and whether it is kept."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = quality_rules.judge_documents(documents, _target_ratios(documents, _table(spark, tables_dir, "labels")))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(f"rules.{c}" for c in (*counts, "base_failed", "kept", "target_score")))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors to each vector whose id is divisible by 20."""
    return neighbours.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies that it belongs to."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sequence of at most 4,096 tokens each piece of a document goes to, and where it starts there."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(documents, _tokenizer())


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near copies each vector has, and the group that these links put it in; one of each group is kept."""
    linked = vector_dedup.link_near_duplicates(_table(spark, tables_dir, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good ones."""
    model = quality_classifier.train(docs, _table(spark, tables_dir, "labels"))
    return quality_classifier.score_documents(docs, model).where(F.col("quality_score") >= GOOD).select(*docs.columns)


def keep_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality_rules.judge_documents(docs, _target_ratios(docs, _table(spark, tables_dir, "labels")))
    return judged.where("rules.kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with ``[SECRET]`` in the place of each secret and ``n_chars`` counted anew where one was."""
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_samples(docs)))
    length = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return secret_scan.redact(found).withColumn("n_chars", length).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids, in their places in training sequences."""
    return packing.pack_documents(docs, _tokenizer(), with_ids=True)
