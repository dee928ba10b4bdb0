"""Every corpus operator on few odd rows: nulls, empty, long and repeated texts, clashing columns and empty tables.

Texts, keys and secrets are made up for the tests.
"""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteload.llm import (
    bpe, language_model, neighbours, packing, quality_classifier, quality_rules, queries, secret_scan, sharding, simhash,
    url_filter,
)

COPY = "one two three four five six seven eight nine ten eleven twelve"
LONG = "word another " * 100_000 + "\N{GRINNING FACE} end"
TEXTS = [None, "", "   \n", COPY, COPY, LONG, "token = abcdef123456"]
#: Names that operators add or use themselves.
CLASHING = ("secrets", "rules", "lm", "token_ids", "shard", "slot", "piece", "quality_score", "site_rule", "t", "a", "part", "label",
            "p", "at", "row", "pieces", "_p", "_task", "_length", "_at")


@pytest.fixture(scope="module", params=["rows", "empty"])
def documents(spark, request):
    rows = [(None if i == 2 else i, text) for i, text in enumerate(TEXTS)] if request.param == "rows" else []
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({name: F.lit("own") for name in CLASHING}).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_url_rules(spark):
    rules = [url_filter.site_rule("block", "a.org/x"), url_filter.pattern_rule("allow", "^y^"), url_filter.pattern_rule("block", "*")]
    urls = [None, "", "no host", "http://b.A.org/xy", "http://b.A.org/xy", "http://a.org/?y"]
    pages = spark.createDataFrame([(u, "own") for u in urls], "url string, site_rule string")
    found = [(r.url, r.site_rule, r.pattern_rule) for r in url_filter.judge_urls(pages, rules).collect()]
    expected = [
        (None, None, None), ("", None, "*"), ("no host", None, "*"), ("http://b.A.org/xy", "a.org/x", "*"),
        ("http://b.A.org/xy", "a.org/x", "*"), ("http://a.org/?y", None, "^y^"),
    ]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert all(r.site_rule is None for r in url_filter.judge_urls(pages, []).collect())


def test_secrets(documents):
    found = secret_scan.redact(secret_scan.find_secrets(documents, secret_scan.train(secret_scan.labelled_samples(documents))))
    rows = found.select("text", F.size("secrets").alias("n")).collect()
    assert sorted(r.text or "" for r in rows) == sorted("[SECRET]" if t and t.startswith("token") else t or "" for t in TEXTS if rows)
    assert sum(r.n for r in rows) == bool(rows)


def test_tokens_and_back(documents, tokenizer):
    rows = bpe.decode_documents(bpe.encode_documents(documents, tokenizer), tokenizer).select("text", "token_ids", "decoded_text").collect()
    once = bpe.round_trip(documents, tokenizer).select("text", "coded.*").collect()
    assert sorted(map(repr, once)) == sorted(map(repr, rows))
    for r in rows:
        assert (len(r.token_ids) == 0) == (not (r.text or "").strip())
        assert r.decoded_text.replace("</w>", "").replace(" ", "")[:1000] == "".join((r.text or "").split())[:1000]


def test_segment_tree_merges_like_the_library(tokenizer):
    tree, library = bpe.WordBpe(tokenizer), bpe.LibraryBpe(tokenizer)
    for text in ("antidisestablishmentarianism", "aaaaaaa" * 300, "été d'Été a_b's 12,3!?", "你好 <|endoftext|> x"):
        assert tree.encode(text.encode()) == library.encode(text.encode())


def test_shards(documents):
    rows = sharding.shard_rows(documents, 3, F.length("text"), F.col("text")).collect()
    assert len(rows) in (0, len(TEXTS))
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_quality_model_without_labels(spark, documents):
    model = quality_classifier.train(documents, spark.createDataFrame([(None, 1)], "doc_id long, quality int"))
    assert {r.quality_score for r in quality_classifier.score_documents(documents, model).collect()} <= {0.5}


def test_language_model(documents):
    rows = language_model.score_documents(documents, language_model.train(documents)).collect()
    assert all(r.lm.n_tokens == len((r.text or "").split()) + 1 == r.lm.n_known and r.lm.score < 0 for r in rows)


def test_quality_rules(documents):
    counts = quality_rules.gram_counts(documents)
    rows = quality_rules.judge_documents(documents, quality_rules.likelihood_ratios(counts, counts)).collect()
    assert all(r.rules.base_failed and not r.rules.kept for r in rows)


def test_every_good_document_is_a_target(spark):
    documents = spark.range(40_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    labels = documents.select("doc_id", F.lit(1).alias("quality"))
    assert not queries._target_ratios(documents, labels).any()


@pytest.mark.parametrize("merged", ["true", "false"])
def test_neighbours_over_several_blocks(spark, merged):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    draw = np.random.default_rng(3)
    vectors = {i: draw.normal(size=8).tolist() for i in range(300)}
    odd = [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8), (None, [1.0] * 8), (0, vectors[0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").withColumn("rank", F.lit("own"))
    rows = neighbours.nearest_vectors(table, F.col("vec_id") == 0, most=5, block_rows=40).collect()
    best = sorted((-np.dot(vectors[0], v), i) for i, v in vectors.items() if i)[:5]
    assert [(r["rank"], r.vec_id) for r in sorted(rows, key=lambda r: r["rank"])] == [(k + 1, i) for k, (_, i) in enumerate(best)]
    assert neighbours.nearest_vectors(table, F.col("vec_id") == 999).count() == 0
    assert neighbours.nearest_vectors(table.limit(0), F.lit(True)).count() == 0
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_equal_neighbours_go_to_the_smaller_keys(spark):
    different = np.random.default_rng(4).normal(size=(10, 61))
    ids = np.random.default_rng(5).permutation(400).tolist()
    table = spark.createDataFrame([(i, different[i % 10].tolist()) for i in ids], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") < 100).groupBy("query_id").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    assert {r.query_id: r.ids for r in found.collect()} == {q: [i for i in range(q % 10, 400, 10) if i != q][:20] for q in range(100)}


def test_a_longer_vector_leaves_the_others_in(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 0.0]), (3, [9.0, 9.0, 9.0]), (4, [9.0])]
    found = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert sorted((r["rank"], r.vec_id, r.score) for r in found.collect()) == [(1, 2, 3.0), (2, 1, 2.0)]


def test_near_duplicates(documents):
    kept = [r.text for r in simhash.drop_near_duplicates(documents).collect()]
    assert sum(not (t or "").strip() for t in kept) == sum(t == COPY for t in kept) == bool(kept)
    assert simhash.near_duplicates(documents).count() == documents.count()


def test_packing(documents, tokenizer):
    rows = packing.pack_documents(documents, tokenizer).collect()
    assert sum(r.start == 0 for r in rows) == documents.count()
    assert all(r.offset + r.length <= 4096 for r in rows)
    assert packing.plan_bins({3: 2, 2: 3}, 6) == [({3: 2}, 1), ({2: 3}, 1)]
