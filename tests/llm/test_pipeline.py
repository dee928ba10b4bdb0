"""All stages of the corpus pipeline over whole tables, down to sequences that a model can train on."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from siteload.llm import secret_scan


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found.no_truncation()
    found.no_padding()
    return found


def test_stages_over_a_whole_table(spark, data_root, tokenizer):
    tables = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and kept <= before, name
        assert len(kept) > len(before) / 4, name
        before = kept
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    sequences = {}
    for p in corpus_pipeline.STAGES[-1][1](spark, docs, tables).collect():
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.doc_id, p.start, np.frombuffer(p.ids, "<u4")))
    packed = {}
    for pieces in sequences.values():
        pieces.sort(key=lambda p: p[0])
        assert [p[0] for p in pieces] == [0, *np.cumsum([len(p[3]) for p in pieces])[:-1]]
        assert sum(len(p[3]) for p in pieces) <= 4096
        for _, doc, start, ids in pieces:
            packed.setdefault(doc, []).append((start, ids))
    assert packed.keys() == texts.keys()
    for doc, pieces in packed.items():
        ids = np.concatenate([ids for _, ids in sorted(pieces, key=lambda p: p[0])]).tolist()
        assert ids == tokenizer.encode(texts[doc], add_special_tokens=False).ids + [1]


def test_empty_table(spark, data_root, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(os.path.join(data_root, "odd", f"{name}.parquet")).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_many_secrets_are_hidden_in_their_places(spark):
    # Made-up credentials between characters of one to four bytes.
    text = "".join(f"﻿ä token = abc{i:07d} \N{GRINNING FACE}\n" for i in range(20_000))
    documents = spark.createDataFrame([(text,), ("﻿no",), (None,)], "text string")
    found = secret_scan.redact(secret_scan.find_secrets(documents, np.zeros(secret_scan.SIDE**2)))
    hidden = "﻿ä [SECRET] \N{GRINNING FACE}\n" * 20_000
    assert {r.text for r in found.select(F.col("text")).collect()} == {hidden, "﻿no", None}
