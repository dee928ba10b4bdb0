"""Whole-table results of the corpus queries, held against plain Python over the same rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from siteload.llm import queries

SPACES = re.compile("[\x20\x09-\x0d]+")
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(tables):
    """Every document's text by id; a missing text is empty."""
    rows = pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r["text"] or "" for r in rows}


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found.no_truncation()
    found.no_padding()
    return found


def by_id(result, key="doc_id"):
    rows = result.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def words_of(text):
    return [w for w in SPACES.split(text) if w]


def left_out(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds == 2


def test_url_verdicts(spark, tables):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    found = by_id(queries.url_verdicts(spark, tables), "page_id")
    pages = pq.read_table(f"{tables}/pages.parquet", columns=["page_id", "url"]).to_pylist()
    assert len(found) == len(pages)
    for page in pages:
        host, path = "", ""
        if "://" in (page["url"] or ""):
            rest = page["url"].partition("://")[2]
            host = re.match("[^/?#]*", rest)[0]
            path = re.match("[^?#]*", rest[len(host) :])[0]
            host = host.translate(UPPER_TO_LOWER)
        fits = [
            rule for rule in rules
            if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2]) and host
        ]
        best = max(fits, key=len, default=None)
        row = found[page["page_id"]]
        assert (row.host, row.path, row.rule) == (host, path, best), page["url"]
        assert row.verdict == rules[best] if best else row.verdict in ("allow", "block")


def test_secret_spans(spark, tables, texts):
    name = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in n) for n in ("password", "passwd", "secret", "token", "api_?key"))
    kinds = (
        ("assign", re.compile(rf"""({name})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    )
    found = by_id(queries.secret_spans(spark, tables))
    assert found.keys() == texts.keys()
    seen = Counter()
    for doc_id, text in texts.items():
        spans = [
            (m.start(), k, f"{kind}:{m.start()}:{m.end()}")
            for k, (kind, pattern, group, least) in enumerate(kinds) for m in pattern.finditer(text) if len(m[group]) >= least
        ]
        row, listed = found[doc_id], [s for _, _, s in sorted(spans)]
        counts = Counter(s.partition(":")[0] for s in listed)
        seen += counts
        assert (row.n_assign, row.n_access, row.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(","))
    assert seen


def test_token_digests(spark, tables, texts, tokenizer):
    found = by_id(queries.token_digests(spark, tables))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        row = found[doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_shard_places(spark, tables, texts):
    found = by_id(queries.shard_places(spark, tables))
    assert found.keys() == texts.keys()
    sizes, slots = Counter(), defaultdict(list)
    for doc_id, row in found.items():
        data = texts[doc_id].encode()
        assert (row["size"], row.text_crc32, row.law, row.grown_shard) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        sizes[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
    assert set(sizes) <= set(range(40))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    # Boundaries lie between rows, so a shard may miss its share by what its outermost rows hold.
    share, longest = sum(sizes.values()) / 40, max(r["size"] for r in found.values())
    assert all(abs(n - share) <= longest + 0.01 * share for n in sizes.values())


def test_quality_scores_on_documents_kept_out_of_training(spark, tables, texts):
    found = by_id(queries.quality_scores(spark, tables))
    assert found.keys() == texts.keys()
    labels = {r["doc_id"]: r["quality"] for r in pq.read_table(f"{tables}/labels.parquet").to_pylist()}
    held = []
    for doc_id, row in found.items():
        assert row.held_out == left_out(doc_id, 4)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        if row.held_out and labels.get(doc_id) is not None:
            held.append((row.score, labels[doc_id]))
    good, bad = [s for s, y in held if y == 1], [s for s, y in held if y == 0]
    above = np.mean([(a > b) + (a == b) / 2 for a in good for b in bad])
    assert above >= 0.85


def test_text_likelihoods(spark, tables, texts):
    found = by_id(queries.text_likelihoods(spark, tables))
    assert found.keys() == texts.keys()
    tokens = {i: [*words_of(t.translate(UPPER_TO_LOWER)), ""] for i, t in texts.items()}
    known = Counter(w for i, own in tokens.items() if not left_out(i, 7) for w in own)
    total, space = sum(known.values()), sum(known.values()) + len(known) + 1
    held = []
    for doc_id, own in tokens.items():
        row = found[doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (left_out(doc_id, 7), len(own), sum(w in known for w in own), total)
        base = sum(math.log10((known[w] + 1) / space) for w in own)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0
        if row.held_out:
            held.append((row.score, base))
    scores, bases = np.array(held).sum(axis=0)
    assert scores > bases


def test_rule_verdicts(spark, tables, texts):
    found = by_id(queries.rule_verdicts(spark, tables))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        words, row = words_of(text), found[doc_id]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often, inside = Counter(windows), set()
        for i, window in enumerate(windows):
            if often[window] > 1:
                inside.update(range(i, i + 8))
        lines = [line for line in text.split("\n") if words_of(line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(inside)
        assert row.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_similar_vectors(spark, tables):
    rows = pq.read_table(f"{tables}/embeddings.parquet").to_pylist()
    vectors = {}
    for r in rows:
        values = r["embedding"]
        if values is not None and None not in values and np.isfinite(values).all() and np.any(values):
            vectors[r["vec_id"]] = np.array(values, float)
    ids = np.array(sorted(vectors))
    matrix = np.stack([vectors[i] for i in ids])
    found = defaultdict(list)
    for r in queries.similar_vectors(spark, tables).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert found.keys() == {i for i in vectors if i % 20 == 0}
    hits = 0
    for query, near in found.items():
        near.sort()
        scores = matrix @ vectors[query]
        others = [(-s, i) for s, i in zip(scores, ids) if i != query]
        best = [i for _, i in sorted(others)[:20]]
        assert [rank for rank, _, _ in near] == list(range(1, len(best) + 1))
        assert [(-s, i) for _, i, s in near] == sorted((-s, i) for _, i, s in near)
        assert all(math.isclose(s, float(vectors[query] @ vectors[i]), rel_tol=1e-9, abs_tol=1e-9) for _, i, s in near)
        hits += len(set(best) & {i for _, i, _ in near}) / len(best)
    assert hits / len(found) >= 0.95


def test_near_duplicate_groups(spark, tables, texts):
    prints = {}
    for doc_id, text in texts.items():
        words, votes = words_of(text.translate(UPPER_TO_LOWER)), [0] * 64
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        for shingle in shingles:
            h = xxhash.xxh64_intdigest(shingle.encode(), 42)
            for bit in range(64):
                votes[bit] += h >> bit & 1
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(shingles))
    root = {i: i for i in texts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = np.array(sorted(prints))
    values = np.array([prints[i] for i in ids], np.uint64)
    for i, own in zip(ids, values):
        for j in ids[np.bitwise_count(values ^ own) <= 2]:
            a, b = sorted((top(int(i)), top(int(j))))
            root[b] = a
    found = by_id(queries.near_duplicate_groups(spark, tables))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{prints[i]:016x}", top(i)) for i in texts}


def test_packed_sequences(spark, tables, texts, tokenizer):
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, tables).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        filled[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    total = 0
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        total += len(ids)
        expected = [(k, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes())) for k, at in enumerate(range(0, len(ids), 4096))]
        assert sorted(pieces[doc_id]) == expected
    for own in filled.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(filled) <= math.ceil(total / 4096) + 1
