"""Byte-pair encoding whose merges are found by a segment tree, and its exact inverse.

The leaves of the tree are the ranks of the adjacent pairs of a word, so its root always names the leftmost
pair of the lowest rank. A merge changes three leaves, each in logarithmic time: a word of any length is
encoded in n log n steps. Words recur, so a worker keeps those it has met lately.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from .recent import MOST, Recent

NO_MERGE = 1 << 62
PIECE = 4 << 20  #: bytes of texts whose results a worker holds before it hands them over
#: Texts of ASCII and Latin letters need none of the file's rules for rare scripts; they split into these parts.
PLAIN = re.compile("[\t-\r -~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u0239]*")
PLAIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


class WordBpe:
    """The vocabulary and merges of a tokenizer file whose words end in a suffix."""

    remembered = 2 * MOST

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.suffix = spec["model"]["end_of_word_suffix"] or ""
        vocabulary = spec["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.ids = vocabulary | self.special
        self.tokens = {i: token for token, i in self.ids.items()}
        self.merges = {}
        for rank, (left, right) in enumerate(m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]):
            self.merges[self.ids[left], self.ids[right]] = rank, self.ids[left + right]
        self.special_parts = re.compile(b"(" + b"|".join(re.escape(s.encode()) for s in self.special) + b")")
        rules = Tokenizer.from_file(path)
        self.model = rules.model
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        # Byte-level vocabularies write visible Latin-1 characters as themselves, other bytes from U+0100 on.
        seen, other = {*range(33, 127), *range(161, 173), *range(174, 256)}, iter(range(256, 512))
        self.letters = [chr(b if b in seen else next(other)) for b in range(256)]
        self.chunks, self.words = Recent(self._encode_chunk), Recent(self._encode_word)
        self.plain, self.parts = Recent(self._encode_plain, self.remembered), Recent(self._encode_part)

    def merge(self, ids: list[int]) -> list[int]:
        """Join adjacent pairs, the leftmost of the lowest rank first, until no pair has a merge."""
        merges, n = self.merges, len(ids)
        if n < 2:
            return ids
        ids, size = list(ids), 1 << (n - 2).bit_length()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # A leaf holds rank * n + place, so that the least value is the leftmost pair of the lowest rank.
        tree = [NO_MERGE] * (2 * size)
        for i in range(n - 1):
            if found := merges.get((ids[i], ids[i + 1])):
                tree[size + i] = found[0] * n + i
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while (least := tree[1]) != NO_MERGE:
            i = least % n
            gone = after[i]
            ids[i] = merges[ids[i], ids[gone]][1]
            ids[gone] = -1
            after[i] = follower = after[gone]
            if follower < n:
                before[follower] = i
            changed = [(gone, NO_MERGE)]
            for left, right in ((before[i], i), (i, follower)):
                if left >= 0:
                    found = merges.get((ids[left], ids[right])) if right < n else None
                    changed.append((left, found[0] * n + left if found else NO_MERGE))
            for place, value in changed:
                node = size + place
                if node < 2 * size and tree[node] != value:
                    tree[node] = value
                    while node > 1:
                        other, node = tree[node ^ 1], node >> 1
                        value = value if value < other else other
                        if tree[node] == value:
                            break
                        tree[node] = value
        return [i for i in ids if i >= 0]

    def _encode_word(self, word: str) -> bytes:
        letters = [*word[:-1], word[-1] + self.suffix]
        return array("I", self.merge([self.ids[c] for c in letters if c in self.ids])).tobytes()

    def _encode_chunk(self, chunk: bytes) -> bytes:
        return b"".join(self.words[word] for word, _ in self.split(self.normalize(chunk.decode())))

    def _encode_part(self, part: str) -> bytes:
        return self._encode_word("".join(map(self.letters.__getitem__, part.encode())))

    def _encode_plain(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self._encode_word(word)
        return b"".join(map(self.parts.__getitem__, PLAIN_PARTS.findall(word)))

    def _encode_ordinary(self, text: bytes) -> bytes:
        plain = text.decode()
        if PLAIN.fullmatch(plain):
            return b"".join(map(self.plain.__getitem__, plain.lower().split()))
        return b"".join(map(self.chunks.__getitem__, text.split()))

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole UTF-8 text as little-endian 32-bit integers; special tokens are recognised."""
        if b"<|" not in text:
            return self._encode_ordinary(text)
        parts = self.special_parts.split(text)
        return b"".join(
            np.array(self.special[part.decode()], "<u4").tobytes() if k % 2 else self._encode_ordinary(part)
            for k, part in enumerate(parts)
        )

    def forget(self) -> None:
        """Free the words met lately, as a task may at its end: its process lives on and serves other operators."""
        for memory in (self.chunks, self.words, self.plain, self.parts):
            memory.clear()

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, special ones too, joined by spaces, as the file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class LibraryBpe(WordBpe):
    """The same ids, with the merges of each new word found by the tokenizers library, so that fewer need be remembered."""

    remembered = MOST

    def _encode_word(self, word: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(word)]).tobytes()


@lru_cache(maxsize=1)
def _word_bpe(path: str) -> WordBpe:
    """One encoder for each worker process. Merging a new word is dear, so those met by one task serve the next ones."""
    return WordBpe(path)


def encode_documents(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``, a binary column of little-endian unsigned 32-bit ids, to every row.

    ``tokenizer`` is the path of a word BPE file that every executor can read. A null or empty text has no ids.
    Rows and other columns stay; an existing ``token_ids`` is replaced.
    """
    ids = _changed(tokenizer, lambda bpe, value: bpe.encode(value), "binary", pa.binary())
    return documents.withColumn("token_ids", ids(F.col(f"`{text}`").cast("binary")))


def decode_documents(documents: DataFrame, tokenizer: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded_text`` from the ids alone; null ids give an empty text, an existing column is replaced."""
    decoded = _changed(tokenizer, lambda bpe, value: bpe.decode(value), "string", pa.string())
    return documents.withColumn("decoded_text", decoded(F.col(f"`{ids}`").cast("binary")))


def round_trip(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``coded``, with ``token_ids`` as `encode_documents` gives them and ``decoded_text`` made from these alone.

    One worker does both for a text, so its ids don't travel to a second one. Odd rows are treated alike; an existing
    ``coded`` is replaced.
    """

    def both(bpe: WordBpe, value: bytes) -> dict:
        ids = bpe.encode(value)
        return {"token_ids": ids, "decoded_text": bpe.decode(ids)}

    kind = pa.struct([("token_ids", pa.binary()), ("decoded_text", pa.string())])
    coded = _changed(tokenizer, both, "token_ids binary, decoded_text string", kind)
    return documents.withColumn("coded", coded(F.col(f"`{text}`").cast("binary")))


def _changed(tokenizer: str, change, kind: str, arrow: pa.DataType):
    """A function of a binary column that returns its results a few megabytes at a time, however long the texts are."""

    @F.arrow_udf(kind)
    def changed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _word_bpe(tokenizer)
        for batch in batches:
            done, held = [], 0
            for value in batch:
                data = value.as_py() or b""
                done.append(change(bpe, data))
                held += len(data)
                if held >= PIECE:
                    yield pa.array(done, arrow)
                    done, held = [], 0
            yield pa.array(done, arrow)

    return changed
