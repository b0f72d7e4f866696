"""Byte-pair encoding and decoding of whole documents with a published word-end vocabulary.

A word's symbols form a doubly linked list. A priority queue holds the rank of every
adjacent pair that the vocabulary can merge; the lowest rank, leftmost first, is merged
next, and queue entries whose pair has changed since are skipped. Decoding looks the ids
up and joins their vocabulary strings.

Words never interact, so each worker remembers the ids of words it has met and only merges
new ones. Texts are read once and nothing but the results leaves a task.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.common import PieceCache, id_and_text, read_table, small_batches, tokenizer_file

TOKENIZER = "word_bpe_49k.json"
CACHED_PIECES = 250_000

_POSITION_BITS = 32
_POSITION = (1 << _POSITION_BITS) - 1
# str.split() also parts text at these control characters, which are not white space in Unicode.
_SPLIT_BY_PYTHON_ONLY = regex.compile("[\x1c-\x1f]")
_NOT_SPACE = regex.compile(r"\P{White_Space}+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: a byte
    that is printable in Latin-1 stands for itself, the others take U+0100 onwards in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    symbols = {b: chr(b) for b in shown}
    hidden = (b for b in range(256) if b not in symbols)
    symbols.update({b: chr(0x100 + i) for i, b in enumerate(hidden)})
    return [symbols[b] for b in range(256)]


class WordBpe:
    """Encoder and decoder for a lower-casing BPE vocabulary with word-end symbols.

    `definition` is the JSON text of the tokenizer file. Special strings inside a text get
    their own ids, as the published tokenizer gives them.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"]
        self.size = max(max(vocab.values()), *(t["id"] for t in spec["added_tokens"])) + 1
        self.strings = [""] * self.size
        for string, i in vocab.items():
            self.strings[i] = string
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for string, i in self.special.items():
            self.strings[i] = string
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.word_pattern = regex.compile(
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.last = [vocab[s + end] for s in symbols]
        # left * size + right -> (rank, merged id)
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[vocab[left] * self.size + vocab[right]] = (rank, vocab[left + right])

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word by merging the lowest-ranked pair until none is left."""
        data = word.encode("utf-8")
        ids = [self.inner[b] for b in data[:-1]]
        ids.append(self.last[data[-1]])
        n = len(ids)
        merges, size = self.merges, self.size
        queue = []
        for i in range(n - 1):
            found = merges.get(ids[i] * size + ids[i + 1])
            if found:
                queue.append(found[0] << _POSITION_BITS | i)
        if not queue:
            return ids
        heapq.heapify(queue)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while queue:
            top = heapq.heappop(queue)
            i = top & _POSITION
            j = after[i]
            if ids[i] < 0 or j >= n:
                continue
            found = merges.get(ids[i] * size + ids[j])
            if not found or found[0] != top >> _POSITION_BITS:
                continue  # stale: a neighbour was merged meanwhile
            ids[i], ids[j] = found[1], -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                found = merges.get(ids[i] * size + ids[k])
                if found:
                    heapq.heappush(queue, found[0] << _POSITION_BITS | i)
            h = before[i]
            if h >= 0:
                found = merges.get(ids[h] * size + ids[i])
                if found:
                    heapq.heappush(queue, found[0] << _POSITION_BITS | h)
        return [i for i in ids if i >= 0]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of a text without white space (white space only separates pieces)."""
        if piece.isascii() and piece.isalpha():
            return self.encode_word(piece.lower())
        out: list[int] = []
        for part in self.special_pattern.split(piece):
            if part in self.special:
                out.append(self.special[part])
            elif part:
                # A capital sigma becomes the plain small one also at a word's end.
                lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                for word in self.word_pattern.findall(lower):
                    out.extend(self.encode_word(word))
        return out

    @staticmethod
    def pieces(text: str) -> list[str]:
        if _SPLIT_BY_PYTHON_ONLY.search(text):
            return _NOT_SPACE.findall(text)
        return text.split()

    def encode(self, text: str) -> list[int]:
        return [i for piece in self.pieces(text) for i in self.encode_piece(piece)]

    def decode(self, ids: list[int]) -> str:
        """The ids' vocabulary strings, joined by spaces: the file names no decoder that
        would turn byte symbols and word ends back into text."""
        return " ".join([self.strings[i] for i in ids])


@lru_cache(maxsize=2)
def _coder(definition: str) -> WordBpe:
    return WordBpe(definition)


@lru_cache(maxsize=2)
def _cache(definition: str, kind: str) -> PieceCache:
    """One cache for a worker process, kept from task to task."""
    coder = _coder(definition)

    def written(piece: str) -> tuple[str, str]:
        if piece[-1] in ".," and piece[-2:-1].isalpha():  # a mark after letters is a word of its own
            word, mark = cache[piece[:-1]], marks[piece[-1]]
            return f"{word[0]} {mark[0]}", f"{word[1]} {mark[1]}"
        ids = coder.encode_piece(piece)
        return " ".join(map(str, ids)), coder.decode(ids)

    def packed(piece: str) -> bytes:
        return np.array(coder.encode_piece(piece), np.int32).tobytes()

    cache = PieceCache({"written": written, "packed": packed}[kind], CACHED_PIECES)
    marks = {mark: (str(coder.encode(mark)[0]), coder.decode(coder.encode(mark))) for mark in ".,"}
    return cache


def _definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every document: (doc_id, token_ids array<int>, n_tokens).

    A null or empty text gives no ids; repeated rows are encoded each; an empty table gives
    an empty one. Other columns, also ones named like the results, are left out.
    """
    small_batches(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _cache(definition.value, "packed")
        for batch in batches:
            packed = [b"".join(map(cache.__getitem__, WordBpe.pieces(t))) for t in batch.column(1).to_pylist()]
            counts = np.array([len(p) // 4 for p in packed], np.int64)
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(packed), np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), values), pa.array(counts)],
                ["doc_id", "token_ids", "n_tokens"])

    return id_and_text(docs).mapInArrow(encode, "doc_id long, token_ids array<int>, n_tokens long")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Texts of (doc_id, token_ids): (doc_id, text). Null ids give an empty text."""
    small_batches(encoded.sparkSession)
    definition = encoded.sparkSession.sparkContext.broadcast(_definition(tokenizer_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(definition.value)
        for batch in batches:
            texts = [coder.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, text string")


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Fingerprints of each document's ids and of the text decoded from them, to compare
    tokenizations of a corpus without keeping them: (doc_id, n_tokens, ids_sha256,
    decoded_sha256). Rows without text get the digests of an empty string."""
    small_batches(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer_path))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _cache(definition.value, "written")
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch.column(1).to_pylist():
                found = list(map(cache.__getitem__, WordBpe.pieces(text)))
                ids = " ".join([f[0] for f in found])
                counts.append(ids.count(" ") + 1 if ids else 0)
                ids_sha.append(hashlib.sha256(ids.encode()).hexdigest())
                text_sha.append(hashlib.sha256(" ".join([f[1] for f in found]).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
                 pa.array(text_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return id_and_text(docs).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document of the corpus and return the digests of both."""
    return token_digests(read_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER))
