"""Token counts of whole documents, to budget training data and find texts beyond a context size.

A text's count is the sum over its pre-tokens (a word with the space before it), because no
vocabulary piece reaches across the start of a word. Each length is looked up in two tiers:

1. a broadcast table of the corpus's most frequent pre-tokens, of fixed size;
2. the worker's own cache, which encodes a pre-token when it first meets it.

To find the frequent ones, every task counts its pre-tokens and passes on one row with its
top counts. Pre-tokens themselves are never shuffled, and the table only saves time: counts
are the same whatever it holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import PieceCache, id_and_text, read_table, small_batches, tokenizer_file

TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TABLE_PIECES = 32_768
TASK_PIECES = 2_048
COUNTED_PIECES = 200_000
CACHED_PIECES = 400_000

# The encoder writes a space as this sign, so where a text holds it, it is a space as well.
_SPACE_SIGN = "\u2581"
_WORD_START = re.compile(f"(?<=[^ {_SPACE_SIGN}]) ")


def pre_tokens(text: str) -> list[str]:
    """The text parted at each space that follows another character; that space is left out,
    since the encoder puts one before whatever it is given. Runs of spaces stay with the
    word after them."""
    if not text:
        return []
    if "  " in text or text[0] == " " or _SPACE_SIGN in text:
        return _WORD_START.split(text)
    return text.split(" ")


@lru_cache(maxsize=2)
def _lengths(model: bytes) -> PieceCache:
    """Lengths by pre-token, one cache for a worker process."""
    from sentencepiece import SentencePieceProcessor

    encode = SentencePieceProcessor(model_proto=model).encode
    return PieceCache(lambda piece: len(encode(piece)) if piece else 1, CACHED_PIECES)


def frequent_pre_tokens(docs: DataFrame, size: int = TABLE_PIECES) -> list[str]:
    """The `size` most frequent pre-tokens of all documents, as far as tasks' top counts tell."""
    def top_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(pre_tokens(text))
            if len(counts) > COUNTED_PIECES:
                counts = Counter(dict(counts.most_common(COUNTED_PIECES // 2)))
        pieces, numbers = zip(*counts.most_common(TASK_PIECES), strict=True) if counts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array([pieces], pa.list_(pa.string())), pa.array([numbers], pa.list_(pa.int64()))],
            ["pieces", "numbers"])

    tops = id_and_text(docs).select("text").mapInArrow(top_counts, "pieces array<string>, numbers array<long>")
    counted = tops.select(F.inline(F.arrays_zip("pieces", "numbers"))).groupBy("pieces").agg(F.sum("numbers").alias("n"))
    return [r.pieces for r in counted.orderBy(F.desc("n"), "pieces").limit(size).collect()]


def count_tokens(docs: DataFrame, model_path: str, context_tokens: int = CONTEXT_TOKENS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of `docs`.

    A null text counts as empty: no bytes, no tokens. Repeated rows are counted each, an empty
    table gives an empty one, and other columns are left out whatever their names.
    """
    spark = docs.sparkSession
    small_batches(spark)
    with open(model_path, "rb") as f:
        model = f.read()
    lengths = _lengths(model)
    table = {p: lengths[p] for p in frequent_pre_tokens(docs)}
    shared = spark.sparkContext.broadcast((model, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, frequent = shared.value
        cache = _lengths(model)
        for batch in batches:
            totals = []
            for text in batch.column(1).to_pylist():
                pieces = pre_tokens(text)
                found = list(map(frequent.get, pieces))
                rare = [p for p, n in zip(pieces, found, strict=True) if n is None]
                totals.append(sum(filter(None, found)) + sum(map(cache.__getitem__, rare)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(batch.column(1)).cast(pa.int64()), pa.array(totals, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    counted = id_and_text(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > context_tokens)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training context."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER))
