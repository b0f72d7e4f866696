"""Token ids as compact binary files for training jobs, and their reader.

Documents are written in ascending doc_id order. A file is a Parquet file of chunks; a chunk
holds the ids of whole documents, one after another, and can be read by itself:

* `shard`, `chunk`: place of the chunk; `first_id`: ids in the shard before it;
* `doc_ids`, `lengths`: the documents in it and their numbers of ids;
* `planes`: the chunk index, the compressed size of every plane in order;
* `payload`: the planes. Ids are cut into blocks of a fixed size. A block's little-endian
  32-bit ids are transposed into four byte planes (all lowest bytes, then the next ...),
  each compressed with zstandard: high bytes are nearly all zero and almost vanish.

A reader needs only the planes of the blocks that it wants. Parquet is the container, so
files can lie in any store that Spark reaches.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.bpe import byte_symbols
from txnrisk.llm.common import id_and_text, read_table, small_batches, tokenizer_file
from txnrisk.session import new_run_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 16_384
CHUNK_IDS = 131_072
SHARD_BYTES = 64 << 20

CHUNK_SCHEMA = ("shard int, chunk int, first_id long, doc_ids array<long>, lengths array<long>, "
                "planes array<int>, payload binary")
_ARROW_CHUNK = pa.schema([
    ("shard", pa.int32()), ("chunk", pa.int32()), ("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.int32())), ("payload", pa.binary())])

# How byte-level vocabularies part a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def pack_ids(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Compressed byte planes of each block of ids, and their sizes."""
    pack = zstandard.ZstdCompressor(level=1).compress
    planes = [pack(np.ascontiguousarray(plane).tobytes())
              for at in range(0, len(ids), BLOCK_IDS)
              for plane in ids[at:at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4).T]
    return [len(p) for p in planes], b"".join(planes)


def unpack_ids(sizes: list[int], payload: bytes) -> np.ndarray:
    """The ids that pack_ids was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    ends = np.cumsum(sizes)
    planes = [np.frombuffer(unpack(payload[end - size:end]), np.uint8) for size, end in zip(sizes, ends, strict=True)]
    blocks = [np.stack(planes[at:at + 4], axis=1).reshape(-1).view("<u4") for at in range(0, len(planes), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[str], list[int]]:
    """Encoder of whole texts for a byte-level BPE tokenizer file (its JSON text).

    Ids are those of the `tokenizers` library, with a special string in a text as its own id.
    The vocabulary's ids follow its merge order, so a rank-based encoder, which takes a third
    of the time, gives the same ones. It gives up on runs of about a million spaces or line
    breaks; the library encodes such texts.
    """
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    spec = json.loads(definition)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = {symbol: b for b, symbol in enumerate(byte_symbols())}
    ranks = {bytes(map(byte_of.__getitem__, string)): i
             for string, i in spec["model"]["vocab"].items() if string not in special}
    encoding = Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    library = Tokenizer.from_str(definition)
    library.no_truncation()
    library.no_padding()

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all")
        except ValueError:
            return library.encode(text, add_special_tokens=False).ids

    return encode


def write_id_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Encode every document, append `end_id`, and write the ids to a new folder `path`.

    Documents are dealt out by ranges of doc_id, about SHARD_BYTES of text to a shard. Null
    texts hold only the end id; repeated rows are written each; a null doc_id comes first.
    """
    spark = docs.sparkSession
    small_batches(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    rows = id_and_text(docs)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = text_encoder(definition.value)
        shard, chunk, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, packed, held = [], [], 0

        def filled() -> pa.RecordBatch:
            planes, payload = pack_ids(np.frombuffer(b"".join(packed), "<u4"))
            row = {"shard": shard, "chunk": chunk, "first_id": first, "doc_ids": doc_ids,
                   "lengths": [len(p) // 4 for p in packed], "planes": planes, "payload": payload}
            return pa.RecordBatch.from_pylist([row], _ARROW_CHUNK)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                doc_ids.append(doc_id)
                packed.append(array("I", encode_text(text)).tobytes() + end)
                held += len(packed[-1]) // 4
                if held >= CHUNK_IDS:
                    yield filled()
                    chunk, first = chunk + 1, first + held
                    doc_ids, packed, held = [], [], 0
        if doc_ids:
            yield filled()

    shards = max(1, -(-size // SHARD_BYTES), min(spark.sparkContext.defaultParallelism, size >> 20))
    (rows.repartitionByRange(int(shards), "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, CHUNK_SCHEMA).write.option("compression", "uncompressed").parquet(path))


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of id files: (doc_id, start, n_tokens, ids_crc32).

    `start` counts the ids of all documents before; `ids_crc32` is the checksum of the
    document's ids, read back from their planes.
    """
    small_batches(spark)
    chunks = spark.read.parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, first, doc_ids, lengths, planes, payload = (c[row].as_py() for c in batch.columns)
                data = memoryview(unpack_ids(planes, payload).tobytes())
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(doc_ids), pa.int32()), pa.array(doc_ids, pa.int64()),
                     pa.array(first + starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    ["shard", "doc_id", "place", "n_tokens", "ids_crc32"])

    rows = chunks.select("shard", "first_id", "doc_ids", "lengths", "planes", "payload").mapInArrow(
        documents, "shard int, doc_id long, place long, n_tokens long, ids_crc32 long")
    sizes = chunks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    # One row for each shard: their number is the text's size by SHARD_BYTES.
    totals = sorted((r.shard, r.n) for r in sizes.collect())
    before = np.cumsum([0, *(n for _, n in totals)])
    starts = spark.createDataFrame([(s, int(b)) for (s, _), b in zip(totals, before, strict=False)], "shard int, before long")
    return rows.join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def corpus_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole corpus as id files in the shared folder and report what they hold."""
    path = new_run_dir(spark, "id-files")
    write_id_files(read_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER), path)
    return read_id_files(spark, path)
