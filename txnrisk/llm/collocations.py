"""Phrases whose words occur together far more often than chance, mined from stripes.

A stripe belongs to a phrase, its prefix, and counts the words that follow it. Tasks build
the stripes of their own texts; Spark merges them element by element. Merged stripes give all
that is needed:

* their entries are the phrases one word longer, with their frequencies;
* the stripe of the empty phrase counts the words, and its total is the size of the corpus;
* the largest entry tells whether a phrase nearly always stands inside a longer one.

Phrases grow by one word a round. A phrase can only be frequent if both phrases inside it that
are one word shorter are, so a task counts only those. It looks them up in a bitmap of hashes,
whose size is bounded. A clash in it costs an extra count and changes no result.

Stripes of very frequent prefixes are cut into slices by the hash of the next word, so that
no task has to merge one of them alone.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table, small_batches
from txnrisk.sinks.staging import stage

LONGEST = 5
LEAST_COUNT = 100
COVERED_PERCENT = 100
TOP = 2_000

# 38 digits hold both products exactly.
SCORE = ("(cast(1000 * {a} as decimal(19, 0)) * cast({n} as decimal(18, 0)))"
         " div (cast({l} as decimal(18, 0)) * cast({r} as decimal(18, 0)))")

# Words whose stripes a task builds at once.
HELD_WORDS = 1 << 21
# A task forgets its words when they take this many bytes.
VOCABULARY_BYTES = 64 << 20
SLICE_BYTES = 1 << 20
# Stripes of prefixes that start at least this share of all phrases are cut into slices.
HOT_SHARE = 1_000
SLICES = 256
# The bitmap has 16 bits for each frequent phrase, within these bounds (128 MB at most).
BITMAP_BITS = (1 << 15, 1 << 30)
BITMAP_BLOCK = 32_768

_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_CAPITALS = bytes(range(65, 91))
_PLAIN = bytes.maketrans(_CAPITALS + _PIECE_ENDS + b"\t", _CAPITALS.lower() + b"." * len(_PIECE_ENDS) + b" ")

_STRIPES = pa.schema([("lang", pa.string()), ("prefix", pa.string()), ("slice", pa.int32()),
                      ("words", pa.string()), ("counts", pa.string())])
# A stripe's words, and their counts as text, are joined by spaces: a third of the size of arrays.
_STRIPE_COLUMNS = "lang string, prefix string, slice int, words string, counts string"


class Vocabulary(dict):
    """Numbers the words that a task meets, and keeps their hashes. Number 0 ends a piece."""

    def __init__(self) -> None:
        super().__init__({b".": 0})
        self.words, self.hashes, self.size = [b""], array("Q", [0]), 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        self.hashes.append(xxhash.xxh64_intdigest(word, 42))
        self.size += 2 * len(word) + 150
        return number


def word_numbers(text: bytes, vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """Numbers of a text's words in order, with a 0 after each piece."""
    text = text.translate(_PLAIN).replace(b".", b" . ") + b" . "
    at = 0
    while at < len(text):
        end = text.find(b" ", at + SLICE_BYTES) + 1 or len(text)
        words = text[at:end].split()
        yield np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words))
        at = end


def _turn(hashes: np.ndarray) -> np.ndarray:
    return hashes << np.uint64(13) | hashes >> np.uint64(51)


def phrase_hash(lang: Column, phrase: Column) -> Column:
    """The hash under which tasks look a phrase up."""
    return F.aggregate(
        F.split(phrase, " "), F.xxhash64(lang),
        lambda h, word: (F.shiftleft(h, 13).bitwiseOR(F.shiftrightunsigned(h, 51))).bitwiseXOR(F.xxhash64(word)))


class Frequent:
    """The frequent phrases of one length, as a bitmap of their hashes, and the hashes of hot ones."""

    def __init__(self, phrases: DataFrame, total: int):
        size = max(BITMAP_BITS[0], min(BITMAP_BITS[1], 1 << (16 * phrases.count()).bit_length()))
        hashed = phrases.select("a", phrase_hash(F.col("lang"), F.col("phrase")).alias("h"))
        bit = F.col("h").bitwiseAND(F.lit(size - 1))
        blocks = (hashed.groupBy(F.floor(bit / BITMAP_BLOCK).alias("block"))
                  .agg(F.expr(f"bitmap_construct_agg((h & {size - 1}L) % {BITMAP_BLOCK})").alias("bits")))
        self.last = np.uint64(size - 1)
        self.bits = np.zeros(size // 8, np.uint8)
        for row in blocks.toLocalIterator():
            at = row["block"] * BITMAP_BLOCK // 8
            self.bits[at:at + BITMAP_BLOCK // 8] = np.frombuffer(row["bits"], np.uint8)
        # Every occurrence has its own start, so there are HOT_SHARE of these at most.
        hot = hashed.where(F.col("a") * HOT_SHARE >= total).select("h").collect()
        self.hot = np.array([r["h"] for r in hot], np.int64).view(np.uint64)

    def among(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes may be those of frequent phrases."""
        at = hashes & self.last
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def build_stripes(lang: str, numbers: np.ndarray, vocabulary: Vocabulary, length: int,
                  frequent: Frequent | None) -> pa.RecordBatch | None:
    """Stripes of all prefixes of `length` words in a run of word numbers."""
    starts = len(numbers) - length
    if starts <= 0:
        return None
    whole = numbers[length:] > 0
    hashes = np.full(starts + 1, xxhash.xxh64_intdigest(lang.encode(), 42), np.uint64)
    if length:
        word_hashes = np.frombuffer(vocabulary.hashes, np.uint64)[numbers]
        for k in range(length):
            whole &= numbers[k:k + starts] > 0
            hashes = _turn(hashes) ^ word_hashes[k:k + starts + 1]
        known = frequent.among(hashes)
        whole &= known[:-1] & known[1:]
    at = np.flatnonzero(whole)
    if not len(at):
        return None
    prefixes, first, which = np.unique(hashes[at], return_index=True, return_inverse=True)
    following = numbers[at + length].astype(np.int64)
    hot = np.isin(prefixes, frequent.hot)[which] if length else np.ones(len(at), bool)
    # Only words of hot prefixes are dealt out; all others stay in slice 0.
    cut = np.where(hot, np.frombuffer(vocabulary.hashes, np.uint64)[following] >> np.uint64(56), 0).astype(np.int64)
    pairs, counts = np.unique((which * SLICES + cut) << 32 | following, return_counts=True)
    stripe = pairs >> 32
    begins = np.flatnonzero(np.diff(stripe, prepend=-1))
    offsets = pa.array(np.append(begins, len(pairs)), pa.int32())
    words = pa.array(vocabulary.words, pa.binary()).cast(pa.string())
    place = at[first[stripe[begins] // SLICES]]
    if length:
        prefix = pc.binary_join_element_wise(*(words.take(pa.array(numbers[place + k])) for k in range(length)), " ")
    else:
        prefix = pa.array([""] * len(begins), pa.string())
    return pa.RecordBatch.from_arrays([
        pa.array([lang] * len(begins), pa.string()), prefix, pa.array(stripe[begins] % SLICES, pa.int32()),
        pc.binary_join(pa.ListArray.from_arrays(offsets, words.take(pa.array(pairs & 0xFFFF_FFFF))), " "),
        pc.binary_join(pa.ListArray.from_arrays(offsets, pa.array(counts).cast(pa.string())), " ")], schema=_STRIPES)


def merged_stripes(texts: DataFrame, length: int, frequent: Frequent | None) -> DataFrame:
    """(lang, prefix, word, a): how often each word follows each prefix of `length` words."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, held, n_held = Vocabulary(), {}, 0

        def flushed() -> Iterator[pa.RecordBatch]:
            for lang, runs in held.items():
                numbers = np.concatenate(runs)
                # Runs overlap, so that no phrase is lost between them.
                for at in range(0, len(numbers), HELD_WORDS):
                    found = build_stripes(lang, numbers[at:at + HELD_WORDS + length], vocabulary, length, shared.value)
                    if found is not None:
                        yield found
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                runs = held.setdefault(lang, [])
                for numbers in word_numbers(text.as_py(), vocabulary):
                    runs.append(numbers)
                    n_held += len(numbers)
                if n_held >= HELD_WORDS or vocabulary.size >= VOCABULARY_BYTES:
                    yield from flushed()
                    n_held = 0
                    if vocabulary.size >= VOCABULARY_BYTES:
                        vocabulary = Vocabulary()
        yield from flushed()

    return (texts.mapInArrow(stripes, _STRIPE_COLUMNS).repartition("lang", "prefix", "slice")
            .selectExpr("lang", "prefix", "slice", "inline(arrays_zip(split(words, ' '), split(counts, ' '))) as (word, n)")
            .groupBy("lang", "prefix", "slice", "word").agg(F.sum(F.col("n").cast("long")).alias("a"))
            .drop("slice"))


def frequent_phrases(docs: DataFrame, longest: int, least_count: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, length, a) of all phrases up to `longest` words that occur often enough, and
    (lang, n), the number of words by language."""
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    words = stage(spark, merged_stripes(texts, 0, None), "words")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    total = words.agg(F.sum("a")).first()[0] or 0
    often = F.col("a") >= least_count
    found = [words.where(often).select("lang", F.col("word").alias("phrase"), F.lit(1).alias("length"), "a")]
    for length in range(1, longest):
        longer = merged_stripes(texts, length, Frequent(found[-1], total)).where(often)
        found.append(stage(spark, longer.select("lang", F.concat_ws(" ", "prefix", "word").alias("phrase"),
                                                F.lit(length + 1).alias("length"), "a"), "phrases"))
    return reduce(DataFrame.unionByName, found), totals


def collocations(docs: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT,
                 covered_percent: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """The `top` phrases of each language by association: (lang, rank, phrase, a, l, r, n, score).

    A phrase of 2 to `longest` words is scored at the cut that explains it best: with a, l and r
    the frequencies of the phrase and of its two parts, and n words in all, score is the least
    floor(1000 * a * n / (l * r)). Phrases are left out if a longer one covers `covered_percent`
    of their occurrences. Case is ignored for A to Z. Punctuation and line ends part phrases.

    Null and empty texts hold no words; a null language is `und`; repeated rows count each; an
    empty table gives no rows. Columns other than lang and text are not used.
    """
    phrases, totals = frequent_phrases(docs, longest, least_count)
    several = phrases.where("length > 1")
    # Phrases one word shorter are covered first: no longer one can cover more.
    inner = [F.expr("substring(phrase, instr(phrase, ' ') + 1)"), F.expr("substring_index(phrase, ' ', length - 1)")]
    covering = (several.where("length > 2").select("lang", "a", F.explode(F.array(*inner)).alias("phrase"))
                .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (several.join(covering, ["lang", "phrase"], "left")
            .where(f"longer is null or 100 * longer < {covered_percent} * a").drop("longer"))
    cuts = (kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring(phrase, length(left) + 2)")))
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("f"))
    scored = (cuts.join(parts.withColumnsRenamed({"part": "left", "f": "l"}), ["lang", "left"])
              .join(parts.withColumnsRenamed({"part": "right", "f": "r"}), ["lang", "right"])
              .join(totals, "lang")
              .withColumn("score", F.expr(SCORE.format(a="a", n="n", l="l", r="r"))))
    best = (scored.groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "n", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language in the corpus."""
    return collocations(read_table(spark, data_dir, "documents"))
