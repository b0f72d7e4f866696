"""Scores documents with a context-tree weighting model of their bytes, beside a unigram baseline.

A byte is eight binary decisions. For each decision, every context of none to DEPTH preceding
bytes keeps a Krichevsky-Trofimov estimate from the training documents. The estimates of
all depths are mixed; a context's share is the evidence for it against that for its longer
contexts. The sum of a text's logarithms is its code length.

The model grows with the corpus and is never held in one place:

1. Documents are dealt out into blocks. A block names the distinct words and byte contexts
   that it needs, with their numbers in training documents.
2. Spark adds these up. Contexts that end in the same two bytes are a branch and are weighed
   together; of the shorter contexts, at most 65,536 sums over all branches are kept.
3. Each block gets back the values that it asked for, and scores its documents with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import id_and_text, id_remainder, read_table, small_batches
from txnrisk.llm.hashing import SLICE_CHARS, SPREAD, word_keys
from txnrisk.sinks.staging import stage

HELD_OUT = (7, 2)  # documents whose id has this remainder are not learned from
DEPTH = 5
BRANCH = 2  # bytes that the contexts of a branch have in common at their end
BLOCK_BYTES = 48 << 20
MERGE_KEYS = 2_000_000

_BYTE = np.uint64(8)


def byte_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts and a closing zero byte after each: the DEPTH bytes before it
    and itself, as one number; and the keys' number by text. Zero bytes stand before a text."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    before = b"\0" * DEPTH
    data = np.frombuffer(b"".join(part for t in encoded for part in (before, t, b"\0")), np.uint8)
    keys = np.zeros(len(data), np.uint64)
    for i in range(DEPTH + 1):
        keys[DEPTH:] = keys[DEPTH:] << _BYTE | data[i:len(data) - DEPTH + i]
    sizes = np.array([len(t) + 1 for t in encoded])
    starts = np.cumsum(sizes + DEPTH) - sizes - DEPTH
    own = np.ones(len(data), bool)
    own[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    return keys[own], sizes


def text_slices(texts: list[str]) -> Iterator[slice]:
    """Consecutive slices of a batch, each with about SLICE_CHARS characters or one text."""
    start = chars = 0
    for i, text in enumerate(texts):
        if chars and chars + len(text) > SLICE_CHARS:
            yield slice(start, i)
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


class KeyTable:
    """Values by key for whole arrays: an open hash table of twice the keys' number of places."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = int(np.ceil(np.log2(len(keys) * 2 + 2)))
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.zeros(self.last + 1, np.uint64)
        self.values = np.zeros(self.last + 1)
        free = np.ones(self.last + 1, bool)
        places = self._places(keys)
        while len(keys):
            first = np.zeros(len(keys), bool)
            first[np.unique(places, return_index=True)[1]] = True
            first &= free[places]
            self.keys[places[first]], self.values[places[first]] = keys[first], values[first]
            free[places[first]] = False
            keys, values, places = keys[~first], values[~first], (places[~first] + 1) & self.last

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(SPREAD)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Values of keys that are all in the table."""
        places = self._places(keys)
        other = np.flatnonzero(self.keys[places] != keys)
        while len(other):
            places[other] = (places[other] + 1) & self.last
            other = other[self.keys[places[other]] != keys[other]]
        return self.values[places]


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving the argument up by eight."""
    shift = np.sum([np.log(x + i) for i in range(8)], axis=0)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def _decide(keys: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """The last byte's first bits behind a one, and whether the next bit is set."""
    symbol = keys & np.uint64(0xFF)
    return symbol >> np.uint64(8 - bit) | np.uint64(1 << bit), (symbol >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)


def _short_node(keys: np.ndarray, decided: np.ndarray) -> np.ndarray:
    """Number of a decision after the one byte before it."""
    return (keys & np.uint64(0xFF00) | decided).astype(np.int64)


def _weigh_branches(keys: np.ndarray, counts: np.ndarray, bit: int) -> tuple[np.ndarray, ...]:
    """One decision of every key's last byte, by its contexts of BRANCH to DEPTH bytes.

    Returns by key: the decision's probability, and whether training has seen the shortest of
    the contexts. By such context: a key that has it, its zeros and ones, and the logarithm of its evidence."""
    decided, value = _decide(keys, bit)
    guess = seen = weighted = longer = None
    for depth in range(DEPTH, BRANCH - 1, -1):
        context = keys >> _BYTE & np.uint64((1 << (8 * depth)) - 1)
        _, first, node = np.unique(context << _BYTE | decided, return_index=True, return_inverse=True)
        ones, zeros = np.bincount(node, counts * value), np.bincount(node, counts * ~value)
        own = _log_kt(zeros, ones)
        here = (np.where(value, ones[node], zeros[node]) + 0.5) / (zeros + ones + 1)[node]
        if longer is None:
            guess, weighted = here, own
        else:
            both = np.logaddexp(own, np.bincount(node[longer], weighted, minlength=len(own)))
            share = np.exp(own - both)[node]
            guess, weighted = np.where(seen, share * here + (1 - share) * guess, here), both - np.log(2)
        seen, longer = (zeros + ones)[node] > 0, first
    return guess, seen, first, zeros, ones, weighted


def branch_sums(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Zeros, ones and evidence of whole branches, added up by the byte before each decision."""
    sums = np.zeros((3, 1 << 16))
    for bit in range(8):
        _, _, first, *values = _weigh_branches(keys, counts, bit)
        node = _short_node(keys[first], _decide(keys[first], bit)[0])
        sums += [np.bincount(node, v, minlength=1 << 16) for v in values]
    return sums


def short_contexts(sums: np.ndarray) -> list[np.ndarray]:
    """For contexts of one byte and of none, by decision: the probability of a one, the context's
    share against longer ones, and its number in training. `sums` are those of all branches."""
    levels = []
    zeros, ones, below = sums
    for _ in range(2):
        own = _log_kt(zeros, ones)
        both = np.logaddexp(own, below)
        levels.append(np.array([(ones + 0.5) / (zeros + ones + 1), np.exp(own - both), zeros + ones]))
        zeros, ones, below = (x.reshape(-1, 256).sum(axis=0) for x in (zeros, ones, both - np.log(2)))
    return levels


def context_log10(keys: np.ndarray, counts: np.ndarray, short: list[np.ndarray]) -> np.ndarray:
    """log10 probability of the last byte of every key after the bytes before it.

    `counts` are the keys' numbers in training texts; all keys of a branch must be given
    together, and `short` is what `short_contexts` gives. A context that training has not
    seen leaves the decision to the longest one that it has.
    """
    total = np.zeros(len(keys))
    for bit in range(8):
        decided, value = _decide(keys, bit)
        guess, seen, *_ = _weigh_branches(keys, counts, bit)
        for level, node in zip(short, (_short_node(keys, decided), decided.astype(np.int64)), strict=True):
            one, share, number = level[:, node]
            here = np.where(value, one, 1 - one)
            guess, seen = np.where(seen, share * here + (1 - share) * guess, here), number > 0
        total += np.log10(guess)
    return total


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(counts), minlength=len(distinct))


def block_needs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, key, n): the distinct keys of each block and their numbers in training texts.
    The rows of a block come together, so one block is held at a time."""
    kept: dict[int, tuple[list[np.ndarray], list[np.ndarray]]] = {}

    def done(block: int) -> Iterator[pa.RecordBatch]:
        distinct, numbers = _merged(*kept.pop(block))
        for at in range(0, len(distinct), 100_000):
            part = distinct[at:at + 100_000].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(part), block, np.int32)), pa.array(part), pa.array(numbers[at:at + 100_000].astype(np.int64))],
                ["block", "key", "n"])

    for batch in batches:
        parts: dict[tuple[int, bool], list[str]] = {}  # in the order of the blocks
        for block, held_out, text in zip(*(batch.column(n).to_pylist() for n in ("block", "held_out", "text")), strict=True):
            parts.setdefault((block, held_out), []).append(text)
        for (block, held_out), texts in parts.items():
            for before in [k for k in kept if k != block]:
                yield from done(before)
            keys, counts = kept.setdefault(block, ([], []))
            for some in text_slices(texts):
                for own, _ in (word_keys(texts[some]), byte_keys(texts[some])):
                    distinct, numbers = np.unique(own, return_counts=True)
                    keys.append(distinct)
                    counts.append(numbers * float(not held_out))
            if sum(map(len, keys[1:])) > MERGE_KEYS:
                keys[:], counts[:] = ([x] for x in _merged(keys, counts))
    for block in list(kept):
        yield from done(block)


def _whole_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of a task, in parts of about MERGE_KEYS keys or one branch."""
    rows = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
    if rows:
        keys, counts = (np.concatenate(x) for x in zip(*rows, strict=True))
        keys = keys.view(np.uint64)
        branch = keys >> _BYTE & np.uint64((1 << (8 * BRANCH)) - 1)
        order = np.argsort(branch, kind="stable")
        ends = np.append(np.flatnonzero(np.diff(branch[order])) + 1, len(keys))
        start = 0
        for end, following in zip(ends, np.append(ends[1:], 0), strict=True):
            if following == 0 or following - start > MERGE_KEYS:
                part = order[start:end]
                yield keys[part], counts[part].astype(float)
                start = end


def sum_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, zeros, ones, evidence): the `branch_sums` of a task's branches."""
    sums = sum((branch_sums(*part) for part in _whole_branches(batches)), np.zeros((3, 1 << 16)))
    met = np.flatnonzero(sums.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(met), *map(pa.array, sums[:, met])], ["node", "zeros", "ones", "evidence"])


def context_values(contexts: DataFrame) -> DataFrame:
    """(key, value): the log10 probability of every byte key, given its number in training texts."""
    branches = contexts.select("key", "n").repartition(F.shiftright("key", 8).bitwiseAND((1 << (8 * BRANCH)) - 1))
    sums = np.zeros((3, 1 << 16))
    totals = branches.mapInArrow(sum_branches, "node long, zeros double, ones double, evidence double").groupBy("node").agg(
        *[F.sum(c) for c in ("zeros", "ones", "evidence")])
    for node, *values in totals.collect():  # one row for each pair of a byte and a decision, at most
        sums[:, node] = values
    short = short_contexts(sums)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _whole_branches(batches):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(context_log10(keys, counts, short))], ["key", "value"])

    return branches.mapInArrow(weigh, "key long, value double")


def score_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) for every row.

    Tokens are words, parted by ASCII white space with A to Z in lower case, and one end.
    `base_score` is the log10 probability by single tokens with one added to every count;
    `score` is that of the text's bytes by the context trees, and bits_per_byte its code
    length. Null texts are read as empty, which leaves their end. An empty table gives no rows. Repeated rows are learned
    from and scored each; other columns are left out.
    """
    spark = docs.sparkSession
    small_batches(spark)
    rows = id_and_text(docs)
    blocks = max(1, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    dealt = rows.select("doc_id", (id_remainder(F.col("doc_id"), HELD_OUT[0]) == HELD_OUT[1]).alias("held_out"), "text",
                        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int").alias("block"))
    needs = stage(spark, dealt.repartitionByRange(int(blocks), "block").sortWithinPartitions("block").mapInArrow(block_needs, "block int, key long, n long"), "model-needs")
    counts = stage(spark, needs.groupBy("key").agg(F.sum("n").alias("n")), "model-counts")
    words, contexts = counts.where("key < 0"), counts.where("key >= 0")
    known = words.agg(F.sum("n").alias("tokens"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    tokens, distinct = known.tokens or 0, known.distinct or 0
    values = words.select("key", F.col("n").cast("double").alias("value")).unionByName(context_values(contexts))
    answers = needs.select("block", "key").join(values, "key").select("block", "key", "value")

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        table = KeyTable(found.column("key").to_numpy().view(np.uint64), found.column("value").to_numpy())
        parts = [pa.Table.from_arrays([pa.array([], t) for t in _SCORE_TYPES], _SCORE_COLUMNS)]
        for chunk in texts.to_batches(max_chunksize=256):
            contents = chunk.column("text").to_pylist()
            for some in text_slices(contents):
                keys, sizes = word_keys(contents[some])
                starts = np.cumsum(sizes) - sizes
                n = table.find(keys)
                base = np.add.reduceat(np.log10((n + 1) / (tokens + distinct + 1)), starts)
                known = np.add.reduceat((n > 0).astype(np.int64), starts)
                keys, lengths = byte_keys(contents[some])
                logs = np.add.reduceat(table.find(keys), np.cumsum(lengths) - lengths)
                columns = [sizes, known, np.full(len(sizes), tokens), base, logs, -logs / lengths / np.log10(2)]
                parts.append(pa.Table.from_arrays(
                    [chunk.column(n)[some.start:some.stop] for n in ("doc_id", "held_out")]
                    + [pa.array(c, t) for c, t in zip(columns, _SCORE_TYPES[2:], strict=True)], _SCORE_COLUMNS))
        return pa.concat_tables(parts)

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
               "score double, bits_per_byte double")


_SCORE_COLUMNS = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
_SCORE_TYPES = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of all documents of the corpus under a model of it."""
    return score_documents(read_table(spark, data_dir, "documents"))
