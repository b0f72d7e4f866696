"""Importance resampling against a plain computation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from txnrisk.llm import resampling as R

SCHEMA = "doc_id long, text string, rank string, weight double"


def features(text, words):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(found[i:i + n]) for n in range(1, words + 1) for i in range(len(found) - n + 1)]
    return found, runs


def expected(docs, target, words, buckets, seed, least, percent):
    def bucket(run):
        return zlib.crc32(run.encode()) % buckets

    s = Counter(bucket(f) for _, text, *_ in docs for f in features(text, words)[1])
    t = Counter(bucket(f) for text in target for f in features(text, words)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((n + 1) * (t.total() + buckets))))
            for b, n in s.items()}
    rows = []
    for doc_id, text, *_ in docs:
        found, runs = features(text, words)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in runs)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(runs), weight, score, len(found) >= least))
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    drawn = order[:percent * len(order) // 100]
    ranks = {r[0]: i for i, r in enumerate(drawn, 1)}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


@pytest.mark.parametrize("words, percent", [(1, 30), (3, 100)])
def test_equals_plain_computation(spark, monkeypatch, words, percent):
    """Made-up texts over a small alphabet, with ties and odd texts."""
    monkeypatch.setattr(R, "SEGMENT_ROWS", 50)
    random = np.random.default_rng(3)
    texts = [" ".join(random.choice(["Red", "fox", "é1", "DON'T", "x_y", "42"], random.integers(0, 12))) for _ in range(900)]
    texts += [None, "", "...", "w" * 10_000, "a b " * 3_000]
    docs = [(i, text, "clash", 0.5) for i, text in enumerate(texts)]
    target = ["red fox, red fox", None, "42 é1"]
    found = R.resample(spark.createDataFrame(docs, SCHEMA).repartition(6),
                       spark.createDataFrame([(t,) for t in target], "text string"), words, 50, 7, 5, percent)
    assert sorted(map(tuple, found.collect())) == expected(docs, target, words, 50, 7, 5, percent)


def test_slices_join_up():
    """A long text gives the same runs of words as one read at once."""
    text = b"one two three four five six " * 60_000
    whole = Counter(zlib.crc32(f.encode()) % 97 for f in features(text.decode(), 2)[1])
    parts = [found for _, found in R.feature_buckets(text, 2, R.Buckets(97))]
    assert len(parts) > 1 and Counter(np.concatenate(parts).tolist()) == whole


def test_repeated_rows_and_null_ids(spark):
    docs = [(1, "a b c", "", 0.0)] * 400 + [(None, "a b c", "", 0.0)] * 3
    rows = R.resample(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([("a",)], "text string"),
                      least_words=1, drawn_percent=50).collect()
    assert len(rows) == 403
    assert sorted(r.rank for r in rows if r.rank) == list(range(1, 202))


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert R.resample(empty, empty.select("text")).count() == 0
