"""Shards: equal sizes, whole groups, gapless slots."""

import zlib
from collections import defaultdict

from txnrisk.llm.shards import shard_documents

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard int"


def sharded(spark, rows, shards):
    found = [r.asDict() for r in shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), shards).collect()]
    texts = defaultdict(list)
    for doc_id, text, *_ in rows:
        texts[doc_id].append(text or "")
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in found) == sorted((r[0] is None, r[0] or 0) for r in rows)
    slots, by_text, sizes = defaultdict(list), defaultdict(set), [0] * shards
    for r in found:
        text = texts[r["doc_id"]][0].encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        assert (r["law"], r["grown_shard"]) == ("bytes", None)
        slots[r["shard"]].append(r["slot"])
        by_text[text].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in by_text.values())
    return found, sizes


def test_sizes_are_nearly_equal(spark):
    """Made-up documents of many sizes, one in ten a copy, with odd columns."""
    rows = [(i, f"{i - i % 10 if i % 10 == 1 else i} " + "ä" * (i * 37 % 400), ["en", "de", None][i % 3], f"src{i % 7}", "x", 3)
            for i in range(6000)]
    found, sizes = sharded(spark, rows, 24)
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 24
    # A shard covers few of the languages and sources.
    met = defaultdict(set)
    kinds = {i: (lang, source) for i, _, lang, source, *_ in rows}
    for r in found:
        met[r["shard"]].add(kinds[r["doc_id"]])
    assert sum(map(len, met.values())) / 24 < 11


def test_heavy_and_odd_texts(spark):
    """A text with a third of all bytes has its own shard; the rest is shared equally."""
    rows = ([(i, "copy " * 60, "en", "a", None, None) for i in range(300)]
            + [(1000 + i, f"{i} " + "b" * 200, None, None, None, None) for i in range(900)]
            + [(5000, None, "en", "a", None, None), (5001, "", "en", "a", None, None), (None, "no id", "en", "a", None, None),
               (6000, "twice", "en", "a", None, None), (6000, "twice", "en", "a", None, None)])
    _, sizes = sharded(spark, rows, 6)
    assert max(sizes) == 300 * 308
    assert max(sorted(sizes)[:-1]) - min(sizes) < 500


def test_few_and_no_rows(spark):
    _, sizes = sharded(spark, [(1, "a", None, None, None, None), (2, "bb", None, None, None, None)], 5)
    assert sorted(sizes)[3:] == [9, 10]
    assert shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_plan_has_no_python(spark):
    df = shard_documents(spark.createDataFrame([(1, "a", "en", "s", None, None)], SCHEMA), 2)
    plan = df._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
