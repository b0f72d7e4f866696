"""Collocations against counts made word by word."""

import re
from collections import Counter, defaultdict

import pytest

from txnrisk.llm import collocations as C

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def expected(rows, longest, least, percent, top):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, longest + 1):
                    if i + k <= len(words):
                        counts[lang][tuple(words[i:i + k])] += 1
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        scored = []
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * b >= percent * a
                   and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in often.items()):
                continue
            score, _, left, right = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


def corpus():
    """Made-up texts with frequent phrases, overlaps, odd white space and odd rows."""
    texts = ["the red fox ran. The red fox sat, the red hen", "a a a a a a\ta", "New  York City!new york city\x0bnew york",
             "é x über é x über; É ÜBER", "one two three four five six seven one two three four five", "",
             None, " .,;: ", "x" * 3000 + " y " + "x" * 3000 + " y", "of the of the of the cat. of the, of"]
    return [(i, texts[i % len(texts)], ["en", "de", None, ""][i % 7 % 4], "clash", 1) for i in range(90)] * 2


@pytest.mark.parametrize("longest, least, percent, top", [(5, 4, 100, 2000), (4, 3, 60, 7), (2, 1, 100, 50)])
def test_equals_plain_counts(spark, longest, least, percent, top):
    rows = corpus()
    found = C.collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), longest, least, percent, top)
    assert sorted(map(tuple, found.collect())) == expected(rows, longest, least, percent, top)


def test_small_runs_and_sliced_stripes(spark, monkeypatch):
    """Phrases across the runs that a task builds, and slices of hot prefixes, are counted once."""
    monkeypatch.setattr(C, "HELD_WORDS", 7)
    monkeypatch.setattr(C, "SLICE_BYTES", 16)
    vocabulary = C.Vocabulary()
    text = b"a b c. a b c a b! " * 9
    numbers = [n for run in C.word_numbers(text, vocabulary) for n in run]
    assert [vocabulary.words[n] for n in numbers[:9]] == [b"a", b"b", b"c", b"", b"a", b"b", b"c", b"a", b"b"]
    rows = corpus()
    found = C.collocations(spark.createDataFrame(rows, SCHEMA), 5, 4)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, 4, 100, 2000)


def test_scores_past_64_bits(spark):
    """Exact score of counts whose product needs more than 64 bits."""
    a, n, left, right = 10**12 + 1, 10**14 + 7, 10**12 + 39, 10**13 + 1
    value = spark.range(1).selectExpr(C.SCORE.format(a=f"{a}L", n=f"{n}L", l=f"{left}L", r=f"{right}L")).first()[0]
    assert value == 1000 * a * n // (left * right)


def test_no_rows(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
