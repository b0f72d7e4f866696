"""Corpus operators against plain computations on small made-up rows, odd ones included."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import bpe, decontamination, id_files, language_model, licenses, near_duplicates, neighbours, quality, token_counts, toxicity
from txnrisk.llm.common import tokenizer_file

# Invented texts: null, empty, blank, repeated, very long, other scripts, special strings.
TEXTS = [None, "", "   \n", "It's a test, isn't it?", "It's a test, isn't it?", "ÀÉ ǅ Σίσυφος 123 <|endoftext|> x", "a" * 50_000,
         "two  spaces\tand\x1ccontrol ▁ sign", "漢字 😀!!"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "clash"), (None, "no id", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_bpe_digests_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = tokenizer_file(bpe.TOKENIZER)
    library = Tokenizer.from_file(path)
    got = bpe.token_digests(docs, path)
    assert got.count() == len(TEXTS) + 2
    rows = by_id(got)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    encoded = by_id(bpe.encode_documents(docs, path))
    assert encoded[3].token_ids == library.encode(TEXTS[3], add_special_tokens=False).ids
    assert by_id(bpe.decode_documents(bpe.encode_documents(docs, path), path))[3].text == library.decode(encoded[3].token_ids)


def test_token_counts_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file(token_counts.TOKENIZER)
    library = SentencePieceProcessor(model_file=path)
    rows = by_id(token_counts.count_tokens(docs, path))
    for i, text in enumerate(TEXTS):
        assert (rows[i].n_bytes, rows[i].n_tokens) == (len((text or "").encode()), len(library.encode(text or "")))


def test_id_files_hold_every_document_in_order(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_file(id_files.TOKENIZER)
    library = Tokenizer.from_file(path)
    id_files.write_id_files(docs.where("doc_id is not null").distinct(), path, str(tmp_path / "ids"))
    rows, start = by_id(id_files.read_id_files(spark, str(tmp_path / "ids"))), 0
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    ids = np.random.default_rng(0).integers(0, 60_000, 40_000).astype("<u4")
    assert (id_files.unpack_ids(*id_files.pack_ids(ids)) == ids).all()


def test_id_files_of_very_long_white_space(spark, tmp_path):
    """Runs of white space that a backtracking pattern gives up on, made up for the test."""
    from tokenizers import Tokenizer

    path = tokenizer_file(id_files.TOKENIZER)
    library = Tokenizer.from_file(path)
    texts = ["a" + " " * 3_000_000 + "b", "It's" + "\n" * 3_000_000 + " b <|endoftext|>", None]
    rows = spark.createDataFrame([*enumerate(texts), (None, "no id"), (None, None)], "doc_id long, text string")
    id_files.write_id_files(rows, path, str(tmp_path / "ids"))
    found = id_files.read_id_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert sorted(r.doc_id is None for r in found) == [False] * 3 + [True] * 2
    assert [r.doc_id for r in found] == [None, None, 0, 1, 2]
    for i, text in enumerate(texts[:2]):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert (found[i + 2].n_tokens, found[i + 2].ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))


@pytest.mark.parametrize("table", ["documents"])
def test_near_duplicate_classes_equal_all_pairs(spark, data_dir, table):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{table}.parquet")).select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(10**6, None), (10**6 + 1, ""), (10**6 + 2, "One word"), (10**6 + 3, "one WORD")], docs.schema))
    rows = docs.collect()
    sets = []
    for r in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        n = min(4, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                root = [root[j] if x == root[i] else x for x in root]
    least = {}
    for r, c in zip(rows, root, strict=True):
        least[c] = min(least.get(c, r.doc_id), r.doc_id)
    expected = {r.doc_id: (len(s), least[c]) for r, s, c in zip(rows, sets, root, strict=True)}
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected


def test_shared_keys_cross_the_network_once(spark):
    rows = [(1, [5, 6]), (2, [6, 7]), (3, [7, 8]), (4, None), (None, [8])]
    shared = near_duplicates.shared_keys(spark.createDataFrame(rows, "doc_id long, keys array<long>"))
    assert sorted(map(tuple, shared.collect())) == [(6, 1), (6, 2), (7, 2), (7, 3)]
    plan = shared._jdf.queryExecution().sparkPlan().toString(), shared._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan[0] and plan[1].split("== Initial Plan ==")[0].count("Exchange hashpartitioning") == 1


def test_a_row_without_id_keeps_no_link_from_its_copies(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(None, text), (1, text), (2, text + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect() if r.doc_id} == {1: 1, 2: 1}


def test_language_model_baseline_and_order(spark, docs):
    rows = language_model.score_documents(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    known = {r.doc_id: r for r in rows}
    assert known[1].n_tokens == known[0].n_tokens == 1
    assert all(r.score < 0 and math.isfinite(r.score) and r.base_score < 0 for r in rows)
    same = spark.createDataFrame([(i, "abcd " * 300) for i in range(20)], "doc_id long, text string")
    assert all(r.bits_per_byte < 0.1 for r in language_model.score_documents(same).collect())


def test_context_probabilities_sum_to_one():
    seen = np.array([ord(c) for c in "abcabcabd"], np.uint64)
    context = np.uint64(0x61616161) << np.uint64(8)
    keys = context | np.arange(256, dtype=np.uint64)
    counts = np.bincount(seen.astype(int), minlength=256).astype(float)
    short = language_model.short_contexts(language_model.branch_sums(keys, counts))
    assert (10 ** language_model.context_log10(keys, counts, short)).sum() == pytest.approx(1)


def test_language_model_equals_a_direct_computation(spark):
    """The weighted trees and the baseline, from their definitions with plain dictionaries."""
    rows = [(i, t) for i, t in enumerate(["the cat sat", "The cat\tran", "a cat sat on the mat", "", None, "on the cat mat", "new words", "the cat sat"])]
    depth, seen = language_model.DEPTH, Counter()
    training = [(i, t or "") for i, t in rows if zlib.crc32(str(i).encode()) % 7 != 2]
    assert 0 < len(training) < len(rows)

    def decisions(text):
        data = bytes(depth) + text.encode() + b"\0"
        for at in range(depth, len(data)):
            bits = f"{data[at]:08b}"
            yield from ((data[at - depth:at], bits[:k], bits[k]) for k in range(8))

    for _, text in training:
        seen.update((before[depth - d:], bits, bit) for before, bits, bit in decisions(text) for d in range(depth + 1))

    def kt(zeros, ones):
        return math.exp(math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1)) / math.pi

    longer = {(before, bits) for before, bits, _ in seen}

    @cache
    def evidence(before, bits):
        own = kt(seen[before, bits, "0"], seen[before, bits, "1"])
        if len(before) == depth:
            return own, 1.0
        below = math.prod(evidence(b, bits)[0] for b, s in longer if s == bits and len(b) == len(before) + 1 and b.endswith(before))
        return (own + below) / 2, own / (own + below)

    def probability(before, bits, bit):
        guess = None
        for d in range(depth, -1, -1):
            context = before[depth - d:]
            n, total = seen[context, bits, bit], seen[context, bits, "0"] + seen[context, bits, "1"]
            if total or (d == 0 and guess is None):
                here, share = (n + 0.5) / (total + 1), evidence(context, bits)[1]
                guess = here if guess is None else share * here + (1 - share) * guess
        return guess

    tokens = Counter(w for _, t in training for w in [*t.lower().split(), None])
    n, distinct = sum(tokens.values()), len(tokens)
    got = {r.doc_id: r for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        words = [*(text or "").lower().split(), None]
        assert got[i].score == pytest.approx(sum(math.log10(probability(*d)) for d in decisions(text or "")))
        assert got[i].base_score == pytest.approx(sum(math.log10((tokens[w] + 1) / (n + distinct + 1)) for w in words))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in tokens for w in words), n)
    assert language_model.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_language_model_beats_single_tokens_on_held_out_documents(spark, data_dir):
    held_out = language_model.document_likelihood(spark, os.path.join(data_dir, "sf0.1")).where("held_out")
    score, base = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


def test_leaks_are_found_with_words_substituted(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly brew strong tea"
    changed = item.replace("brown", "red").replace("quietly", "loudly").upper()
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    texts = spark.createDataFrame([(1, f"before it, {item}. after"), (2, f"x {changed}"), (3, "the quick brown fox sleeps"), (4, None), (5, "")],
                                  "doc_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_same) for r in decontamination.find_leaks(texts, benchmark).collect()}
    assert found == {(1, 7): (2, 16), (2, 7): (1, 14)}
    assert sorted(r.doc_id for r in decontamination.keep_unleaked(texts, benchmark).collect()) == [3, 4, 5]
    assert decontamination.find_leaks(texts, benchmark.limit(0)).count() == 0


def test_license_notices_need_their_sentences_in_order(spark):
    gpl = " ".join(licenses.NOTICES["GPL-3.0-or-later"].split())
    first, second = gpl.split(" This program is distributed")
    texts = spark.createDataFrame([(1, f"Code.\n{gpl}"), (2, f"This program is distributed{second} {first}"),
                                   (3, "Hello there.\nRELEASED under the MIT license!\nBye."), (4, None), (5, "")], "doc_id long, text string")
    found = sorted((r.doc_id, r.license, r.first_sentence) for r in licenses.scan_licenses(texts).collect())
    assert [f[:2] for f in found] == [(1, "GPL-3.0-or-later"), (3, "MIT")]


@pytest.mark.parametrize("mark", ["", "    ", " * ", "# ", "// "])
def test_license_notices_are_found_as_files_carry_them(spark, mark):
    mit = """Copyright (c) the authors
The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE"""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software"""
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the"""
    statement = "Read on.\nThis project is licensed under the MIT\nLicense."
    other = "This project is licensed under the MIT License and other terms"
    texts = [(i, "\n".join(mark + line for line in text.split("\n")) + "\nimport os")
             for i, text in enumerate([mit, apache, gpl, statement, other])]
    found = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "MIT"), (1, "Apache-2.0"), (2, "GPL-3.0-or-later"), (3, "MIT")]


def test_neighbours_against_all_pairs(spark):
    vectors = np.random.default_rng(1).normal(size=(400, 8)).round(3)
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 8), (1100, [float("nan")] * 8), (1150, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where(F.col("vec_id") % 50 == 0)).orderBy("query_id", "rank").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(0, 400, 50):
        cosines = np.round(unit @ unit[q], 12)
        expected = [i for i in np.lexsort((np.arange(400), -cosines)).tolist() if i != q][:5]
        assert [r.vec_id for r in got if r.query_id == q] == expected
    assert {r.query_id for r in got} == set(range(0, 400, 50))


def test_neighbours_recall(spark, data_dir):
    """Searching three fifths of the rows finds nine tenths of the true neighbours."""
    table = spark.read.parquet(os.path.join(data_dir, "sf0.1", "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in table.where(neighbours.usable(F.col("embedding"))).collect()]
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    assert len(ids) > 1.9 * neighbours.LEAST_CANDIDATES
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    got = {}
    for r in neighbours.nearest_neighbours(table, table.where(F.col("vec_id") % 10 == 0)).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    found = 0
    for q in np.flatnonzero(ids % 10 == 0):
        cosines = np.round(unit @ unit[q], 12)
        found += len(got[ids[q]] & set([i for i in ids[np.lexsort((ids, -cosines))].tolist() if i != ids[q]][:5]))
    assert found >= 0.9 * 5 * len(got)


def test_misspelled_terms_are_found():
    lexicon = toxicity.FuzzyLexicon(["idiot", "worthless", "scum", "lowei*"])
    assert lexicon.find("idiot") == (0, 0)
    assert lexicon.find("idi0t") == lexicon.find("idiiot") == lexicon.find("idit") == (0, 1)
    assert lexicon.find("wortless") == (1, 1)
    assert lexicon.find("scam") is None
    assert lexicon.find("loweichen") == (3, 0)
    assert lexicon.find("") is None


@pytest.mark.parametrize(("score", "label", "accuracy"), [(quality.score_documents, "quality", 0.95), (toxicity.score_documents, "toxic", 0.9)])
def test_classifiers_on_held_out_documents(spark, data_dir, score, label, accuracy):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{n}.parquet")) for n in ("documents", "labels"))
    rows = score(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r[label] for r in rows) >= accuracy * len(rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "x")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score(odd, labels).collect())
    assert score(odd.limit(0), labels.limit(0)).count() == 0
