"""Recognises licence notices in documents, sentence by sentence.

A rule is a notice: known sentences in a fixed order. Texts are parted at sentence ends and
line breaks. Where parts that follow one another give a rule's sentences in its order, the
document carries the licence. Only letters and digits are compared, in lower case, so the
notice can be wrapped at any width, stand in paragraphs and have comment marks on its lines.

Everything is a DataFrame expression. The rules are the module's own and small, so they are
broadcast; only parts that open like a rule leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Licences that one sentence can name, as they are usually written.
NAMED_LICENSES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0"],
}
STATEMENTS = ["Licensed under {}.", "Released under {}.", "Distributed under {}.", "This work is licensed under {}.",
              "This project is licensed under {}.", "This software is licensed under {}."]

# Notices of several sentences, as the licences' own texts give them.
NOTICES = {
    "MIT": """The above copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        NONINFRINGEMENT.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT
        ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}

# A sentence ends at a mark before white space, and at a line break unless the next line
# goes on in lower case. Wrapped sentences can thus come in several parts.
SENTENCE_END = r"(?<=[.!?;:])\s+|\s*\n\s*(?!\p{Ll})"


def normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def license_rules(spark: SparkSession) -> DataFrame:
    """(license, n_sentences, notice): every rule with its normalised sentences, joined in order."""
    rules = [(name, statement.format(written)) for name, ways in NAMED_LICENSES.items()
             for written in ways for statement in STATEMENTS]
    rules += [(name, " ".join(notice.split())) for name, notice in NOTICES.items()]
    table = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("notice")) for name, text in rules])
    return (spark.range(1).select(F.inline(table))
            .select("license", F.size(F.split("notice", SENTENCE_END)).alias("n_sentences"), normalised(F.col("notice")).alias("notice")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, license, first_sentence, n_sentences) for every notice in every document;
    sentences count from 0.

    A rule of one sentence must be a whole sentence or line of the text. Null and empty texts
    have no notices. Rows repeated with the same text are reported once, and other columns are
    left out whatever their names.
    """
    rules = license_rules(docs.sparkSession)
    known = [(r["n_sentences"], r["notice"].split()) for r in rules.collect()]
    notices = [words for _, words in known]
    gap = r"[^\p{L}\p{N}]"
    openings = f"(?i:{'|'.join(sorted({f'{gap}++'.join(n[:3]) for n in notices}))})(?:{gap}|$)"
    # A notice can hold what opens another one, so a few sections are read on from each opening.
    sections = max(len({i for i in range(len(n)) for m in notices if n[i:i + 3] == m[:3]}) for n in notices)
    # In parts: each word can have one of its own, and one without words after it.
    longest, statement = 2 * max(map(len, notices)), 2 * max(len(words) for n, words in known if n == 1)

    def from_openings(parts: Column) -> Column:
        return F.transform(parts, lambda _, i: F.struct(
            F.aggregate(F.slice(parts, F.lit(1), i), F.lit(0), lambda n, section: n + F.size(section)).alias("first_sentence"),
            F.slice(F.flatten(F.slice(parts, i + 1, F.lit(sections))), F.lit(1), F.lit(longest)).alias("parts")))

    # Texts are cut into sections right before openings, and these into parts. The parts are bound to
    # a variable, so that this is done once.
    cut = F.transform(F.split("text", f"(?:{SENTENCE_END})(?=[^\\p{{L}}\\p{{N}}\\n]*+{openings})"), lambda section: F.split(section, SENTENCE_END))
    found = (docs.where(F.col("text").rlike(openings))
             .select("doc_id", F.inline(F.flatten(F.transform(F.array(cut), from_openings)))))
    ends = F.transform(F.sequence(F.lit(1), F.least(F.size("parts"), F.lit(statement))),
                       lambda n: normalised(F.concat_ws(" ", F.slice("parts", F.lit(1), n))))
    read = found.select("doc_id", "first_sentence", normalised(F.concat_ws(" ", "parts")).alias("rest"), ends.alias("ends"))
    matches = F.when(F.col("n_sentences") > 1, F.startswith(F.concat("rest", F.lit(" ")), F.concat("notice", F.lit(" "))))
    return (read.join(F.broadcast(rules), matches.otherwise(F.array_contains("ends", F.col("notice"))))
            .select("doc_id", "license", "first_sentence", "n_sentences").distinct())


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """All licence notices in the documents of the corpus."""
    return scan_licenses(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
