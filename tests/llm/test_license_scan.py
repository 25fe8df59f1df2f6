import random
import re

import pytest

from cdrlens.llm import license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


def plain(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    starts = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items() if tuple(words[i : i + len(phrase)]) == phrase]
    places = [i for i, _ in starts]
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in starts}))


def test_base_phrases_equal_a_plain_search(spark):
    rng = random.Random(6)
    parts = ["CC", "by", "cc-by", "General", "public", "license", "all rights", "Reserved.", "é", "日本", "accby", " ", "\n", "-", "GNU", "4.0"]
    texts = [rng.choice([" ", "\n", " - "]).join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(200)]
    texts += [None, "", "cc by " * 30_000]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    rows = sorted(table.select("doc_id", license_scan.licenses("text").alias("r")).collect())
    assert [tuple(r["r"])[:5] for r in rows] == [plain(t) for t in texts]
    assert all(set(r["r"]["base_labels"].split(",")) <= set(r["r"]["labels"].split(",")) and 0 <= r["r"]["score"] <= 1 for r in rows)
    assert table.limit(0).select(license_scan.licenses("text")).count() == 0


@pytest.mark.parametrize(
    "text, labels",
    [
        ("This work is licensed under the GNU General Public License, version 3.", "gpl,gpl-3.0"),
        ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc-4.0"),
        ("Creative Commons Attribution-ShareAlike", "cc-by-sa"),
        ("Released under the MIT License.", "mit"),
        ("Licensed under the Apache License, Version 2.0.", "apache-2.0"),
        ("SPDX-License-Identifier: GPL-2.0-or-later", "gpl-2"),
        ("GNU Lesser General Public License v2.1 and the BSD 3-Clause License", "bsd-3-clause,gpl,lgpl-2.1"),
        ("License: MIT", "mit"),
        ("License: MPL 2.0", "mpl-2.0"),
        ("license = 'BSD-3-Clause'", "bsd-3-clause"),
        ("Files are under MPL 2.0, EPL-1.0 or LGPLv2.1+", "epl-1.0,lgpl-2.1,mpl-2.0"),
        ("the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or", "gpl,gpl-3.0"),
        ("the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of", "gpl,lgpl-2.1"),
        ("under version 2 of the GNU General Public License", "gpl,gpl-2"),
        ("Neither the name of the copyright holder nor the names of its contributors may be used", "bsd-3-clause"),
        ("Open Government Licence", "ogl"),
        ("The apache helicopter permits no licence", ""),
    ],
)
def test_the_most_specific_signature_wins(text, labels):
    assert license_scan.scan(text.encode())[5] == labels.replace("gpl-3.0", "gpl-3")


def test_there_are_hundreds_of_rules():
    assert len(license_scan.RULES) > 150
