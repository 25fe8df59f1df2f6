"""License scans: ordered signature rules over a text's words.

A text is reduced to lower-case words with single spaces between them. Rules whose keyword
occurs are searched for their signatures. Where detections overlap, the rule of higher
priority wins, and whatever lies inside its words is dropped: "gnu general public license
version 3" gives ``gpl-3.0`` and not also ``gpl``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlens.llm.storage import text_batches

# Bytes of words: digits, letters (lower-cased) and everything outside ASCII.
WORDS_OR_BLANKS = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)

# Phrases that are always reported, each with its label.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Keyword that a text must contain; label; the license's names as patterns over words; its versions.
FAMILIES = [
    ("general public", "gpl", r"(?:gnu )?general public licen[sc]e|gnu gpl", ("1", "2", "3")),
    ("gpl", "gpl", r"gpl ?v?", ("1", "2", "3")),
    ("lesser", "lgpl", r"(?:gnu )?lesser general public licen[sc]e|lgpl ?v?", ("2", "2.1", "3")),
    ("library general", "lgpl", r"(?:gnu )?library general public licen[sc]e", ("2",)),
    ("affero", "agpl", r"(?:gnu )?affero general public licen[sc]e|agpl ?v?", ("1", "3")),
    ("free documentation", "gfdl", r"(?:gnu )?free documentation licen[sc]e", ("1.1", "1.2", "1.3")),
    ("apache", "apache", r"apache(?: software)? licen[sc]e|apache", ("1.0", "1.1", "2.0")),
    ("mozilla", "mpl", r"mozilla public licen[sc]e", ("1.0", "1.1", "2.0")),
    ("eclipse", "epl", r"eclipse public licen[sc]e", ("1.0", "2.0")),
    ("common development", "cddl", r"common development and distribution licen[sc]e", ("1.0", "1.1")),
    ("european union", "eupl", r"european union public licen[sc]e", ("1.0", "1.1", "1.2")),
    ("boost", "bsl", r"boost software licen[sc]e", ("1.0",)),
    ("artistic", "artistic", r"artistic licen[sc]e", ("1.0", "2.0")),
    ("open software", "osl", r"open software licen[sc]e", ("1.0", "2.0", "2.1", "3.0")),
    ("academic free", "afl", r"academic free licen[sc]e", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("python software", "psf", r"python software foundation licen[sc]e", ("2",)),
    ("open font", "ofl", r"(?:sil )?open font licen[sc]e", ("1.0", "1.1")),
    ("open database", "odbl", r"open database licen[sc]e", ("1.0",)),
    ("mit", "mit", r"(?:the )?mit licen[sc]e|licensed under (?:the )?mit", ()),
    ("permission is hereby granted", "mit", r"permission is hereby granted free of charge to any person obtaining a copy", ()),
    ("isc", "isc", r"isc licen[sc]e", ()),
    ("unlicense", "unlicense", r"(?:the )?unlicense", ()),
    ("redistribution and use", "bsd", r"redistribution and use in source and binary forms", ()),
    ("bsd", "bsd", r"(?:new |simplified |modified )?bsd licen[sc]e", ()),
    ("bsd", "bsd-2-clause", r"(?:bsd 2 clause|2 clause bsd|two clause bsd)(?: licen[sc]e)?", ()),
    ("bsd", "bsd-3-clause", r"(?:bsd 3 clause|3 clause bsd|three clause bsd)(?: licen[sc]e)?", ()),
    ("zlib", "zlib", r"zlib licen[sc]e", ()),
    ("wtfpl", "wtfpl", r"wtfpl", ()),
    ("public domain", "public-domain", r"(?:released|dedicated|placed) (?:in|into|to) the public domain", ()),
    ("cc0", "cc0", r"cc0(?: 1 0)?", ()),
    ("proprietary", "proprietary", r"proprietary and confidential", ()),
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)\d\d", ()),
]
# Further licenses by name.
NAMES = {
    "json license": "json",
    "x11 license": "x11",
    "vim license": "vim",
    "php license": "php",
    "ruby license": "ruby",
    "zope public license": "zpl",
    "w3c software notice and license": "w3c",
    "universal permissive license": "upl",
    "business source license": "busl",
    "bsl 1 1": "busl-1.1",
    "server side public license": "sspl",
    "elastic license": "elastic",
    "commons clause": "commons-clause",
    "blue oak model license": "blueoak",
    "beerware": "beerware",
    "libpng license": "libpng",
    "freetype license": "ftl",
    "apple public source license": "apsl",
    "common public license": "cpl",
    "ibm public license": "ipl",
    "q public license": "qpl",
    "sleepycat license": "sleepycat",
    "openssl license": "openssl",
    "postgresql license": "postgresql",
    "university of illinois ncsa": "ncsa",
    "microsoft public license": "ms-pl",
    "microsoft reciprocal license": "ms-rl",
    "cecill": "cecill",
    "latex project public license": "lppl",
    "open data commons attribution license": "odc-by",
    "public domain dedication and license": "pddl",
    "polyform noncommercial license": "polyform-nc",
    "mulan permissive software license": "mulanpsl",
    "imagemagick license": "imagemagick",
    "info zip license": "info-zip",
    "nasa open source agreement": "nasa",
    "open government license": "ogl",
    "wxwindows library license": "wxwindows",
    "zend license": "zend",
    "reciprocal public license": "rpl",
    "sun public license": "spl",
    "open watcom public license": "watcom",
    "eiffel forum license": "efl",
    "educational community license": "ecl",
    "historical permission notice and disclaimer": "hpnd",
    "lucent public license": "lpl",
    "miros license": "miros",
    "nokia open source license": "nokia",
    "non profit open software license": "nposl",
    "simple public license": "simpl",
    "attribution assurance license": "aal",
    "adaptive public license": "apl",
    "common public attribution license": "cpal",
    "free art license": "lal",
    "cern open hardware license": "cern-ohl",
    "solderpad hardware license": "shl",
}
# Sentences and addresses that stand in licenses' texts and headers, often without a name.
SENTENCES = {
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this software is provided by the copyright holders and contributors as is": "bsd",
    "neither the name of the copyright holder nor the names of its contributors": "bsd-3-clause",
    "all advertising materials mentioning features or use of this software": "bsd-4-clause",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "this library is free software you can redistribute it and or modify it": "lgpl",
    "you may not use this file except in compliance with the license": "apache",
    "apache org licenses license 2 0": "apache-2.0",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person or organization obtaining a copy": "bsl",
    "in no event will the authors be held liable for any damages arising from the use of this software": "zlib",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "opensource org licenses mit": "mit",
    "opensource org licenses isc": "isc",
    "opensource org licenses bsd": "bsd",
    "creativecommons org publicdomain zero 1 0": "cc0",
}
# Families whose label is also their usual abbreviation.
ABBREVIATIONS = {"lgpl", "agpl", "gfdl", "mpl", "epl", "cddl", "eupl", "bsl", "osl", "afl", "ofl", "odbl"}
# "License: MIT" and the like.
FIELD = r"licen[sc]e[ds]?(?: type| name| is| under)?(?: the)?"
NO_VERSION = r"(?!(?: software)?(?: licen[sc]e)? (?:v|version )?\d)"
NOT_IN_FIELD = {"copyright", "public-domain"}
CREATIVE_COMMONS_TERMS = {
    "": r"", "-sa": r" (?:sa|share ?alike)", "-nd": r" (?:nd|no ?deriv(?:ative)?s?(?: works)?)", "-nc": r" (?:nc|non ?commercial)",
    "-nc-sa": r" (?:nc sa|non ?commercial share ?alike)", "-nc-nd": r" (?:nc nd|non ?commercial no ?deriv(?:ative)?s?(?: works)?)",
}
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

RESULT_TYPE = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


@dataclass(frozen=True)
class Rule:
    """A signature over words. ``confidence`` is 1 for a license with its version, less for vaguer signs."""

    priority: int
    keyword: bytes
    label: str
    pattern: re.Pattern
    confidence: float


def _signature(words: str) -> re.Pattern:
    return re.compile(rf"(?<![^ ])(?:{words})(?![^ ])".encode())


def build_rules() -> list[Rule]:
    """All rules, the most specific first: version, then the terms of a license, then its name."""
    found = []
    for keyword, label, name, versions in FAMILIES:
        for version in versions:
            number = version.removesuffix(".0").replace(".", " ")
            exact = rf"(?:{name})(?: as published by the free software foundation(?: either)?)?(?: ?v(?:ersion)? ?| )?{number}(?: 0)?(?: or (?:any )?later(?: version)?| only)?"
            found.append((3, keyword, f"{label}-{version}", exact, 1.0))
            found.append((3, "version", f"{label}-{version}", rf"version {number}(?: 0)? of the (?:{name})", 1.0))
            if label in ABBREVIATIONS:
                short = rf"{label} ?(?:v|version )?{version.replace('.', ' ')}(?: 0)?(?: or (?:any )?later(?: version)?| only)?"
                found.append((3, label, f"{label}-{version}", short, 0.9))
            found.append((3, "spdx", f"{label}-{version}", rf"spdx license identifier {label} {number}(?: 0)?(?: or later| only)?", 1.0))
        found.append((2, "spdx", label, rf"spdx license identifier {label.replace('-', ' ')}", 0.9))
        if label not in NOT_IN_FIELD:
            found.append((2, "licen", label, rf"{FIELD} {label.replace('-', ' ')}{NO_VERSION}", 0.8))
        if label != "apache":
            found.append((1, keyword, label, name, 0.3 if label == "copyright" else 0.8))
        else:
            found.append((1, keyword, label, r"apache(?: software)? licen[sc]e", 0.8))
    for phrase, label in (NAMES | SENTENCES).items():
        found.append((1, phrase.split(" license")[0], label, phrase.replace("license", "licen[sc]e"), 0.8))
    for terms, words in CREATIVE_COMMONS_TERMS.items():
        for keyword, name in (("cc by", "cc by"), ("creative commons", "creative commons attribution")):
            found.append((2 if terms else 1, keyword, f"cc-by{terms}", name + words, 0.8))
            for version in CREATIVE_COMMONS_VERSIONS:
                number = version.replace(".", " ")
                found.append((3, keyword, f"cc-by{terms}-{version}", rf"{name}{words}(?: licen[sc]e)?(?: version)? {number}", 1.0))
    rules = [Rule(priority, keyword.encode(), label, _signature(words), confidence) for priority, keyword, label, words, confidence in found]
    return sorted(rules, key=lambda rule: -rule.priority)


RULES = build_rules()
KEYWORDS = sorted({rule.keyword for rule in RULES})
BASE = [(_signature(phrase), phrase.encode(), label) for phrase, label in BASE_PHRASES.items()]


def detections(words: bytes) -> list[tuple[int, int, Rule]]:
    """(start, end, rule) of every signature that no stronger one contains."""
    present = {keyword for keyword in KEYWORDS if keyword in words}
    found = [(m.start(), m.end(), rule) for rule in RULES if rule.keyword in present for m in rule.pattern.finditer(words)]
    found.sort(key=lambda d: (-d[2].priority, d[0] - d[1], d[0], d[2].label))
    kept: list[tuple[int, int, Rule]] = []
    covered = bytearray(len(words)) if found else b""
    for start, end, rule in found:
        if covered.count(0, start, end):
            kept.append((start, end, rule))
            covered[start:end] = b"\x01" * (end - start)
    return sorted(kept, key=lambda d: d[:2])


def scan(text: bytes | None) -> tuple:
    """The word counts, labels and score of one whole text, in the order of ``RESULT_TYPE``.

    ``score`` is the highest confidence of a detection, 0 without any.
    """
    split = (text or b"").translate(WORDS_OR_BLANKS).split()
    words = b" ".join(split)
    starts, base_labels = [], set()
    for pattern, phrase, label in BASE:
        if phrase in words:
            places = [m.start() for m in pattern.finditer(words)]
            starts += places
            base_labels |= {label} if places else set()
    found = detections(words)
    number = lambda start: words.count(b" ", 0, start)
    return (
        len(split),
        len(starts),
        number(min(starts)) if starts else None,
        number(max(starts)) if starts else None,
        ",".join(sorted(base_labels)),
        ",".join(sorted(base_labels | {rule.label for _, _, rule in found})),
        max([rule.confidence for _, _, rule in found] + [0.5] * bool(starts) + [0.0]),
    )


def licenses(text: str | Column) -> Column:
    """A struct (``RESULT_TYPE``) of the licenses named in each whole text; a null text is empty."""

    @F.arrow_udf(RESULT_TYPE)
    def scanned(texts: pa.Array) -> pa.Array:
        columns = [*zip(*(scan(text.as_py()) for text in texts.cast(pa.binary())))] or [()] * 7
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        names = [field.split()[0] for field in RESULT_TYPE.split(", ")]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return scanned.asNondeterministic()(text)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document names a license, and which."""
    text_batches(spark)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return documents.select("doc_id", licenses("text").alias("result")).select("doc_id", "result.*")
