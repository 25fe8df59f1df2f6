"""Secret scans: known shapes of credentials, and long tokens that look random.

Everything runs in Spark's own functions. Three patterns find passwords in assignments, access
keys and long hexadecimal strings. Any other long token with letters and digits is put to a
battery of randomness tests for the encoding its characters suggest: evenness of the alphabet
(chi-squared), runs above and below the alphabet's middle, and correlation of neighbours. Words,
paths and counters fail one of them. What no test rejects counts as a secret.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in the order in which spans that start together are listed: pattern, tested group, its least length.
ASSIGNMENT = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT, 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"

DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
# The first alphabet that covers a token is its encoding.
ENCODINGS = {
    "^[0-9A-F]+$": DIGITS + "ABCDEF",
    "^[0-9a-f]+$": DIGITS + "abcdef",
    "^[A-Z2-7]+$": LOWER.upper() + "234567",
    "^[a-z2-7]+$": LOWER + "234567",
    "^[0-9a-z]+$": DIGITS + LOWER,
    "^[0-9A-Z]+$": DIGITS + LOWER.upper(),
    "^[0-9A-Za-z]+$": DIGITS + LOWER.upper() + LOWER,
    "^[0-9A-Za-z+/]+$": DIGITS + LOWER.upper() + LOWER + "+/",
    "^[0-9A-Za-z_-]+$": DIGITS + LOWER.upper() + LOWER + "_-",
    "^.+$": DIGITS + LOWER.upper() + LOWER + "+/_-",
}
FALSE_REJECTIONS = 0.05
USUAL_LENGTH = 40
BLOCK = 500


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body and its lambdas use it."""
    return F.transform(F.array(value), body)[0]


def total(values: Column, kind: str = "int") -> Column:
    return F.aggregate(values, F.lit(0).cast(kind), lambda a, x: a + x)


def running_totals(values: Column) -> Column:
    """For each value, the sum of it and all before it; block by block, so long arrays stay cheap."""

    def add(values: Column) -> Column:
        starts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
        blocks = F.transform(starts, lambda start: F.slice(values, start, BLOCK))
        return bound(blocks, add_blocks)

    def add_blocks(blocks: Column) -> Column:
        before = bound(F.transform(blocks, lambda block: total(block)), lambda sums: F.transform(sums, lambda _, i: total(F.slice(sums, 1, i))))
        within = lambda block, base: F.transform(block, lambda _, i: base + total(F.slice(block, 1, i + 1)))
        return F.flatten(F.zip_with(blocks, before, within))

    return bound(values, add)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost, non-overlapping matches as structs of ``start``, ``end`` (code points) and ``value`` (the group)."""
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    def spans(sizes: Column) -> Column:
        ends = running_totals(F.zip_with(gaps, sizes, lambda gap, size: gap + F.coalesce(size, F.lit(0))))
        ranges = F.zip_with(sizes, F.slice(ends, 1, F.size(sizes)), lambda size, end: F.struct((end - size).alias("start"), end.alias("end")))
        build = lambda m, value: F.struct(m["start"].alias("start"), m["end"].alias("end"), value.alias("value"))
        return F.zip_with(ranges, values, build)

    return F.when(text.rlike(pattern), bound(sizes, spans)).otherwise(F.array().cast("array<struct<start: int, end: int, value: string>>"))


def _upper_tail(z: Column) -> Column:
    """The normal distribution's upper tail, to about two digits."""
    size = F.abs(z)
    tail = 0.5 * F.exp(-0.717 * size - 0.416 * size * size)
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _alphabet(token: Column) -> Column:
    """The characters of the encoding that a token seems to be in."""
    alphabet = F.lit("")
    for shape, letters in reversed(ENCODINGS.items()):
        alphabet = F.when(token.rlike(shape), F.lit(letters)).otherwise(alphabet)
    return alphabet


def _evenness(token: Column, alphabet: Column) -> Column:
    """Chi-squared test of the characters' counts, by the Wilson-Hilferty approximation."""
    n, size = F.length(token), F.length(alphabet)
    counts = F.transform(F.split(alphabet, ""), lambda c: F.length(token) - F.length(F.replace(token, c, F.lit(""))))
    squares = total(F.transform(counts, lambda c: c * c))
    spread = 2 / (9 * (size - 1))
    return _upper_tail((F.pow(F.greatest(size / n * squares - n, F.lit(0.0)) / (size - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))


def _order(places: Column) -> Column:
    """The smaller p-value of the runs test and the test of neighbours' correlation, for centred places in the alphabet."""
    n = F.size(places)
    pairs = F.zip_with(F.slice(places, 1, n - 1), F.slice(places, 2, n - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    high = total(F.transform(places, lambda x: (x > 0).cast("int")))
    runs = 1 + total(F.transform(pairs, lambda s: ((s["a"] > 0) != (s["b"] > 0)).cast("int")))
    expected = 2 * high * (n - high) / n + 1
    deviation = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.01)))
    variance = F.greatest(total(F.transform(places, lambda x: x * x), "double"), F.lit(1.0))
    correlation = total(F.transform(pairs, lambda s: s["a"] * s["b"]), "double") / variance
    return 2 * F.least(_upper_tail(F.abs(runs - expected) / deviation), _upper_tail(F.abs(correlation) * F.sqrt(n)))


def randomness(token: Column) -> Column:
    """How well a token agrees with even random characters: the smallest of three p-values, times three."""

    def test(alphabet: Column) -> Column:
        places = F.transform(F.split(token, ""), lambda c: F.instr(alphabet, c) - (F.length(alphabet) + 1) / 2)
        return F.least(F.lit(1.0), 3 * F.least(_evenness(token, alphabet), bound(places, _order)))

    return bound(_alphabet(token), test)


def random_tokens(candidates: Column) -> Column:
    """The candidates (structs with ``value``) that the battery does not reject as random.

    Rejections follow Benjamini and Hochberg over a text's candidates, so that at most a
    share of ``FALSE_REJECTIONS`` of them strikes truly random tokens. Tests of short tokens are weak,
    so a p-value counts in proportion to the token's length: short tokens are rejected sooner.
    """
    score = lambda c: F.struct(c.alias("span"), (randomness(c["value"]) * F.length(c["value"]) / USUAL_LENGTH).alias("p"))

    def kept(scored: Column) -> Column:
        ranked = F.array_sort(F.transform(scored, lambda c: c["p"]))
        allowed = F.transform(ranked, lambda p, i: F.when(p <= FALSE_REJECTIONS * (i + 1) / F.size(scored), p).otherwise(-1.0))
        chosen = lambda limit: F.filter(scored, lambda c: c["p"] > limit)
        return bound(F.coalesce(F.array_max(allowed), F.lit(-1.0)), chosen)

    return F.transform(bound(F.transform(candidates, score), kept), lambda c: c["span"])


def find_secrets(documents: DataFrame, text: str) -> DataFrame:
    """``documents`` (the struct ``document``) with the arrays ``base`` and ``spans`` of their secrets.

    Both list (``start``, ``rank``, ``end``, ``kind``) in order; ``base`` has the matches of the three known
    shapes, ``spans`` also the random tokens outside them. A null text is empty; repeated
    rows give repeated results.
    """
    whole = documents.select(F.struct(*[documents[f"`{name}`"] for name in documents.columns if name != text]).alias("document"), F.coalesce(documents[f"`{text}`"], F.lit("")).alias("text"))
    tag = lambda rank, kind: lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"))
    long_enough = lambda least: lambda m: F.length(m["value"]) >= least
    known = [
        F.transform(F.filter(matches(F.col("text"), pattern, group), long_enough(least)), tag(rank, kind))
        for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
    ]
    mixed = lambda m: m["value"].rlike("[0-9]") & m["value"].rlike("[A-Za-z]")
    candidates = F.filter(matches(F.col("text"), CANDIDATE), mixed)

    def outside(base: Column) -> Column:
        apart = lambda m: ~F.exists(base, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
        found = F.transform(random_tokens(F.filter(candidates, apart)), tag(len(PATTERNS), "random"))
        return F.struct(base.alias("base"), F.array_sort(F.concat(base, found)).alias("spans"))

    found = whole.select("document", bound(F.array_sort(F.concat(*known)), outside).alias("found"))
    return found.select("document", "found.base", "found.spans")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets as ``kind:start:end``, with counts and a digest of the known shapes."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), "text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("document.doc_id", *map(count, PATTERNS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
