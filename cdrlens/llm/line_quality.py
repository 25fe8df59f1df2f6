"""Quality rules for documents: base counts, then a line labeller that tells content from boilerplate.

A linear-chain conditional random field labels every line of a text. Its Viterbi path marks
each line as content or boilerplate, and a document stays when enough of its words stand in
content lines. The field is trained on a bounded sample of labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlens.llm.storage import text_batches

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = UPPER.lower()
DIGITS = b"0123456789"
SENTENCE_ENDS = tuple(end.encode() for end in (". ", ".\t", "; ", "。", "؟", "।"))

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5

SAMPLE_PER_CLASS = 400
SAMPLE_MAX_BYTES = 20_000
SAMPLE_MAX_LINES = 60

RESULT_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, content_share double, base_failed boolean, kept boolean"
)


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def repeated_window_words(words: list[bytes]) -> int:
    """Words standing in a 3-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row of features for each line; every line holds at least one word."""
    rows, seen = [], set()
    for line in lines:
        n = line.count(b" ") + 1
        upper, lower = _count(line, UPPER), _count(line, LOWER)
        rows.append((
            1.0,
            math.log(n) / 4,
            upper / (upper + lower + 1),
            min(1.0, _count(line, SYMBOLS) / n),
            min(1.0, (line.count(b"!") + line.count(b"?")) / n),
            _count(line, DIGITS) / len(line),
            min(2.0, len(line) / n / 10),
            1.0 if any(end in line for end in SENTENCE_ENDS) else 0.0,
            1.0 if line in seen else 0.0,
            1.0 if b"://" in line or b"www." in line else 0.0,
        ))
        seen.add(line)
    return np.array(rows, dtype=np.float64).reshape(len(rows), 10)


@dataclass(frozen=True)
class LineLabeller:
    """A two-label chain: ``weights`` score content against boilerplate, ``moves[a, b]`` a step from a to b."""

    weights: np.ndarray
    moves: np.ndarray

    def content_lines(self, features: np.ndarray) -> list[bool]:
        """The Viterbi path: True for each content line (ties go to content)."""
        (m00, m01), (m10, m11) = self.moves.tolist()
        scores = (features @ self.weights).tolist()
        if not scores:
            return []
        # The first line follows no other, so it takes no step.
        boilerplate, content = 0.0, scores[0]
        came_from = []
        for score in scores[1:]:
            to_boilerplate, to_content = content + m10 >= boilerplate + m00, content + m11 >= boilerplate + m01
            came_from.append((to_boilerplate, to_content))
            boilerplate, content = (
                content + m10 if to_boilerplate else boilerplate + m00,
                (content + m11 if to_content else boilerplate + m01) + score,
            )
        label = content >= boilerplate
        path = []
        for step in reversed(came_from):
            path.append(label)
            label = step[label]
        return [label, *path[::-1]]


KEEP_ALL = LineLabeller(np.eye(10)[0], np.zeros((2, 2)))


def _log_likelihood_gradient(x, on, y, weights, moves):
    """Gradients of the labels' log-likelihood, over chains padded to one length (``on`` marks real lines)."""
    n, length, _ = x.shape
    scores = np.zeros((n, length, 2))
    scores[:, :, 1] = x @ weights
    forward, backward = np.zeros((n, length, 2)), np.zeros((n, length, 2))
    forward[:, 0] = scores[:, 0]
    for t in range(1, length):
        step = np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1) + scores[:, t]
        forward[:, t] = np.where(on[:, t, None], step, forward[:, t - 1])
    for t in range(length - 2, -1, -1):
        step = np.logaddexp.reduce(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
        backward[:, t] = np.where(on[:, t + 1, None], step, 0.0)
    total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None]
    content = np.exp(forward[:, :, 1] + backward[:, :, 1] - total) * on
    for_weights = np.einsum("nt,ntk->k", (y - content) * on, x)
    pairs = forward[:, :-1, :, None] + moves + (scores[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, :, None, None]
    expected = (np.exp(np.where(on[:, 1:, None, None], pairs, -np.inf))).sum(axis=(0, 1))
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][on[:, 1:]], y[:, 1:][on[:, 1:]]), 1)
    return for_weights, seen - expected


def fit_labeller(texts: list[bytes], good: list[bool], steps: int = 100, ridge: float = 1e-3) -> LineLabeller:
    """Train on whole texts that are known to be good or bad.

    Lines of good texts are content. Lines of bad texts are boilerplate, but for those that a
    first, chain-free model takes for content: a bad text may hold a few sound lines. With
    only one kind of text there is nothing to learn, and every line counts as content.
    """
    chains = [(line_features(lines), ok) for text, ok in zip(texts, good) if (lines := lines_with_words(text))]
    if len({ok for _, ok in chains}) < 2:
        return KEEP_ALL
    length = max(len(rows) for rows, _ in chains)
    x = np.zeros((len(chains), length, 10))
    on = np.zeros((len(chains), length), dtype=bool)
    for i, (rows, _) in enumerate(chains):
        x[i, : len(rows)], on[i, : len(rows)] = rows, True
    label = np.array([ok for _, ok in chains])
    y = np.repeat(label[:, None], length, axis=1).astype(int)

    def climb(with_moves: bool) -> LineLabeller:
        weights, moves = np.zeros(10), np.zeros((2, 2))
        slopes, squares = np.zeros(14), np.zeros(14)
        for step in range(1, steps + 1):
            if with_moves:
                a, b = _log_likelihood_gradient(x, on, y, weights, moves)
            else:
                a, b = np.einsum("nt,ntk->k", (y - 1 / (1 + np.exp(-(x @ weights)))) * on, x), np.zeros((2, 2))
            slope = np.concatenate([a, b.ravel()]) / on.sum() - ridge * np.concatenate([weights, moves.ravel()])
            slopes, squares = 0.9 * slopes + 0.1 * slope, 0.99 * squares + 0.01 * slope**2
            change = 0.2 * (slopes / (1 - 0.9**step)) / (np.sqrt(squares / (1 - 0.99**step)) + 1e-9)
            weights, moves = weights + change[:10], moves + change[10:].reshape(2, 2) * with_moves
        return LineLabeller(weights, moves)

    first = climb(with_moves=False)
    y = np.where(label[:, None], 1, (x @ first.weights > 0).astype(int))
    return climb(with_moves=True)


def lines_with_words(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip()]


def measure(text: bytes | None, labeller: LineLabeller, min_content_share: float = MIN_CONTENT_SHARE) -> tuple:
    """The counts and the verdict for one whole text, in the order of ``RESULT_TYPE``."""
    text = text or b""
    words, lines = text.split(), lines_with_words(text)
    repeats = repeated_window_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    share = 0.0
    if lines:
        sizes = [len(line.split()) for line in lines] if len(lines) > 1 else [1]
        content = labeller.content_lines(line_features(lines))
        share = sum(n for n, ok in zip(sizes, content) if ok) / sum(sizes)
    return (
        len(words),
        len(text.decode()) - _count(text, WHITE_SPACE),
        _count(text, SYMBOLS),
        len(lines) - len(set(lines)),
        repeats,
        len(lines),
        share,
        failed,
        not failed and share >= min_content_share,
    )


def train_labeller(documents: DataFrame, labels: DataFrame) -> LineLabeller:
    """Fit the labeller on a bounded sample of the labelled documents.

    The sample holds at most ``SAMPLE_PER_CLASS`` documents of either quality, chosen by a hash
    of their id, of at most ``SAMPLE_MAX_BYTES`` bytes and ``SAMPLE_MAX_LINES`` lines. Only
    this sample reaches the driver.
    """
    picks = [
        labels.where((F.col("quality") == quality) & F.col("doc_id").isNotNull())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(SAMPLE_PER_CLASS)
        for quality in (0, 1)
    ]
    chosen = picks[0].union(picks[1]).dropDuplicates(["doc_id"])
    fits = (F.octet_length("text") <= SAMPLE_MAX_BYTES) & (
        F.length("text") - F.length(F.replace("text", F.lit("\n"))) < SAMPLE_MAX_LINES
    )
    rows = (
        documents.select("doc_id", "text")
        .where(fits)
        .join(F.broadcast(chosen), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "text")
        .limit(2 * SAMPLE_PER_CLASS)
        .collect()
    )
    return fit_labeller([row["text"].encode() for row in rows], [row["quality"] == 1 for row in rows])


def line_quality(text: str | Column, labeller: LineLabeller) -> Column:
    """A struct of counts and verdict (``RESULT_TYPE``) for each whole text."""

    @F.arrow_udf(RESULT_TYPE)
    def measured(texts: pa.Array) -> pa.Array:
        rows = [measure(text, labeller) for text in texts.cast(pa.binary()).to_pylist()]
        kinds = [pa.int64()] * 6 + [pa.float64(), pa.bool_(), pa.bool_()]
        columns = list(zip(*rows)) if rows else [()] * 9
        names = [field.split()[0] for field in RESULT_TYPE.split(", ")]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return measured.asNondeterministic()(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of a folder with ``documents`` and ``labels``.

    A null or empty text has no words and fails. Repeated rows give repeated results. Without
    labels of both kinds the line labeller calls every line content, so only the base rules
    reject documents.
    """
    text_batches(spark)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labeller = train_labeller(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return documents.select("doc_id", line_quality("text", labeller).alias("result")).select("doc_id", "result.*")
