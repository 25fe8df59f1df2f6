import random
from itertools import product

import numpy as np

from cdrlens.llm import line_quality as quality

PROSE = "The river ran past the mill, and nobody saw it. They walked on towards the town; it was late."
JUNK = "BUY!! NOW!! $$$ CHEAP### DEALS*** | more | less | $$ | WIN!! %%%"


def texts(seed, n=40):
    """Made-up good and bad texts of several lines."""
    rng = random.Random(seed)
    shuffled = lambda line: " ".join(rng.sample(line.split(), len(line.split())))
    good = ["\n".join(shuffled(PROSE) for _ in range(rng.randint(4, 8))) for _ in range(n)]
    bad = [PROSE + "\n" + "\n".join(shuffled(JUNK) for _ in range(rng.randint(6, 9))) for _ in range(n)]
    return good, bad


def labeller():
    good, bad = texts(1)
    return quality.fit_labeller([t.encode() for t in good + bad], [True] * len(good) + [False] * len(bad))


def test_viterbi_path_has_the_best_score_of_all_paths():
    rng = np.random.default_rng(3)
    for n in (1, 2, 5, 8):
        model = quality.LineLabeller(rng.normal(size=10), rng.normal(size=(2, 2)))
        features = rng.normal(size=(n, 10))
        score = lambda path: sum(features[i] @ model.weights for i in range(n) if path[i]) + sum(
            model.moves[int(a), int(b)] for a, b in zip(path, path[1:])
        )
        best = max(product([False, True], repeat=n), key=score)
        assert tuple(model.content_lines(features)) == best


def test_held_out_texts_are_told_apart():
    model = labeller()
    good, bad = texts(2)
    assert all(quality.measure(t.encode(), model)[-1] for t in good)
    assert not any(quality.measure(t.encode(), model)[-1] for t in bad)


def test_gradient_matches_the_likelihood():
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(3, 4, 10)), rng.integers(0, 2, (3, 4))
    on = np.array([[1, 1, 1, 1], [1, 1, 0, 0], [1, 0, 0, 0]], dtype=bool)
    x[~on] = 0
    weights, moves = rng.normal(size=10), rng.normal(size=(2, 2))

    def likelihood(weights, moves):
        total = 0.0
        for i in range(3):
            n = int(on[i].sum())
            score = lambda p: sum(x[i, t] @ weights * p[t] for t in range(n)) + sum(moves[a, b] for a, b in zip(p, p[1:]))
            total += score(y[i, :n]) - np.log(sum(np.exp(score(p)) for p in product([0, 1], repeat=n)))
        return total

    for_weights, for_moves = quality._log_likelihood_gradient(x, on, y, weights, moves)
    nudge = np.eye(10)[4] * 1e-6
    assert np.isclose((likelihood(weights + nudge, moves) - likelihood(weights - nudge, moves)) / 2e-6, for_weights[4], atol=1e-4)
    nudge = np.array([[0, 1e-6], [0, 0]])
    assert np.isclose((likelihood(weights, moves + nudge) - likelihood(weights, moves - nudge)) / 2e-6, for_moves[0, 1], atol=1e-4)


def test_base_counts_against_plain_loops():
    rng = random.Random(7)
    for _ in range(200):
        text = "".join(rng.choice(["a", "b ", "é ", "\n", " \n", "\r", "#", "$|", " c", "a b a\n"]) for _ in range(rng.randint(0, 40)))
        words, word = [], ""
        for c in text + " ":
            if c in " \t\n\x0b\x0c\r":
                words += [word] if word else []
                word = ""
            else:
                word += c
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        found = quality.measure(text.encode(), quality.KEEP_ALL)
        assert found[:5] == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated),
        )


def test_whole_documents_with_odd_rows(spark):
    long_text = "\n".join(" ".join(str(i * k) for k in range(1, 12)) for i in range(20_000))
    rows = [(1, None), (2, ""), (2, ""), (3, "\n \n"), (None, " ".join(map(str, range(60)))), (4, "same " * 80), (5, long_text)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    found = table.select("doc_id", "kept", quality.line_quality("text", quality.KEEP_ALL).alias("r")).collect()
    verdicts = [(r["doc_id"], r["r"]["base_failed"], r["r"]["kept"]) for r in found]
    assert sorted(verdicts, key=str) == sorted(
        [(1, True, False), (2, True, False), (2, True, False), (3, True, False), (None, False, True), (4, True, False), (5, False, True)], key=str
    )
    assert table.limit(0).select(quality.line_quality("text", quality.KEEP_ALL).alias("r")).count() == 0


def test_training_without_labels_keeps_every_line(spark):
    documents = spark.createDataFrame([(1, PROSE), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.train_labeller(documents, labels) is quality.KEEP_ALL


def test_paths_are_the_best_of_all_labellings():
    rng = np.random.default_rng(17)
    for _ in range(1000):
        n = int(rng.integers(0, 8))
        features, weights, moves = rng.normal(size=(n, 10)), rng.normal(size=10), rng.normal(size=(2, 2))
        scores = features @ weights
        total = lambda labels: sum(scores[list(map(bool, labels))]) + sum(moves[a, b] for a, b in zip(labels, labels[1:]))
        best = max(product((0, 1), repeat=n), key=total)
        assert quality.LineLabeller(weights, moves).content_lines(features) == list(map(bool, best))
