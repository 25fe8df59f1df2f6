import random
import re

from cdrlens.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain_hits(texts, items):
    """Every window of every item looked up at every place of every text."""
    windows = {}
    for item, text in items:
        words = WORD.findall(lower(text))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(item)
    found = []
    for text in texts:
        words, hit, owners = WORD.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    owners |= windows[tuple(words[i : i + n])]
        found.append((len(words), len(hit), sorted(str(o) for o in owners if o is not None)))
    return found


def compare(spark, texts, items):
    documents = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, words string, document string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.benchmark_hits(documents, "text", benchmark, "item_id", "text").select("document.doc_id", "hits.*").collect()
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows}
    assert len(rows) == len(texts)
    assert [found[i] for i in range(len(texts))] == plain_hits(texts, items)


def test_hits_equal_a_search_for_every_window(spark):
    rng = random.Random(1)
    vocabulary = ["Alpha", "beta", "GAMMA", "été", "日本", "x1", "no", "of", "A-b", "it's"]
    sentence = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, sentence(rng.choice([2, 5, 7, 9, 10, 12, 30]))) for i in range(25)] + [(3, sentence(11)), (None, sentence(14)), (40, None), (41, " - ")]
    texts = [sentence(rng.randint(0, 60)) for _ in range(60)]
    texts += [sentence(rng.randint(0, 20)) + " " + rng.choice(items[:27])[1].upper() + "! " + sentence(5) for _ in range(60)]
    compare(spark, texts + [None, "", "?!"], items)


def test_long_texts_in_pieces_and_passages_at_their_ends(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PIECE_BYTES", 64)
    rng = random.Random(2)
    passage = " ".join(f"term{i}" for i in range(15))
    filler = lambda n: " ".join(str(rng.random()) for _ in range(n))
    texts = [passage, filler(3000) + " " + passage, passage + filler(500), "w" * 5000 + " " + passage, passage[:60], passage.rsplit(" ", 5)[0]]
    compare(spark, texts * 2, [(1, passage), (2, passage + " more")])


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "b")], "item_id long, text string")
    run = lambda d, b: decontamination.benchmark_hits(d, "text", b, "item_id", "text").select("hits.*").collect()
    assert [tuple(r) for r in run(documents, benchmark)] == [(3, 1, ["1"])]
    assert [tuple(r) for r in run(documents, benchmark.limit(0))] == [(3, 0, [])]
    assert run(documents.limit(0), benchmark) == []
