import random
import re

import numpy as np

from cdrlens.llm import language_id

WORDS = {
    "en": "the of and that with from this have there which would their about other people water".split(),
    "de": "der die und nicht eine werden über für schön auch wird können müssen straße haben".split(),
    "el": "και το να είναι που για με από στην αυτό δεν θα ένα τους".split(),
}


def texts(seed, n=40):
    rng = random.Random(seed)
    return [(" ".join(rng.choice(WORDS[lang]) for _ in range(rng.randint(8, 60))), lang) for lang in WORDS for _ in range(n)]


def test_held_out_texts_and_odd_rows(spark):
    known = texts(1)
    model = language_id.fit_model([t.encode() for t, _ in known], [lang for _, lang in known])
    fresh = texts(2)
    rows = [(i, t, lang) for i, (t, lang) in enumerate(fresh)] + [(900, None, None), (901, "", "en"), (902, "12 %% _ 3\n", "en"), (903, fresh[0][0] * 2000, "en")]
    table = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, lang_pred string, score double")
    found = {r["doc_id"]: r["r"] for r in table.select("doc_id", language_id.language("text", model).alias("r")).collect()}
    right = [found[i]["lang_pred"] == lang for i, (_, lang) in enumerate(fresh)]
    assert np.mean(right) > 0.97
    numerals = spark.createDataFrame([("½ ² ① Ⅷ 12",), ("½ a",)], "text string").select(language_id.language("text", model).alias("r")).collect()
    assert [r["r"]["lang_pred"] == "und" for r in numerals] == [True, False]
    assert [tuple(found[i]) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert found[903]["lang_pred"] == "en" and all(0 <= r["score"] <= 1 for r in found.values())
    assert table.limit(0).select(language_id.language("text", model)).count() == 0


def test_without_known_languages_all_is_undetermined(spark):
    table = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = language_id.fit_model(*language_id.sample_texts(table))
    assert model is None
    assert table.select(language_id.language("text", model).alias("r")).first()["r"]["lang_pred"] == "und"


def test_presence_is_that_of_distinct_grams():
    model = language_id.fit_model([b"abab", b"xyz"], ["a", "b"])
    row = model.presence([b"abab"])[0]
    codes = {bytes(int(c).to_bytes(3, "big")).lstrip(b"\0") for c in model.codes[row > 0]}
    assert codes == {b"a", b"b", b"ab", b"ba", b"aba", b"bab"}
    assert np.isclose((row**2).sum(), 1)


def test_most_held_out_documents_are_recognised(spark, data_root):
    found = language_id.document_languages(spark, f"{data_root}/sf0.001")
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "lang")
    judged = found.where("held_out").join(documents, "doc_id").where("lang is not null and lang_pred <> 'und'").collect()
    assert len(judged) > 30 and np.mean([r["lang"] == r["lang_pred"] for r in judged]) > 0.9


def test_kernel_values_equal_those_of_gram_sets():
    sample = [t.encode() for t, _ in texts(4, 5)]
    model = language_id.fit_model(sample, [lang for _, lang in texts(4, 5)])
    clean = lambda text: re.sub(rb"[\x00-\x40]+", b" ", text.lower())
    sets = lambda text: {clean(text)[i : i + n] for n in (1, 2, 3) for i in range(len(clean(text)) - n + 1)}
    others = [t.encode() for t, _ in texts(5, 3)] + [b"", b"a", b"zz 99 zz"]
    exact = [[len(sets(a) & sets(b)) / max(1, len(sets(a)) * len(sets(b))) ** 0.5 for b in sample] for a in others]
    assert np.allclose(model.kernel(others), exact, atol=1e-5)


def test_rows_that_share_an_id_are_sampled_once(spark):
    table = spark.createDataFrame([(1, f"text {i}", "en") for i in range(50)] + [(2, "wort", "de")], "doc_id long, text string, lang string")
    assert language_id.sample_texts(table) in (([b"text 0", b"wort"], ["en", "de"]), ([b"wort", b"text 0"], ["de", "en"]))
