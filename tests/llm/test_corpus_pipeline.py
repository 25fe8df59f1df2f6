import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, scratch):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    sentence = lambda n=12: " ".join(rng.choice(vocabulary) for _ in range(n)).capitalize() + ". "
    article = lambda: "\n".join(sentence() + sentence() for _ in range(rng.randint(4, 9)))
    junk = lambda: "\n".join(" ".join(w.upper() + "!!$$" for w in rng.sample(vocabulary, 20)) for _ in range(6))
    leak = sentence(20)
    clean = [article() for _ in range(60)]
    texts = clean + [junk() for _ in range(40)] + [clean[0]] * 5 + [article() + "\n" + leak.upper()] + [None, "", "too short"]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x") for i, t in enumerate(texts)] + [(None, article(), None, None, None, None), (1, clean[1], "en", "s1", 9, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, ids string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(100) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "stage")
        kept[name] = sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in docs.select("doc_id").collect())
        assert name == "tokens" or docs.columns == columns
    assert kept["quality rules"] == sorted([*range(60), *range(100, 106), -1, 1])
    assert kept["line dedup"] == kept["quality rules"]
    assert len(kept["near-duplicates"]) == 62 and len(set(kept["near-duplicates"]) & {0, *range(100, 105)}) == 1
    assert set(kept["near-duplicates"]) - set(kept["benchmark decontamination"]) == {105}
    assert docs.where("round_trip").count() == len(kept["tokens"]) == 61
    assert corpus_pipeline.run(spark, scratch).count() == 61


def test_passages_on_a_few_percent_of_a_source_go_and_copied_documents_stay_whole(spark):
    notice = "This notice stands below every article of one series"
    texts = [f"story {i}\n{notice}" for i in range(9)] + [f"story {i}\nrare line {i % 75}" for i in range(9, 300)] + ["copied text\nwith two lines"] * 20
    table = spark.createDataFrame([(i, t, "s", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_chars long")
    cleaned = [tuple(r) for r in corpus_pipeline.drop_boilerplate_lines(spark, table, "").select("doc_id", "text", "n_chars").orderBy("doc_id").collect()]
    expected = [f"story {i}" for i in range(9)] + texts[9:]
    assert cleaned == [(i, t, len(t)) for i, t in enumerate(expected)]


def test_empty_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
