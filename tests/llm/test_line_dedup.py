import random

from cdrlens.llm import line_dedup


def test_lines_frequent_on_their_own_site_go_and_all_else_stays(spark):
    rows = [("a", f"Menu\nstory {i}\n\n menu \nMenu\nshared", i, "k") for i in range(10)]
    rows += [("b", "Menu\nonly once", 10, "k")] + [("b", f"text {i}\n", 11 + i, "k") for i in range(9)]
    rows += [(None, "Menu", 30, None), ("c", None, 31, None), ("c", "", 32, None), ("d", "Menu\nMenu", 33, None)]
    table = spark.createDataFrame(rows, "site string, text string, line_keys long, page string")
    found = {r["line_keys"]: r["text"] for r in line_dedup.drop_site_boilerplate(table, "site", "text").collect()}
    expected = {r[2]: r[1] for r in rows} | {i: f"story {i}\n" for i in range(10)}
    assert found == expected
    assert line_dedup.drop_site_boilerplate(table, "site", "text").columns == table.columns


def plain_cleaning(rows, max_share):
    """Each page's text without the lines on over ``max_share`` of its site's different pages, line by line."""
    lines = lambda text: frozenset(line.strip(" ") for line in text.split("\n")) - {""}
    cleaned = []
    for site, text in rows:
        pages = {lines(other) for place, other in rows if place == site and other is not None}
        share = lambda line: sum(line.strip(" ") in page for page in pages)
        gone = lambda line: line.strip(" ") and share(line) > max(1, max_share * len(pages))
        cleaned.append(text if site is None or text is None else "\n".join(line for line in text.split("\n") if not gone(line)))
    return cleaned


def test_sites_of_any_size_follow_one_rule(spark):
    rng = random.Random(6)
    rows = []
    for size in [1, 2, 3, 4, 5, 6, 9, 20, 60]:
        common = [f"line {i}" for i in range(6)]
        pages = ["\n".join([line for i, line in enumerate(common) if rng.random() < 0.1 + i / 6] + [f"own {size} {k}", " "]) for k in range(size)]
        rows += [(f"site{size}", page) for page in pages + pages[:1] * (size // 3)]
    rows += [(None, "line 1"), ("site5", None), ("site5", "")]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "id long, site string, text string")
    for max_share in (0.2, 0.5):
        found = [r["text"] for r in line_dedup.drop_site_boilerplate(table, "site", "text", max_share).orderBy("id").collect()]
        assert found == plain_cleaning(rows, max_share)
    assert line_dedup.drop_site_boilerplate(table.limit(0), "site", "text").count() == 0


def test_small_hosts_lose_menus_and_copied_pages_stay(spark, scratch):
    pages = {"menu": ["<p>Menu</p><p>one", "<p>Menu</p><p>two", "<p>Menu</p><p>three"], "copies": ["<p>Menu</p><p>same"] * 4, "pair": ["<p>Menu</p><p>a", "<p>Menu</p><p>b"]}
    rows = [(f"{host}{i}", f"http://{host}.org/{i}", html) for host, texts in pages.items() for i, html in enumerate(texts)]
    spark.createDataFrame(rows, "page_id string, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    dropped = {r["page_id"]: r["n_dropped"] for r in line_dedup.pages_without_boilerplate(spark, scratch).collect()}
    assert dropped == {page_id: int(not page_id.startswith("copies")) for page_id, _, _ in rows}


def test_visible_text_and_hosts(spark):
    html = "<html><head><title>t</title></head><body><!-- x\n --><script>var t='</p>';</script><p>One <b>two</b></p><li>three<br>4 < 5</body>"
    row = spark.createDataFrame([(html, "HTTPS://www.Example.org:80/a?b"), (None, None), ("", "no url here")], "html string, url string")
    found = row.select(line_dedup.visible_lines("html").alias("t"), line_dedup.host("url").alias("h")).collect()
    assert [line.strip() for line in found[0]["t"].split("\n") if line.strip()] == ["One two", "three", "4 < 5"]
    assert [r["h"] for r in found] == ["example.org", None, None]
    assert found[1]["t"] is None and found[2]["t"] == ""
