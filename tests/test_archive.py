import pytest

from cdrlens.plans import archive, landed
from cdrlens.sources import versions
from conftest import BOUNDARY_ROWS, FULL_HEADER, listing_frame, raw_frame


def test_each_altered_lost_or_doubled_line_is_found(spark):
    raw = raw_frame(spark, BOUNDARY_ROWS, "raw/cdr_1.csv").unionByName(raw_frame(spark, BOUNDARY_ROWS, "raw/cdr_2.csv"))
    listing = listing_frame(spark, {"raw/cdr_1.csv": FULL_HEADER, "raw/cdr_2.csv": FULL_HEADER, "raw/cdr_3.csv": None, "raw/x.log": None})
    compare = lambda archived: {r[0]: tuple(r)[1:] for r in archive.compare_archive(raw, listing, archived).collect()}
    assert compare(raw) == {"raw/cdr_1.csv": (8, 8, True), "raw/cdr_2.csv": (8, 8, True), "raw/cdr_3.csv": (0, 0, True)}
    line = "delivery = 'raw/cdr_1.csv' AND line_no = 4"
    lost = raw.where(f"NOT ({line})")
    assert compare(lost)["raw/cdr_1.csv"] == (8, 7, False)
    assert compare(raw.unionByName(raw.where(line)))["raw/cdr_1.csv"] == (8, 9, False)
    altered = compare(lost.unionByName(raw.where(line).na.fill("")))
    assert altered["raw/cdr_1.csv"] == (8, 8, False) and altered["raw/cdr_2.csv"] == (8, 8, True)
    with pytest.raises(archive.IncompleteArchiveError, match="raw/cdr_1.csv"):
        archive.require_complete(archive.compare_archive(raw, listing, lost))


def test_archiving_again_adds_only_new_deliveries(spark, scratch):
    first = raw_frame(spark, BOUNDARY_ROWS, "raw/cdr_1.csv")
    both = first.unionByName(raw_frame(spark, BOUNDARY_ROWS, "raw/cdr_2.csv"))
    count = lambda version: versions.read_table(spark, scratch, version, "lines").count()
    one = archive.archive_deliveries(spark, scratch, first)
    assert archive.archive_deliveries(spark, scratch, first) == one and count(one) == 8
    two = archive.archive_deliveries(spark, scratch, both)
    assert count(two) == 16 and count(one) == 8 and two.tables["lines"].folders[0] == one.tables["lines"].folders[0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_landed_file_is_archived(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    found = {r[0]: tuple(r)[1:] for r in landed.archive_deliveries(spark, path).collect()}
    landed_lines = {r[0]: r[1] for r in landed.tables.raw_lines(spark, path).groupBy("delivery").count().collect()}
    files = {r[0] for r in landed.tables.landing_listing(spark, path).collect() if (r[0] or "").endswith(".csv")} | set(landed_lines)
    assert found == {name: (landed_lines.get(name, 0), landed_lines.get(name, 0), True) for name in files}


@pytest.mark.parametrize("landed_copies", [0, 1, 2])
def test_lines_are_compared_once(spark, scratch, landed_copies):
    lines = raw_frame(spark, BOUNDARY_ROWS, "raw/cdr_1.csv")
    raw = lines.limit(0)
    for _ in range(landed_copies):
        raw = raw.unionByName(lines)
    raw.write.parquet(f"{scratch}/cdr_raw.parquet")
    listing_frame(spark, {"raw/cdr_1.csv": FULL_HEADER, "raw/cdr_2.csv": None, "raw/x.log": None}).write.parquet(f"{scratch}/landing_files.parquet")
    result = landed.archive_deliveries(spark, scratch)
    count = landed_copies * len(BOUNDARY_ROWS)
    assert {tuple(r) for r in result.collect()} == {("raw/cdr_1.csv", count, count, True), ("raw/cdr_2.csv", 0, 0, True)}
    # Reading the result opens neither the landed lines nor the archive.
    assert result.inputFiles() and all("/archive-comparison/" in file for file in result.inputFiles())
