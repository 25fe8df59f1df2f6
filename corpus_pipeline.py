"""From raw documents to tokens: quality, boilerplate lines, near-duplicates, benchmark leaks, tokens.

Each stage takes (spark, docs, sf_dir), where ``docs`` holds all that its predecessor kept, and
returns a DataFrame. ``run`` writes each stage's result to the shared folder and hands the
stored table on, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlens.llm.byte_bpe import ByteBpe
from cdrlens.llm.decontamination import benchmark_hits
from cdrlens.llm.line_dedup import drop_site_boilerplate
from cdrlens.llm.line_quality import line_quality, train_labeller
from cdrlens.llm.simhash import near_duplicates
from cdrlens.llm.storage import stored, text_batches

# A source holds thousands of documents of many kinds, so what one of its templates repeats is on a few percent of them.
SOURCE_SHARE = 0.02


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject; the line labeller learns from ``labels``."""
    text_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    labeller = train_labeller(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    document = F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("document")
    judged = docs.select(document, line_quality(docs["text"], labeller).alias("quality"))
    return judged.where("quality.kept").select("document.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines on over ``SOURCE_SHARE`` of a source's documents (and on two at least); every document stays.

    Copies of a document count once, so that their text is still there when one of them is chosen.
    """
    cleaned = drop_site_boilerplate(docs, "source", "text", SOURCE_SHARE)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each SimHash group.

    Rows get a number of their own first, since ids may be missing or repeated.
    """
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered-documents")
    groups = near_duplicates(numbered.select("row", "document.text"), "row", "text")
    extra = stored(groups.where("key <> component").select(F.col("key").alias("row")), "extra-copies")
    return numbered.join(extra, "row", "left_anti").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return benchmark_hits(docs, "text", benchmark, "item_id", "text").where("hits.n_hit = 0").select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, and whether they decode to its text (a null text to no bytes)."""
    text_batches(spark)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    encoded = docs.select("doc_id", "lang", "source", digest, ByteBpe(spark).round_trip("text", with_ids=True).alias("tokens"))
    round_trip = (F.col("text_sha256") == F.col("tokens.decoded_sha256")).alias("round_trip")
    return encoded.select("doc_id", "lang", "source", "tokens.n_tokens", "tokens.ids", "tokens.ids_sha256", round_trip)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
