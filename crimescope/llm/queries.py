"""Named queries over a folder of corpus tables (documents, labels, pages,
benchmark, embeddings), each a thin use of one operator."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.llm import (
    conversation_repair, decontamination, embeddings, language, mixing, periodic_runs, quality, repeated_text, shingle_join, token_counts,
    token_files, url_rules, warc,
)
from crimescope.plans.workspace import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
QUALITY_THRESHOLD = 0.3

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(id_col: str, folds: int):
    """A row's fold, from the CRC of its id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate vectors within each label."""
    return embeddings.near_duplicates(_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_fold("doc_id", 5) != 0)
    scores = quality.score(documents, quality.train(documents, labels))
    return scores.select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"), "passages", "top_passage",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from every document."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the rows."""
    documents = _table(spark, folder, "documents")
    model = language.train(documents.where(_fold("doc_id", 4) != 2), "text", "lang")
    found = language.identify(documents, model)
    return found.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous", "runner_up")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_join.near_duplicates(_table(spark, folder, "documents"), shingle=3, percent=90)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules, "page_id", "url")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages of ten words or more."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeat 50 bytes or more of an earlier one."""
    cut = repeated_text.remove_repeats(_table(spark, folder, "documents"), keep_text=False)
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; the tokenizer's folder defaults to TOKENIZER_DIR."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), file)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """WARC metadata and plain-text records of every page."""
    pages = warc.responses_from_pages(_table(spark, folder, "pages"), "page_id", "url", "html")
    return warc.derivatives(pages, "page_id")


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token ids of all documents to files and reads them back:
    place, number and CRC of each document's ids."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    path = new_work_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path, file)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the run that repeats most
    (of equal ones the first), and hashes of all runs and of the text with one
    period of each left."""
    found = periodic_runs.collapse_runs(documents)
    most = F.expr("aggregate(runs, runs[0], (a, b) -> if(b.length * a.period > a.length * b.period, b, a))")
    lines = F.expr(r"array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return found.withColumn("_most", F.when(F.size("runs") > 0, most)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_most.start", "_most.length", "_most.period",
        F.expr("1000 * _most.length div _most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation id in ``conversations``,
    with a hash of the repaired turns. One without ``turns`` has no faults."""
    summaries, repaired = conversation_repair.repair_conversations(turns)
    hashes = conversation_repair.conversation_hashes(repaired)
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    joined = (
        ids.join(summaries, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
        .join(hashes, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select(
        F.col("id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
