"""Turns raw documents into a training mix.

Bad documents go, then near copies, repeated passages and documents that hold
benchmark text; what is left is mixed by source weight. Each stage takes the
documents that the stage before kept and, but for the last, returns documents
with the same columns. Documents are (doc_id, text, lang, source, n_chars).

    python -c "import corpus_pipeline as p; from pyspark.sql import SparkSession as S; \\
        p.run(S.builder.getOrCreate(), 's3://bucket/tables').write.parquet('s3://bucket/mix')"
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.llm import decontamination, mixing, quality, repeated_text, shingle_join
from crimescope.plans.workspace import new_work_dir

QUALITY_THRESHOLD = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text scores low on quality; an empty text is
    scored like any other, and all stay if no document has a label."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_good(docs, quality.train(docs, labels), QUALITY_THRESHOLD)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the least doc_id of each group of texts that share four fifths of
    their five-word shingles. Documents without words or without an id stay."""
    groups = shingle_join.near_duplicates(docs, shingle=5, percent=80)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts from each text what repeats 50 bytes or more of an earlier one, and
    drops documents of which nothing is left. Empty texts stay; null becomes
    empty."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = repeated_text.remove_repeats(docs, carry=tuple(rest)).where("n_removed = 0 or n_removed < n_bytes")
    return cut.select("doc_id", F.col("kept").alias("text"), *rest, F.length("kept").cast("long").alias("n_chars")).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item, or
    a whole shorter item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    _, spans = decontamination.shared_spans(docs, benchmark)
    return docs.join(spans.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Words that the mix takes from each document (``taken``, repeats counted;
    0 leaves it out), with the sizes and targets behind them."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of the documents in ``sf_dir``. Every stage's result is written
    below the session's checkpoint folder, so a lost executor costs no more
    than the stage it worked on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
