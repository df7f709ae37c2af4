"""From raw documents to training tokens: quality, copies, benchmark leaks, secrets, encoding.

Each stage is a function of (spark, docs, data_dir) and works on all that the
stage before it kept. Null texts are treated as empty ones. Only the second
stage looks for repeated rows; the others judge each row by itself. An empty
table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplens.llm import bpe, near_duplicates, quality, secrets
from hoplens.llm.decontamination import find_contained
from hoplens.llm.queries import quality_model, tokenizer_file
from hoplens.session import new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.filter(quality.score(F.col("text"), quality_model(spark, docs, data_dir)) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of copies and near copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_contained(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked and n_chars counted anew."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token IDs."""
    return bpe.encode(docs, tokenizer_file()).withColumn("n_tokens", F.size("ids"))


STAGES = [("quality classifier", keep_good_quality), ("n-gram Jaccard join", drop_near_copies),
          ("benchmark decontamination", drop_benchmark_leaks), ("secret scans", mask_secrets),
          ("BPE encoding", encode_texts)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written as Parquet in the shared folder."""
    docs, where = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{where}/{number}")
        docs = spark.read.parquet(f"{where}/{number}")
    return docs
