"""The operators over the tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplens.llm import bpe, decontamination, html_text, languages, near_duplicates, quality, repeated_lines, secrets, token_counts

#: A text with more tokens does not fit into the context that documents are packed for.
TOKEN_LIMIT = 1024


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Each document's fold for training and testing, from a checksum of its ID."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it is over the token limit."""
    return (token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file())
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def quality_model(spark: SparkSession, documents: DataFrame, data_dir: str) -> quality.QualityModel:
    """Learned from the labelled documents outside fold 1 of 3."""
    return quality.train(documents, _table(spark, data_dir, "labels").filter(_fold(3) != 1))


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality; held_out marks those never learned from."""
    documents = _table(spark, data_dir, "documents")
    score = quality.score(F.col("text"), quality_model(spark, documents, data_dir))
    return (documents.select("doc_id", (F.coalesce(_fold(3), F.lit(0)) == 1).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of copies and near copies, and its number of near copies."""
    return near_duplicates.group_near_duplicates(_table(spark, data_dir, "documents"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the fixed kinds, and where all of them are as kind:start:end."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(fixed), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page as plain text."""
    return (html_text.extract_text(_table(spark, data_dir, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))


def token_digests_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token IDs and of the text they decode to, to prove exact round trips."""
    return digest_tokens(_table(spark, data_dir, "documents"))


def digest_tokens(documents: DataFrame) -> DataFrame:
    tokens = bpe.decode(bpe.encode(documents, tokenizer_file()), tokenizer_file(), output="decoded")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language from its text, learned from the documents outside fold 0 of 5."""
    documents = _table(spark, data_dir, "documents")
    model = languages.train(documents.select("doc_id", "text", "lang").filter(_fold(5) != 0))
    return languages.identify(documents, model).select("doc_id", (F.coalesce(_fold(5), F.lit(1)) == 0).alias("held_out"),
                                                       F.col("language").alias("lang_pred"), "score", "rejected")


def benchmark_items_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, and how much of each item."""
    return decontamination.find_contained(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def distinct_lines_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that an earlier document has too, as a digest, with how many lines went."""
    kept = repeated_lines.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
