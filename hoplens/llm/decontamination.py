"""Benchmark items inside documents, by size-partitioned MinHash containment search.

An item is the set of its five-word shingles. Its MinHash sketch is the shingles
with the least hashes. Items are partitioned by size, and each partition's
sketch is one shingle longer than what a text may lack and still contain the
item. So every text that contains enough of an item has at least one shingle of
its sketch, and the search misses none. The pairs found are then verified with
all shingles. Documents may be any number of times longer than the items.

Only DataFrame functions are used. Spark broadcasts the sketches while they are
below its threshold and shuffles both sides beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplens.session import work_dir

SHINGLE_WORDS = 5
CONTAINED = 0.8


def shingles(text: Column) -> Column:
    """Hashes of the text's runs of five words, lower case and split at white space; none below five words."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")), " ")
    # As an element of an array, the words are split once and not again for every shingle.
    return F.flatten(F.transform(F.array(words), lambda known: F.transform(
        F.sequence(F.lit(0), F.size(known) - SHINGLE_WORDS),
        lambda k: F.xxhash64(*[F.get(known, k + n) for n in range(SHINGLE_WORDS)]))))


def _shingled(rows: DataFrame, key: str, text: str) -> DataFrame:
    """(key, shingle) for every shingle of every row with a text of five words or more."""
    long_enough = F.col(text).rlike(r"^\s*+(?:\S++\s++){4}\S")
    return rows.filter(long_enough).select(key, F.explode(shingles(F.col(text))).alias("shingle"))


def find_contained(documents: DataFrame, items: DataFrame, document_id: str = "doc_id", item_id: str = "item_id",
                   document_text: str = "text", item_text: str = "text", contained: float = CONTAINED) -> DataFrame:
    """(``document_id``, ``item_id``, containment) of the documents that hold at least ``contained`` of an item's shingles.

    Items and documents of fewer than five words, null ones included, are never
    found. Repeated rows of one ID count as one text. Items with equal texts are
    all reported. Rows with a null ID are left out.
    """
    items = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).filter(F.col("item").isNotNull())
    documents = (documents.select(F.col(document_id).alias("document"), F.col(document_text).alias("text"))
                 .filter(F.col("document").isNotNull()))
    of_items = _shingled(items, "item", "text").distinct()
    sizes = of_items.groupBy("item").agg(F.count("*").alias("size"), F.sort_array(F.collect_set("shingle")).alias("by_hash"))
    # Partitions are powers of two; the sketch suits the largest item of its partition.
    largest = F.pow(F.lit(2), F.ceil(F.log2("size")))
    sketch_size = F.floor(largest * (1 - contained) + 1e-9).cast("int") + 1
    sketches = sizes.select("item", "size", F.explode(F.slice("by_hash", F.lit(1), sketch_size)).alias("shingle"))
    work_dir(documents.sparkSession)
    found = (_shingled(documents, "document", "text").join(sketches, "shingle").select("document", "item", "size")
             .distinct().checkpoint())
    suspects = found.select("document").distinct()
    held = _shingled(documents.join(suspects, "document", "left_semi"), "document", "text")
    # Documents only meet the items that they may hold, whatever shingles other items have in common with them.
    wanted = found.join(sizes.select("item", "by_hash"), "item").select("document", "item", "size", F.explode("by_hash").alias("shingle"))
    shared = (held.join(wanted, ["document", "shingle"])
              .groupBy("document", "item", "size").agg(F.count_distinct("shingle").alias("shared")))
    return (shared.withColumn("containment", F.col("shared") / F.col("size")).filter(F.col("containment") >= contained - 1e-9)
            .select(F.col("document").alias(document_id), F.col("item").alias(item_id), "containment"))
