"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept and returns those that go on, with
the same columns; the last returns the packed pieces. ``run`` writes every stage to the
shared work folder and reads it again, so a lost executor never costs a finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.common import is_held_out, unused
from sparkprep.llm.language import UNKNOWN, fit_language_network, language_of
from sparkprep.llm.packing import pack_documents
from sparkprep.llm.personal_data import redact_documents
from sparkprep.llm.quality import ACCEPT, fit_quality, quality_of, rated_documents
from sparkprep.llm.simhash import near_duplicates
from sparkprep.session import read_table, work_path


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without an identifiable language; a missing language is filled in.

    A document goes if it has no letter, or if the network gives no language more than half of
    the probability. If no document names its language, nothing can be learnt and all stay.
    """
    network = fit_language_network(docs.where(~is_held_out(F.col("doc_id"))), "doc_id", "text", "lang")
    if not network.languages:
        return docs
    found = unused(docs, "found")
    known = docs.withColumn(found, language_of(network, F.col("text"))).where((F.col(found)["lang_pred"] != UNKNOWN) & (F.col(found)["score"] > 0.5))
    return known.withColumn("lang", F.coalesce("lang", F.col(found)["lang_pred"])).select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that clearly fall short of the rating 1."""
    model = fit_quality(rated_documents(docs, read_table(spark, data_dir, "labels")), "doc_id", "text", "quality")
    chance = unused(docs, "chance")
    rated = docs.withColumn(chance, quality_of(model, F.col("text"), 1)["tail_probability"])
    return rated.where(F.coalesce(F.col(chance) >= ACCEPT, F.lit(True))).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Documents without an id come last. Where documents share an id, or have none, a hash of
    the text decides between them.
    """
    row, content = unused(docs, "row"), F.xxhash64("doc_id", "text")
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").alias("id"), content.alias("content"))
    groups = near_duplicates(docs.select(place.alias("place"), "text"), "place", "text")
    kept = groups.where(F.col("place") == F.col("component")).select(F.col("place.content").alias(row)).distinct()
    return docs.withColumn(row, content).join(kept, row, "left_semi").dropDuplicates([row, "doc_id", "text"]).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact_documents(docs, "text").withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the texts into sequences of 1,024 tokens."""
    return pack_documents(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_language),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"stage-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
