"""From raw documents to packed training sequences, one stage after the other.

Each stage gets what the stage before kept and returns the columns of the
documents table, but for the last, which returns placed token pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import line_dedup, mixing, packing, simhash, toxicity
from ridelake.llm.common import read_table
from ridelake.llm.queries import labelled_texts, tokenizer_path
from ridelake.session import shared_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under one half."""
    model = toxicity.fit_toxicity(labelled_texts(docs, read_table(spark, sf_dir, "labels")))
    return toxicity.score_toxicity(docs, model, keep=COLUMNS).where("score < 0.5").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of long line runs; those that were nothing else go."""
    cleaned = line_dedup.dedup_lines(docs.select(*COLUMNS))
    changed = F.col("lines_removed") > 0
    return (cleaned.where(~changed | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))).select(*COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with SimHash fingerprints of 3-word shingles within two bits."""
    groups = simhash.simhash_groups(docs, shingle=3, max_bits=2)
    return simhash.keep_one_of_each(docs, groups).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them to bring each source to its target words."""
    return mixing.repeat_by_mix(docs, mixing.mix(docs)).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of all documents, placed in sequences of at most 1024."""
    return packing.pack(docs, tokenizer_path()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return what the last one wrote.

    Each stage's table stays in a new folder below the cluster's shared folder.
    """
    folder = f"{shared_dir(spark)}/ridelake/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
