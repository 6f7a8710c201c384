"""One job for each operator and table: functions of (spark, sf_dir) that return a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import (
    centroids,
    importance,
    language,
    lattice,
    line_dedup,
    mixing,
    nearest,
    packing,
    secret_scan,
    simhash,
    token_store,
    toxicity,
    wrappers,
)
from ridelake.llm.common import fold, read_table
from ridelake.session import job_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A vocabulary, by default the byte-level one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_line_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without later copies of line runs of 50 words or more: ``doc_id, text, lines_removed``."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs)


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """``id, text, label`` of the documents that a toxicity label may be learned from (four folds of five).

    About ``max_rows`` labels at most are drawn before their texts are looked up,
    so they are small enough to broadcast and no text is shuffled.
    """
    known = (labels.where(F.col("toxic").isNotNull() & (fold("doc_id", 5) != 0))
             .groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("label")))
    return docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(toxicity.draw_rows(known, max_rows)), "id")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with the fold that no label was learned from marked as held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(labelled_texts(docs, read_table(spark, sf_dir, "labels")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of at most 1024 tokens."""
    placed = packing.pack(read_table(spark, sf_dir, "documents"), tokenizer_path())
    return placed.withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix takes from each document so that sources come to their target weights."""
    chosen = mixing.mix(read_table(spark, sf_dir, "documents"))
    each = chosen.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    return each.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"), "source")


def fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of documents within two differing bits."""
    groups = simhash.simhash_groups(read_table(spark, sf_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.93 or more, and the one kept of each group."""
    found = lattice.near_vectors(read_table(spark, sf_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, with the fold that nothing was learned from marked as held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    learned = language.learn_dictionaries(docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    return language.identify_languages(docs, learned).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "accepted")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of secrets in every document, with a digest of the places that fixed patterns give."""
    docs = read_table(spark, sf_dir, "documents")
    ratio = secret_scan.train_ratio(docs)
    found = secret_scan.find_secrets(docs, ratio, least=secret_scan.fit_least(docs, ratio))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind):
        return lambda s: s["kind"] == kind

    counts = [F.size(F.filter("spans", of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest embeddings by Euclidean distance of every one whose id is divisible by 100."""
    rows = read_table(spark, sf_dir, "embeddings")
    return nearest.nearest(rows.where("vec_id % 100 = 0"), rows)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    found = wrappers.extract_text(read_table(spark, sf_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and the rank of the quarter drawn by that."""
    found = importance.resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding after three rounds of k-means."""
    return centroids.cluster_vectors(read_table(spark, sf_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents into a new keyed store and read every document back by its key."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    folder = f"{job_dir(spark, 'token_ids', sf_dir)}/{uuid.uuid4().hex}"
    store = token_store.write_tokens(docs, folder, tokenizer_path(WORD_TOKENIZER_FILE))
    return store.read(docs).select(F.col("id").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
