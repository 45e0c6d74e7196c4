"""Each operator over the whole tables of one folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from pagetally.llm import chat, divergence, language_model, lines, mixing, neighbours, packing, products, quality, resampling, sharding, simhash, tokenfiles
from pagetally.llm.scratch import written
from pagetally.llm.words import id_remainder, word_count
from pagetally.session import new_scratch_path


#: Documents that score less are rejected.
LEAST_QUALITY = 0.3


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and component of near copies of every document."""
    return simhash.near_duplicates(documents(spark, sf_dir))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document stands in training sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, sf_dir), tokenizer_path())


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the lines whose template recurs across documents, and how many those were."""
    return lines.drop_recurring_lines(documents(spark, sf_dir)).select("doc_id", "text", "dropped_lines")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes token files of all documents and returns what they hold: places, lengths and checksums."""
    path = new_scratch_path(spark, "tokens")
    tokenfiles.write_token_files(documents(spark, sf_dir), path, tokenizer_path())
    read = tokenfiles.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of every document under a model of nine tenths of them; the rest is held out."""
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    scores = language_model.score_texts(documents(spark, sf_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five largest integer products of every fiftieth vector with all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return products.top_products(vectors, F.col("vec_id") % 50 == 0, k=5, scale=256)


def quality_classifier(docs: DataFrame, labels: DataFrame) -> quality.Classifier:
    """A classifier of the labelled documents, but for a fifth of them that is held out."""
    marks = labels.select(F.col("doc_id").alias("marked"), F.col("quality").alias("label"))
    known = docs.where(id_remainder(F.col("doc_id"), 5) != 0).select("doc_id", "text")
    return quality.train(known.join(marks, F.col("doc_id") == F.col("marked")).select("doc_id", "text", "label"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is a good one, and whether it passes."""
    docs = documents(spark, sf_dir)
    scored = quality.score(docs, quality_classifier(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scored.select("doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken of every document by a mix that weighs the sources 5, 2, 1 in turn."""
    return mixing.mix_sources(documents(spark, sf_dir), word_count(F.col("text"))).drop("source")


def byte_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document in 40 shards of nearly equal bytes."""
    rows = sharding.shard_documents(documents(spark, sf_dir), shards=40)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distance of the sources of each language by their words, and the ten words that most set each source apart."""
    return divergence.audit_sources(documents(spark, sf_dir))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twentieth of all documents drawn for their likeness to the benchmark texts, ranked, and the scores of the others."""
    target = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return resampling.resample(documents(spark, sf_dir), target, percent=5).select("doc_id", "n_features", "weight", "score", "rank")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Formats conversations, then sums up per conversation what the written windows hold: its turns and the texts to learn from."""
    windows = chat.read_windows(written(chat.format_conversations(turns), "chat"))
    parts = windows.select(
        "conv_id",
        F.struct(
            "window",
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
            F.array_join("targets", "").alias("targets"),
        ).alias("part"),
        F.size("turns").alias("n_turns"), F.length("text").alias("chars"),
    )
    gathered = parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts"))
    turns_text, targets = F.array_join("parts.turns", ""), F.array_join("parts.targets", "")
    return gathered.select(
        "conv_id", "n_turns", F.sha2(turns_text.cast("binary"), 256).alias("turns_sha256"), F.length(targets).cast("long").alias("loss_chars"),
        F.sha2(targets.cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )
