"""Jobs over the tables of a corpus folder: each takes (spark, folder).

Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR
names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .centroids import cluster_vectors
from .decontamination import find_leaks
from .filter_audit import filter_interactions
from .languages import identify, language_profiles
from .masked_lm import score, train
from .near_copies import near_copy_groups
from .near_vectors import near_vector_groups
from .outliers import quality
from .packing import pack_sequences
from .sharding import shard_by_size
from .substrings import remove_repeated_passages
from .suffixes import remove_repeated_bytes
from .token_files import read_token_files, write_token_files


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the words that 13-word passages of earlier documents cover."""
    docs = remove_repeated_passages(documents(spark, folder).select("doc_id", "text"))
    return docs.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages that training documents hold, changed words allowed."""
    return find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, similar ones together."""
    return shard_by_size(documents(spark, folder), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Masked pseudo-log-likelihood of every document under a model trained on all."""
    docs = documents(spark, folder).select("doc_id", "text")
    return score(docs, train(docs))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the ids is held out from learning."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = identify(docs, language_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether the quality rules keep it."""
    return quality(documents(spark, folder)).drop("text_hash")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_sequences(documents(spark, folder), tokenizer("byte_bpe_50k.json"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in token files written and read back."""
    files = f"{checkpoint_dir(spark).rstrip('/')}/tokens/{uuid.uuid4().hex}"
    write_token_files(documents(spark, folder), files, tokenizer("word_bpe_49k.json"), end=1)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the bytes that 50-byte strings of earlier documents cover."""
    docs = remove_repeated_bytes(documents(spark, folder).select("doc_id", "text"))
    return docs.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word shingle sets are at least 85 % alike."""
    return near_copy_groups(documents(spark, folder), width=4, percent=85)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more; the least id of each is kept."""
    groups = near_vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"), cosine=0.95)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in one of 16 clusters, after three rounds."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), clusters=16, rounds=3)
    components = F.concat_ws(",", F.transform("centroid", lambda x: x.cast("string")))
    return found.withColumn("centroid_sha256", F.sha2(components, 256)).drop("centroid")


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove, by language, in every order of them."""
    return filter_interactions(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
