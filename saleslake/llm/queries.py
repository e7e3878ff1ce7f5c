"""Corpus jobs over a folder of tables: ``documents``, ``labels`` and ``pages``.

Each takes the session and the folder and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import (
    boosted_trees,
    exact_dedup,
    licenses,
    merge_dropout,
    mixing,
    ngram_join,
    quality_rules,
    sharding,
    toxicity,
    warc,
    whitening,
    word_lexicon,
)
from saleslake.llm.common import held_out, read_table
from saleslake.session import new_run_folder

SHARDS = tuple(f"shard-{i:03d}" for i in range(128))


def piece_model() -> str:
    """Path of the SentencePiece model: the one of merge type in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = licenses.scan_licenses(read_table(spark, source_dir, "documents"))
    phrases = F.filter("spans", lambda s: s["phrase"])
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda s: s["first_word"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda s: s["first_word"])).alias("last_word"),
        joined(phrases).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return ngram_join.near_duplicates(read_table(spark, source_dir, "documents"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to archives, read them back and describe each record."""
    pages = read_table(spark, source_dir, "pages")
    archives = warc.write_pages(pages, new_run_folder(spark, "warc"))
    key = pages.schema["page_id"].dataType
    return warc.read_pages(archives).select(
        F.col("page_id").cast(key).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(key).alias("refers_to"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which one of its equal texts stays."""
    return exact_dedup.deduplicate(read_table(spark, source_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of every document and whether fixed limits and learned rules keep it."""
    return quality_rules.judge_quality(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document by boosted trees."""
    return boosted_trees.score_quality(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def shard_placement(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place_on_shards(read_table(spark, source_dir, "documents"), "doc_id", SHARDS)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of every document."""
    return mixing.mix_sources(read_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_table(spark, source_dir, "documents")
    score = toxicity.toxicity_model(docs, read_table(spark, source_dir, "labels"))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pieces of every document, and whether they decode to its text."""
    return merge_dropout.encode_pieces(read_table(spark, source_dir, "documents"), piece_model(), verify=True)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable embedding on its 16 leading components, one row per component."""
    rows, fit = whitening.whiten(read_table(spark, source_dir, "embeddings"))
    explained = [] if fit is None else fit.explained.tolist()
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"),
        F.lit(0 if fit is None else fit.vectors).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(0.0 if fit is None else fit.identity_error).alias("identity_error"))


def word_token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's word tokens and of what they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = word_lexicon.encode_words(read_table(spark, source_dir, "documents"), path)
    return word_lexicon.decode_words(encoded, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
