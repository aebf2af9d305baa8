"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    byte_pairs,
    decontamination,
    divergence,
    exact_dedup,
    hard_negatives,
    html_text,
    language,
    personal_data,
    quality,
    repeated_passages,
    sharding,
    simhash,
)

#: Shards that documents are spread over.
SHARDS = 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a folder, stored as one Parquet file or a folder of them."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the item, its edits and its place."""
    return decontamination.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark")).withColumnRenamed(
        "item", "item_id"
    )


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    ranks = byte_pairs.read_ranks(rank_file or byte_pairs.default_rank_file())
    documents = table(spark, folder, "documents").select("doc_id", "text")
    rows = byte_pairs.encode_texts(documents, ranks, decoded=True, drop=["text"])
    return rows.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of personal data per document, the places of all spans, and a digest of the basic ones."""
    rows = personal_data.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"), drop=["text"])
    basic = personal_data.KINDS[:4]

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return rows.select(
        "doc_id",
        *map(count, basic),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document of its group of near copies."""
    return simhash.group_near_copies(table(spark, folder, "documents"))


def copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    return exact_dedup.find_copies(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, checksum, shard and place in the shard."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.place_rows(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language and whether it was held out from learning."""
    documents = table(spark, folder, "documents")
    model = language.fit_on_documents(documents)
    rows = documents.select("doc_id", "text", language.held_out("doc_id").alias("held_out"))
    return language.identify_languages(rows, model, drop=["text"])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length."""
    rows = html_text.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return rows.withColumn("n_chars", F.length("text").cast("bigint"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and whether it is good enough to keep."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return quality.score_quality(documents, quality.fit_quality(documents), drop=["text"])


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the word use of each language's sources differs from each other and from the language."""
    return divergence.audit_sources(table(spark, folder, "documents")).withColumnRenamed("language", "lang")


def hard_negatives_of_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh is given its neighbouring label first."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, folder, "embeddings").withColumn("label", label)
    return hard_negatives.mine_hard_negatives(vectors, lambda key: key % 100 == 0)


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, how many of them repeat passages of earlier documents, and a digest of the rest."""
    rows = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
