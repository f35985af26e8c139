"""The text operators over the stored tables: each a function of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.alignment import align_tokens
from clickwise.llm.bpe import decode_tokens, encode_texts
from clickwise.llm.decontamination import find_passages
from clickwise.llm.language import fit_language, identify_language
from clickwise.llm.language_model import score_texts
from clickwise.llm.line_dedup import dedup_lines
from clickwise.llm.quality import fit_quality, quality_rules as judge_quality
from clickwise.llm.sharding import assign_shards
from clickwise.llm.toxicity import fit_toxicity, score_toxicity
from clickwise.llm.web_archive import read_archive, write_archive
from clickwise.session import run_folder


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def remainder(divisor: int) -> Column:
    """Parts the documents by a checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def sharding(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal size."""
    return assign_shards(table(spark, base_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_round_trip(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Each document's token ids, with digests of them and of the bytes that they decode to."""
    ids = F.col("token_ids")
    digests = encoded.select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                             F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"), "token_ids")
    return decode_tokens(digests, ranks).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def byte_bpe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded to tokens and decoded again, as digests."""
    return token_round_trip(encode_texts(table(spark, base_dir, "documents").select("doc_id", "text"))).drop("token_ids")


def subword_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability of every document under a model learned from six sevenths of them."""
    return score_texts(table(spark, base_dir, "documents"), remainder(7) != 2)


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document has."""
    return dedup_lines(table(spark, base_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that have a benchmark passage, with the passages."""
    return find_passages(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is worth keeping."""
    docs = table(spark, base_dir, "documents")
    return judge_quality(docs, fit_quality(docs, table(spark, base_dir, "labels")))


def toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the documents is not learned from."""
    docs = table(spark, base_dir, "documents")
    model = fit_toxicity(docs, table(spark, base_dir, "labels").where(remainder(5) != 0))
    return score_toxicity(docs, model).withColumn("held_out", F.coalesce(remainder(5) == 0, F.lit(False)))


def language_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a fifth of the documents is not learned from."""
    docs = table(spark, base_dir, "documents")
    found = identify_language(docs, fit_language(docs.where(remainder(5) != 0)))
    return found.withColumn("held_out", F.coalesce(remainder(5) == 0, F.lit(False)))


def web_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's size and digest, and which page has the payload."""
    path = f"{run_folder(spark, 'web_archive')}/archive"
    pages = table(spark, base_dir, "pages")
    write_archive(pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload")), path)
    return read_archive(spark, path).select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                            F.col("refers_to").cast("long").alias("refers_to"))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return align_tokens(table(spark, base_dir, "documents"))
