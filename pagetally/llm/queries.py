"""Each operator over the tables of a folder, reduced to ids, counts and digests.

``tables`` is a folder with one Parquet table per name. Tokenizer files come from the
folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.llm import decontaminate, language_model, licences, parity_join, pieces, quality, repeats, repetition, shallot, token_records, warc
from pagetally.session import run_folder


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: number and digest of its SentencePiece ids, digest of the decoded text."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    encoded = pieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    ids = F.array_join(F.col("pieces.ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(F.col("pieces.decoded"), 256).alias("decoded_sha256"),
    )


def token_record_files(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, from its record: place of its ids among all ids, their number and checksum."""
    folder = run_folder(spark, "token-records")
    docs = table(spark, tables, "documents")
    token_records.write_token_records(docs, folder, tokenizer_file("byte_bpe_50k.json"))
    return token_records.read_token_records(spark, folder).select(
        "doc_id",
        "start",
        F.expr("length(tokens) div 4").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words, words in benchmark passages, and the benchmark items they come from."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, table(spark, tables, "benchmark"))
    items = F.col("passages.items")
    return found.select(
        "doc_id",
        "passages.n_words",
        "passages.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("passages.n_hit") > 0).alias("contaminated"),
    )


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Per page, from its archive record: payload size and digest, and the page that holds the payload."""
    files = warc.write_archives(table(spark, tables, "pages"), run_folder(spark, "archives"))
    records = warc.read_archives(spark, files, keep_payload=False)
    page = lambda c: F.nullif(F.replace(F.col(c), F.lit("urn:page:"), F.lit("")), F.lit("")).cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "valid",
    )


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: distinct three-word shingles and the smallest doc_id reachable over 90 % similar sets."""
    found = parity_join.similar_groups(table(spark, tables, "documents"), width=3, percent=90)
    return found.withColumnRenamed("component", "component_id")


def repetition_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: counts behind the rules on repeated text, and whether it is kept."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return repetition.judge_repetition(docs).select("doc_id", "rules.*")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: quality score, the decision at 0.3, and whether the model could learn from it."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    model = quality.train_quality(docs, table(spark, tables, "labels"))
    scored = quality.score_quality(docs, model, result="score")
    return scored.select(
        "doc_id",
        quality.held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: log10 probability by word counts and by the recurrent model."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    apart = F.coalesce(remainder == 1, F.lit(False))
    found = language_model.score_texts(table(spark, tables, "documents"), ~apart)
    return found.select("doc_id", apart.alias("held_out"), *found.columns[1:])


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Every line of a document that is a licence notice, with the licence it names."""
    return licences.find_notices(table(spark, tables, "documents"))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Per vector: its cluster of eight, squared distance to the centroid, and the sums of these distances."""
    found, centroids = shallot.cluster_vectors(table(spark, tables, "embeddings"))
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    sums = {r["cluster"]: r["s"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    rows = [(i, sums.get(i, 0), sum(sums.values()), name) for i, name in enumerate(names)]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its bytes, those in passages of 400 bytes that occur again, and a digest of the rest."""
    found = repeats.remove_repeats(table(spark, tables, "documents").select("doc_id", "text"))
    counts = [f"repeats.{c}" for c in ("n_bytes", "n_removed", "n_spans")]
    return found.select("doc_id", *counts, F.sha2("repeats.kept", 256).alias("kept_sha256"))
