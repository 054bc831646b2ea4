"""From raw documents to token ids: the stages of a training corpus.

Each stage works on all documents that the stage before kept, and its result is written
to the session's shared folder before the next one reads it, so a lost executor never
sets the pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.llm.decontaminate import find_passages
from pagetally.llm.frames import unused_name
from pagetally.llm.parity_join import without_copies
from pagetally.llm.pieces import encode_pieces
from pagetally.llm.quality import score_quality, train_quality
from pagetally.llm.queries import table, tokenizer_file
from pagetally.llm.repetition import judge_repetition
from pagetally.session import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier scores below 0.3."""
    score = unused_name(docs, "score")
    model = train_quality(docs, table(spark, sf_dir, "labels"))
    return score_quality(docs, model, result=score).where(F.col(score) >= 0.3).drop(score)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are very short or mostly repeat themselves."""
    rules = unused_name(docs, "rules")
    return judge_repetition(docs, result=rules).where(f"{rules}.kept").drop(rules)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return without_copies(docs, width=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten or more consecutive words of a benchmark item."""
    found = unused_name(docs, "passages")
    hits = find_passages(docs, table(spark, sf_dir, "benchmark"), result=found)
    return hits.where(f"{found}.n_hit = 0").drop(found)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document that is left."""
    encoded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), result="pieces", remembered=120_000)
    return encoded.select("doc_id", "source", "lang", F.col("pieces.ids").alias("ids"), F.size("pieces.ids").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
