"""From raw documents to token ids: the stages that clean, deduplicate and encode a training corpus.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents it keeps, with the same columns;
the last returns their tokens. ``source_dir`` holds the labels to learn from and the benchmark to keep out.
A doc_id stands for one document. Documents without one cannot be referred to and go in the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, fertility
from ledgerline.llm.benchmark_leaks import LEAST_WORDS, benchmark_leaks
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.quality_model import keep_good
from ledgerline.llm.queries import table, tokenizer_file
from ledgerline.plans.stored import stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs.where("doc_id IS NOT NULL"), table(spark, source_dir, "labels"))


def keep_by_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop very short or repetitive documents, and those that a public vocabulary fits badly."""
    return _without(docs, fertility.judge_texts(docs, tokenizer_file("piece_bpe_32k.model")).where("NOT kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of equal rows."""
    return _without(docs, near_duplicates(docs).where("NOT kept")).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items, but for items so short that any text may hold them by chance."""
    return _without(docs, benchmark_leaks(docs, table(spark, source_dir, "benchmark")).where(F.col("n_words") >= LEAST_WORDS))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text decoded from them."""
    outputs = ("n_tokens", "token_ids", "ids_sha256", "decoded_sha256")
    return byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"), outputs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each stage starts from the stored rows of the one before."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
