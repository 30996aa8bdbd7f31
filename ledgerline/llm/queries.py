"""Training-data jobs over a folder of Parquet tables, each taking ``(spark, source_dir)``.

The tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import byte_bpe, fertility, filter_audit, jaccard_groups, licences, quality_model, target_resampling, token_store, url_rules
from ledgerline.llm import near_duplicates as copies
from ledgerline.llm import toxicity as toxicity_model
from ledgerline.session import storage_root

# Host, path and verdict of the rules that pages are judged by.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

END_OF_TEXT = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the rules for its host and path."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, source_dir, "pages").select("page_id", "url"), rules).drop("url")


def stored_token_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokenise all documents into a new token store and list what is read back from it."""
    path = f"{storage_root(spark)}/tokens"
    token_store.write_tokens(table(spark, source_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)
    return token_store.read_documents(spark, path)


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of the ids of all documents and of the bytes decoded from them."""
    return byte_bpe.encode_texts(
        table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
        outputs=("n_tokens", "ids_sha256", "decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    return toxicity_model.toxicity(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled ones."""
    return quality_model.quality(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts, repeats and vocabulary fit of each document, and whether it is kept."""
    return fertility.judge_texts(table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which one of it is kept."""
    return copies.near_duplicates(table(spark, source_dir, "documents"), percent=85)


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence notices in each document."""
    return licences.licence_notices(table(spark, source_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarter of all longer documents drawn for their likeness to the benchmark texts, ranked."""
    return target_resampling.resample(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def nearly_equal_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of nearly equal texts that each document belongs to."""
    return jaccard_groups.jaccard_groups(table(spark, source_dir, "documents"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each text filter removes per source, in every order of the filters."""
    return filter_audit.audit_filters(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
