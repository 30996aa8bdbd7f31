"""Leaked benchmark items, and all pipeline stages one after another."""

from __future__ import annotations

import random
import re
import string

import numpy as np
import pytest

import corpus_pipeline

PLAIN = str.maketrans(dict.fromkeys(string.punctuation, " ") | dict(zip(string.ascii_uppercase, string.ascii_lowercase, strict=True)))


def test_pipeline(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, small_dir).collect()
    assert 0.3 * docs.count() < len(found) < docs.count()
    assert len({r.doc_id for r in found}) == len({r.ids_sha256 for r in found}) == len(found)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small_dir).count() == 0
