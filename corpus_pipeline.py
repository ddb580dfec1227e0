"""From raw documents to packed training sequences, one stored stage after another.

Documents of poor quality go, one document of each group of near-duplicates stays, personal data becomes pseudonyms, and
what is left is tokenised and packed. Every stage takes what the one before it kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus
from panelcast.llm.packing import pack_documents
from panelcast.llm.pseudonyms import pseudonymise
from panelcast.llm.quality import fit_quality, keep_good
from panelcast.llm.simhash import one_per_group
from panelcast.llm.tokens import tokenizer_file
from panelcast.session import checkpoint_root


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a classifier fitted on the labelled ones finds good."""
    return keep_good(docs, fit_quality(read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least doc_id of each group of near-duplicates."""
    return one_per_group(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with linked pseudonyms for personal data; n_chars follows the new text."""
    return pseudonymise(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of fixed length."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored and read again."""
    docs, folder = read_corpus(spark, sf_dir, "documents"), f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
