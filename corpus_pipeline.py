"""From raw documents to training sequences, in five stages.

Every stage takes all the documents that the one before it kept; its result
is written as Parquet and read again. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.llm.mixing import draw_mix, word_count
from civicgrid.llm.packing import pack_documents
from civicgrid.llm.queries import drop_toxic
from civicgrid.llm.simhash import drop_near_duplicates
from civicgrid.llm.surrogates import replace_personal_data, session_key
from civicgrid.session import write_table


def toxicity(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out toxic documents, judged by the labels in ``root``."""
    return drop_toxic(spark, docs, root)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by surrogates, under the session's secret key."""
    return replace_personal_data(docs, session_key(spark)).withColumn("n_chars", F.char_length("text").cast("long"))


def mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take every source by its weight; documents may be left out or taken twice."""
    return draw_mix(docs, word_count(F.col("text")))


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training sequences of 2048 tokens, a row per piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, root), f"stage-{name}")
    return docs
