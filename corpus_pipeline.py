"""From raw documents to a deduplicated, mixed and tokenized training corpus.

Each stage takes (spark, docs, root), where `root` holds the tables, and returns
a DataFrame; what one stage keeps is written as Parquet and is the next one's
`docs`. All stages but the last keep the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oodscope.config import run_folder
from oodscope.llm.language_id import keep_identified
from oodscope.llm.mixing import take
from oodscope.llm.sentencepiece_stream import encode_and_decode
from oodscope.llm.simhash import keep_one_of_each_group
from oodscope.llm.toxicity import keep_clean


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier chain, fitted on the labels, doesn't find toxic."""
    return keep_clean(docs, spark.read.parquet(f"{root}/labels.parquet"))


def remove_unidentified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are clearly in one of the corpus's languages."""
    return keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the sources' target weights ask for."""
    return take(docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """SentencePiece ids of each document, with the text decoded from them."""
    return encode_and_decode(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language", remove_unidentified),
    ("near-duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("pieces", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under `root`."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
