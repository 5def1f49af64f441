"""From raw documents to token ids for training, in five stages.

Each stage takes a session, the documents that the stage before it kept, and
the folder of the stored tables, and returns the documents that go on. The last
one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.llm.bpe import encode_and_decode
from tambo.llm.mixing import mix_sources
from tambo.llm.near_duplicates import without_near_duplicates
from tambo.llm.passages import repeated_passages, without_passages
from tambo.llm.quality_model import of_good_quality
from tambo.llm.queries import documents, labels_of, tokenizer_file
from tambo.llm.store import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return of_good_quality(docs, labels_of(spark, sf_dir))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long passages that an earlier one has too."""
    cut = without_passages(docs, repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A shuffled corpus with every source at an equal share of the text; documents repeat or go by chance."""
    return mix_sources(docs, copy_column=None)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    coded = encode_and_decode(docs, tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", balance_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is a table that the next one reads."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
