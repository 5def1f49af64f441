"""The operators applied to the stored text tables: each job takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.llm.bpe import encode_and_decode
from tambo.llm.html_text import extract_main_text
from tambo.llm.mixing import mix_sources
from tambo.llm.near_duplicates import near_duplicates
from tambo.llm.passages import repeated_passages
from tambo.llm.quality_model import score_quality
from tambo.llm.quality_rules import clean_lines
from tambo.llm.tokens import token_counts
from tambo.llm.toxicity import score_toxicity
from tambo.llm.vector_search import top_inner_products
from tambo.llm.whitening import whitened_components


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, to plan batches and find texts over the context length."""
    return token_counts(documents(spark, base), tokenizer_file("word_bpe_49k.json"))


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based quality counts and verdict of every document."""
    return clean_lines(documents(spark, base)).drop("clean_text")


def balanced_source_mix(spark: SparkSession, base: str) -> DataFrame:
    """The corpus with every source at an equal share of the text, in random order."""
    return mix_sources(documents(spark, base))


def document_bpe_digests(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to compare encoders."""
    coded = encode_and_decode(documents(spark, base), tokenizer_file("byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def labels_of(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/labels.parquet")


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Learnt quality score of every document, to filter a crawl by."""
    return score_quality(documents(spark, base), labels_of(spark, base))


def document_toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Learnt toxicity score of every document with the spans that cause it."""
    return score_toxicity(documents(spark, base), labels_of(spark, base))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 embeddings with the highest inner product, for every twentieth embedding."""
    return top_inner_products(spark.read.parquet(f"{base}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates(documents(spark, base))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(spark.read.parquet(f"{base}/pages.parquet"))


def document_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Long passages of every document that an earlier document has too."""
    return repeated_passages(documents(spark, base))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, to compare vectors without a few directions ruling."""
    return whitened_components(spark.read.parquet(f"{base}/embeddings.parquet"))
