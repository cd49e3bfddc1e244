"""Queries that run each operator with production settings on the full tables of a corpus directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2
from vitrine.llm.corpus import in_fold, read_corpus_table
from vitrine.llm.decontamination import contamination_report
from vitrine.llm.impact_search import quantise_vector, top_inner_products
from vitrine.llm.jaccard import JaccardJoin
from vitrine.llm.languages import LanguageIdentifier
from vitrine.llm.licences import licence_report
from vitrine.llm.line_chunks import remove_duplicate_chunks
from vitrine.llm.packing import (
    Vocabulary,
    tokenize_into_segments,
    assign_length_buckets,
)
from vitrine.llm.quality import QualityModel
from vitrine.llm.substrings import remove_repeated_passages

# Folds held out of classifier training, as (fold, number of folds).
QUALITY_HOLDOUT = (1, 3)
LANGUAGE_HOLDOUT = (2, 4)


def train_quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents outside ``QUALITY_HOLDOUT``."""
    labels = read_corpus_table(spark, corpus_dir, "labels").filter(
        ~in_fold(*QUALITY_HOLDOUT)
    )
    return QualityModel.fit(_read_documents(spark, corpus_dir), labels)


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary(path, end_id=2, by_word=True)


def build_packing_manifest(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each segment's placement in sequences of up to 4096 tokens, with the CRC-32 of its token ids."""
    segments = tokenize_into_segments(docs, vocabulary, longest=4096)
    return assign_length_buckets(
        segments.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def quality_classifier(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score the quality of every document and flag those held out of training."""
    scores = train_quality_model(spark, corpus_dir).scores(
        _read_documents(spark, corpus_dir)
    )
    return scores.select(
        "doc_id", in_fold(*QUALITY_HOLDOUT).alias("held_out"), "score", "predicted"
    )


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove from each document the line chunks that occur earlier in the corpus."""
    return remove_duplicate_chunks(_read_documents(spark, corpus_dir))


def licence_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect known licence texts and notices in every document."""
    return licence_report(_read_documents(spark, corpus_dir))


def jaccard_join(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return JaccardJoin(_read_documents(spark, corpus_dir), width=5, percent=75).groups()


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, corpus_dir), window=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def top_k_search(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top five neighbours, by integer inner product, of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, corpus_dir, "embeddings").select(
        "vec_id", quantise_vector("embedding").alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def decontamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, verbatim or with different numbers, names and units."""
    return contamination_report(
        _read_documents(spark, corpus_dir),
        read_corpus_table(spark, corpus_dir, "benchmark"),
    )


def packing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Split all documents into sequences whose lengths are powers of two."""
    return build_packing_manifest(
        _read_documents(spark, corpus_dir), load_word_vocabulary()
    )


def language_id(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the language of every document and flag those whose ``lang`` was held out of training."""
    docs = _read_documents(spark, corpus_dir)
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_corpus_table(spark, corpus_dir, "documents")
