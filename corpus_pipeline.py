"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every stage except the last
preserves the input columns. Empty input produces empty output at every stage.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.corpus import read_corpus_table
from vitrine.llm.decontamination import drop_contaminated
from vitrine.llm.jaccard import drop_near_duplicates
from vitrine.llm.line_chunks import apply_chunk_dedup
from vitrine.llm.packing import (
    tokenize_into_segments,
    assign_length_buckets,
    write_buckets,
)
from vitrine.llm.queries import (
    build_packing_manifest,
    train_quality_model,
    load_word_vocabulary,
)
from vitrine.scratch import store
from vitrine.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a quality classifier trained on the corpus labels. Null text is treated as empty."""
    return train_quality_model(spark, sf_dir).accepted(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks and drop rows that become empty. Null and empty input texts are unchanged."""
    return apply_chunk_dedup(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group. Rows with no words or a null ID are all kept."""
    return drop_near_duplicates(docs, width=5, percent=75)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item, regardless of ID. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token segment with its assigned sequence. Null or empty text yields only the EOS token."""
    return build_packing_manifest(docs, load_word_vocabulary())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def build_cleaned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage before packing, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    _, last_stage = STAGES[-1]
    return last_stage(spark, build_cleaned_documents(spark, sf_dir), sf_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write its token ids in buckets of equal length."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--tokenizers", help="folder with word_bpe_49k.json (default: $TOKENIZER_DIR)"
    )
    args = parser.parse_args(argv)
    vocabulary = load_word_vocabulary(args.tokenizers)
    segments_df = tokenize_into_segments(
        build_cleaned_documents(build_session(), args.corpus), vocabulary
    )
    write_buckets(assign_length_buckets(segments_df), args.output)


if __name__ == "__main__":
    main()
