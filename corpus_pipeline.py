"""Prepare a training corpus: filter by quality, remove exact and near duplicates, mix sources and tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. Every stage except the last
returns unmodified rows of `docs` and preserves its schema, including any extra columns. Null text is treated as
empty, null IDs sort last, text is never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquagrade.llm.exact_dedup import drop_copies
from aquagrade.llm.jaccard_join import drop_near_copies
from aquagrade.llm.mixing import mix_sources
from aquagrade.llm.piece_vocabulary import load_vocabulary
from aquagrade.llm.pieces import encode_documents
from aquagrade.llm.quality_classifier import drop_low_quality
from aquagrade.llm.queries import alternating_weights, quality_model
from aquagrade.runtime import SESSION_SETTINGS, new_scratch_path
from aquagrade.sources.tables import read_table, materialize_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`.

    Predictions depend only on the text, so duplicate rows get the same result. The score threshold is inclusive.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest document, breaking ties by smallest ID.

    Identical rows collapse to one row. All empty or whitespace-only texts form a single duplicate group.
    """
    return drop_copies(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each connected component at 80% Jaccard similarity of five-word shingles.

    Identical rows collapse to one row. Empty or whitespace-only texts never match and are kept.
    """
    return drop_near_copies(docs, n_words=5, percent=80)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Upsampled rows keep their doc_id.

    Null counts as its own source. Blank texts are dropped, and identical rows get the same sampling decision.
    """
    return mix_sources(docs, alternating_weights)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, including duplicates, into (doc_id, ids, n_tokens). Empty text produces no token IDs."""
    return encode_documents(docs, load_vocabulary()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final output.

    Each stage's output is materialized as Parquet under the stage name in `output_dir`, which defaults to a shared
    scratch directory. The stage output paths must not already exist.
    """
    base_path = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), f"{base_path}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the stages' results")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus")
        .config(map=SESSION_SETTINGS)
        .getOrCreate(),
        args.tables,
        args.output,
    )


if __name__ == "__main__":
    main()
