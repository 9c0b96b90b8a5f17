"""Apply one corpus operator to a Parquet table, and write the result as a new Parquet table."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquagrade.llm.chat import format_conversations, text_parts
from aquagrade.llm.exact_dedup import drop_copies
from aquagrade.llm.frames import apply_preserving_columns
from aquagrade.llm.html_extraction import extract_main_text
from aquagrade.llm.jaccard_join import drop_near_copies
from aquagrade.llm.line_dedup import MIN_BLOCK_CHARS, remove_aligned_blocks
from aquagrade.llm.mixing import mix_sources
from aquagrade.llm.piece_vocabulary import load_vocabulary
from aquagrade.llm.pieces import decode_documents, encode_documents
from aquagrade.llm.quality_classifier import drop_low_quality, fit_quality_model
from aquagrade.llm.quality_rules import apply_quality_rules, fit_language_references
from aquagrade.llm.sanitising import sanitise
from aquagrade.runtime import SESSION_SETTINGS


def _extract_documents(pages: DataFrame) -> DataFrame:
    host = F.try_parse_url("url", F.lit("HOST"))
    return extract_main_text(pages).select(
        F.col("page_id").alias("doc_id"), "text", host.alias("source"), "url"
    )


def _filter_by_rules(docs: DataFrame) -> DataFrame:
    references = fit_language_references(
        docs
        if "lang" in docs.columns
        else docs.selectExpr("text", "string(NULL) AS lang")
    )
    return apply_preserving_columns(
        docs, ["text"], lambda df: apply_quality_rules(df, references).filter("kept")
    )


def _filter_by_classifier(docs: DataFrame, labels: str, threshold: float) -> DataFrame:
    return drop_low_quality(
        docs, fit_quality_model(docs, docs.sparkSession.read.parquet(labels)), threshold
    )


def _mix(docs: DataFrame, weights: Sequence[tuple[str, float]], **options) -> DataFrame:
    return mix_sources(docs, dict(weights), **options)


def _format(turns: DataFrame) -> DataFrame:
    if "parts" not in turns.columns:
        turns = turns.withColumn("parts", text_parts(F.col("text")))
    return format_conversations(turns)


def _encode(docs: DataFrame, model: str | None) -> DataFrame:
    return encode_documents(docs, load_vocabulary(model))


def _decode(encoded: DataFrame, model: str | None) -> DataFrame:
    return decode_documents(encoded, load_vocabulary(model))


def source_weight(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aquagrade.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, operator: Callable[..., DataFrame], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("source", help="the Parquet table to read")
        subparser.add_argument("target", help="where to write; it must not exist yet")
        subparser.set_defaults(operator=operator)
        return subparser

    add_command(
        "extract",
        _extract_documents,
        "turn pages into documents, with the host as source",
    )
    add_command(
        "rules",
        _filter_by_rules,
        "keep the documents that read like prose of the corpus's languages",
    )
    classify = add_command(
        "classify",
        _filter_by_classifier,
        "learn quality from labels, and keep the documents that pass",
    )
    classify.add_argument(
        "--labels", required=True, help="a Parquet table of doc_id and quality, 0 or 1"
    )
    classify.add_argument(
        "--threshold", type=float, default=0.3, help="the lowest score that passes"
    )
    add_command(
        "sanitise", sanitise, "mask personal data and the terms that give it away"
    )
    add_command(
        "exact",
        drop_copies,
        "keep one of the texts that are equal apart from white space",
    )
    near = add_command(
        "near", drop_near_copies, "keep one document of each group of near copies"
    )
    near.add_argument("--n-words", type=int, default=5, help="words per shingle")
    near.add_argument(
        "--percent",
        type=int,
        default=80,
        help="the Jaccard similarity from which documents link",
    )
    lines = add_command(
        "lines",
        remove_aligned_blocks,
        "cut the blocks of lines that an earlier document has",
    )
    lines.add_argument(
        "--min-block-chars",
        type=int,
        default=MIN_BLOCK_CHARS,
        help="least overlap of an aligned pair",
    )
    mix = add_command(
        "mix",
        _mix,
        "bring sources to target weights; a source without a weight is left out",
    )
    mix.add_argument(
        "--weights",
        type=source_weight,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    mix.add_argument(
        "--total-share",
        type=float,
        default=1.0,
        help="the mix's words as a share of the corpus's",
    )
    mix.add_argument(
        "--max-copies", type=int, default=3, help="how often a document may be taken"
    )
    add_command(
        "chat",
        _format,
        "format turns, given as parts or as plain text, with a loss mask",
    )
    for subparser in (
        add_command("encode", _encode, "turn texts into ids"),
        add_command("decode", _decode, "turn ids into texts"),
    ):
        subparser.add_argument(
            "--model",
            help="a SentencePiece BPE model; by default the one in TOKENIZER_DIR",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    operator, source_path, target_path = (
        options.pop(name) for name in ("operator", "source", "target")
    )
    spark = (
        SparkSession.builder.appName("corpus")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    operator(spark.read.parquet(source_path), **options).write.parquet(target_path)
