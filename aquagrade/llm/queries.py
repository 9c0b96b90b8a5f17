"""Predefined corpus queries over a directory of Parquet tables, each called with (spark, data_dir)."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquagrade.llm.chat import concat_examples, extract_loss_texts, parse_turns
from aquagrade.llm.exact_dedup import mark_duplicates
from aquagrade.llm.frames import let, with_struct_fields
from aquagrade.llm.html_extraction import extract_main_text
from aquagrade.llm.identifiers import IDENTIFIER_KINDS
from aquagrade.llm.jaccard_join import mark_near_duplicates
from aquagrade.llm.line_dedup import remove_aligned_blocks
from aquagrade.llm.mixing import Source, plan_mix
from aquagrade.llm.piece_vocabulary import load_vocabulary
from aquagrade.llm.pieces import encode_documents
from aquagrade.llm.quality_classifier import fit_quality_model, score_quality
from aquagrade.llm.quality_rules import apply_quality_rules, fit_language_references
from aquagrade.llm.rule_ensemble import RuleEnsemble
from aquagrade.llm.sanitising import sanitise
from aquagrade.sources.tables import read_table


def aligned_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that also appear in an earlier document."""
    deduped_df = remove_aligned_blocks(read_table(spark, data_dir, "documents"))
    return deduped_df.select("doc_id", "text", "removed_lines", "source_ids")


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded_df = encode_documents(
        read_table(spark, data_dir, "documents"),
        load_vocabulary(model_path),
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of the identifier spans, and all redacted spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    marked_df = mark_near_duplicates(
        read_table(spark, data_dir, "documents"), n_words=3, percent=90
    )
    return marked_df.select("doc_id", "n_shingles", "component_id")


def is_held_out() -> Column:
    """A fifth of the ids, and the null id: their labels are never learned from."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True)
    )


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on labelled documents outside the holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"),
        quality_model(spark, data_dir),
        threshold=0.3,
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def chat_digests(examples: DataFrame) -> DataFrame:
    """Compute counts and digests per conversation using only its examples' formatted text and loss mask."""

    def summarise_example(turns: Column) -> Column:
        lines = F.transform(
            turns, lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
        )
        return F.struct(
            F.size(turns).cast("long").alias("n_turns"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            F.array_join(lines, "").alias("turns_text"),
            F.array_join(
                extract_loss_texts(F.col("formatted"), F.col("loss_spans")), ""
            ).alias("loss_text"),
        )

    summaries_df = with_struct_fields(
        examples, let(parse_turns(F.col("formatted")), summarise_example)
    )
    return concat_examples(
        summaries_df,
        ["n_turns", "formatted_chars", "n_tokens"],
        ["turns_text", "loss_text"],
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("turns_text", 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_tokens",
    )


def alternating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign weights to the sources in order, cycling through 1, 2, 3."""
    return dict(zip(sources, cycle((1, 2, 3))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix using `alternating_weights`."""
    plan_df = plan_mix(
        read_table(spark, data_dir, "documents"),
        alternating_weights,
        total_share=1.0,
        max_copies=3,
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace differences."""
    marked_df = mark_duplicates(read_table(spark, data_dir, "documents"))
    return marked_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "text_digest AS text_sha256"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from the corpus-fitted language references, and filter result."""
    docs = read_table(spark, data_dir, "documents")
    return apply_quality_rules(
        docs.select("doc_id", "text"), fit_language_references(docs)
    ).drop("text")
