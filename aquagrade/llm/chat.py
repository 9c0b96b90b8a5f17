"""Chat formatting with typed content parts, using only built-in DataFrame functions.

Each turn is rendered as `<turn><role>user</role>...</turn>` plus a newline. Its parts are newline-separated: text is
written inline, and attachments become numbered placeholders such as `<image 2>`. Anything resembling one of these tags
in a text or role is escaped with a backslash after the `<`. This prevents tag injection, and `unescape` restores the
original exactly.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquagrade.llm.frames import let, word_count
from aquagrade.operators.reshape import BROADCAST_ROWS
from aquagrade.runtime import checkpoint_dataframe

PART_TYPE = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"
TURN_START = "<turn><role>"
ROLE_END = "</role>"
TURN_END = "</turn>\n"
_TAG_NAME_LOOKAHEAD = r"(?=\\*+/?(?:turn|role|image|audio|document)[ >])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, "<" + _TAG_NAME_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + _TAG_NAME_LOOKAHEAD, "<")


def text_parts(text: Column) -> Column:
    """Wrap plain text in a single-element parts array."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_TYPE))


@dataclass(frozen=True)
class PartVisitor:
    """Defines how each part type is rendered and how many tokens it expands to.

    Adjust the rates or override a `visit_` method to support another model. A missing or non-positive size counts
    as one patch, second or page. Text token counts default to word counts because the JVM has no tokenizer.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    count_text_tokens: Callable[[Column], Column] = word_count

    def visit(self, part: Column) -> Column:
        """Return a struct (kind, text, uri, n_tokens). Unknown types are documents if they have a uri, else text."""
        return (
            F.when(part.type == "text", self.visit_text(part))
            .when(part.type == "image", self.visit_image(part))
            .when(part.type == "audio", self.visit_audio(part))
            .when(
                (part.type == "document") | part.uri.isNotNull(),
                self.visit_document(part),
            )
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        text = F.coalesce(part.text, F.lit(""))
        return _part_struct(
            "text",
            escape(text),
            F.lit(None).cast("string"),
            self.count_text_tokens(text),
        )

    def visit_image(self, part: Column) -> Column:
        n_patches = _count_units(part.width / self.patch_pixels) * _count_units(
            part.height / self.patch_pixels
        )
        return _attachment_struct("image", part, n_patches)

    def visit_audio(self, part: Column) -> Column:
        return _attachment_struct(
            "audio", part, _count_units(part.seconds) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        return _attachment_struct(
            "document", part, _count_units(part.pages) * self.tokens_per_page
        )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_example: int = 256,
) -> DataFrame:
    """Format (conv_id, turn, role, parts) rows as (conv_id, example, formatted, loss_spans, attachments, n_tokens).

    `parts` is an array of `PART_TYPE`. loss_spans (start, end) cover the text parts of `trained_role`; attachments
    lists (number, kind, uri, n_tokens, start) in order; n_tokens is the total over all parts. Positions are 0-based
    UTF-8 byte offsets. To bound row size, conversations are split by turn number into examples of
    `turns_per_example` turns, numbered from 0 and formatted in separate tasks. Turns with a null number are assigned
    to a null example.

    Turns are sorted by number (nulls last), then by role and content. Duplicate rows are preserved. A null role,
    text or parts array is rendered as empty, and a null conv_id is treated as a regular key. Other columns are
    dropped. Empty input produces an empty result.
    """
    example = F.floor(F.col("turn") / turns_per_example)
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    df = turns.select(
        "conv_id", example.alias("example"), "turn", role.alias("role"), "parts"
    )
    example_window = Window.partitionBy("conv_id", "example")
    df = df.withColumn(
        "order",
        F.row_number().over(
            example_window.orderBy(F.asc_nulls_last("turn"), "role", "parts")
        ),
    )
    parts = df.withColumn("n_parts", F.size("parts")).select(
        "*", F.posexplode_outer("parts").alias("place", "part")
    )
    parts = parts.drop("parts").withColumn("part", visitor.visit(F.col("part")))

    running_window = example_window.orderBy("order", "place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_text = F.col("part.kind") == "text"
    placeholder = F.concat(
        F.lit("<"), "part.kind", F.lit(" "), F.col("number").cast("string"), F.lit(">")
    )
    header = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END))
    parts = parts.withColumn(
        "number", F.count_if(~is_text).over(running_window)
    ).withColumns(
        {
            "before": F.when(F.col("place") > 0, "\n").otherwise(header),
            "content": F.when(is_text, F.col("part.text")).otherwise(placeholder),
            "after": F.when(F.col("place") < F.col("n_parts") - 1, "").otherwise(
                TURN_END
            ),
        }
    )
    prefix_len, content_len, suffix_len = (
        F.octet_length(name) for name in ("before", "content", "after")
    )
    parts = parts.withColumn(
        "end",
        F.sum(prefix_len + content_len + suffix_len).over(running_window) - suffix_len,
    )
    parts = parts.withColumn("start", F.col("end") - content_len)

    def collect_sorted(entry: Column) -> Column:
        return F.sort_array(F.collect_list(entry))

    rendered_part = F.struct(
        "start", F.concat("before", "content", "after").alias("text")
    )
    attachment = F.struct("number", "part.kind", "part.uri", "part.n_tokens", "start")
    return parts.groupBy("conv_id", "example").agg(
        F.array_join(collect_sorted(rendered_part).text, "").alias("formatted"),
        collect_sorted(
            F.when(is_text & (F.col("role") == trained_role), F.struct("start", "end"))
        ).alias("loss_spans"),
        collect_sorted(F.when(~is_text, attachment)).alias("attachments"),
        F.sum("part.n_tokens").alias("n_tokens"),
    )


def concat_examples(
    examples: DataFrame, count_cols: Sequence[str], text_cols: Sequence[str]
) -> DataFrame:
    """Merge examples into one row per conv_id, summing `count_cols` and concatenating `text_cols` in order.

    Only conversations that were split are aggregated. Their concatenated text must fit in a single row.
    """
    ids = checkpoint_dataframe(
        examples.filter("example IS DISTINCT FROM 0")
        .selectExpr("conv_id AS cut_id")
        .distinct()
    )
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
    is_split = F.col("conv_id").eqNullSafe(F.col("cut_id"))
    sorted_examples = F.sort_array(
        F.collect_list(F.struct(F.isnull("example"), "example", *text_cols))
    )
    agg_exprs = [
        *map(F.sum, count_cols),
        *(F.array_join(sorted_examples[name], "") for name in text_cols),
    ]
    merged_df = (
        examples.join(ids, is_split, "left_semi").groupBy("conv_id").agg(*agg_exprs)
    )
    return (
        examples.join(ids, is_split, "left_anti")
        .select("conv_id", *count_cols, *text_cols)
        .union(merged_df)
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into unescaped (role, text) turns, leaving placeholders in the text."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring(
            F.substring_index(turn, ROLE_END, 1), len(TURN_START) + 1, F.length(turn)
        )
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, ROLE_END, -1)).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each span in the loss mask."""

    def extract_spans(encoded: Column) -> Column:
        spans = F.transform(
            loss_spans,
            lambda span: F.substring(encoded, span.start + 1, span.end - span.start),
        )
        return F.transform(spans, lambda span: unescape(span.cast("string")))

    return let(formatted.cast("binary"), extract_spans)


def _count_units(amount: Column) -> Column:
    return F.when(amount.between(1, 2**31), F.ceil(amount)).otherwise(1)


def _part_struct(kind: str, text: Column, uri: Column, n_tokens: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        text.alias("text"),
        uri.alias("uri"),
        n_tokens.cast("long").alias("n_tokens"),
    )


def _attachment_struct(kind: str, part: Column, n_tokens: Column) -> Column:
    return _part_struct(kind, F.lit(None).cast("string"), part.uri, n_tokens)
