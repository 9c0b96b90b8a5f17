"""Read text files as a table of numbered lines, the input format for parsing deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquagrade.operators.reshape import join_lookup
from aquagrade.runtime import checkpoint_dataframe, with_fixed_partitions

_BLOCK_KEY = ["file_path", "block_start"]


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, folder or glob, with their file path and block offset. Raises if the path is missing."""
    return _with_file_metadata(spark.read.text(path, lineSep="\n"))


def stream_text_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream new files in the same format as `read_text_files`. A file is never split across micro-batches."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return _with_file_metadata(
        spark.readStream.options(**options).text(folder, lineSep="\n")
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Return (file_id, line_no, line_text, file_name) from the unshuffled output of the readers above.

    `file_id` is a hash of the file name, so a file's ID and split assignment do not depend on its location.
    File names must therefore be unique. Large files stay divided into blocks: lines are numbered within their
    block and offset by the line counts of the preceding blocks. Only the per-block offsets are checkpointed.
    """
    lines = with_fixed_partitions(text_df).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    block_stats = lines.groupBy(*_BLOCK_KEY).agg(
        F.expr("min(row_id) AS first_id"), F.expr("count(*) AS n")
    )
    file_name = "url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B'))"
    file_window = "OVER (PARTITION BY file_name ORDER BY block_start, file_path)"
    offsets = block_stats.withColumn("file_name", F.expr(file_name)).selectExpr(
        *_BLOCK_KEY,
        "file_name",
        "xxhash64(file_name) AS file_id",
        f"IF(file_path = first(file_path) {file_window}, sum(n) {file_window} - n - first_id + 1,"
        " raise_error(concat('Another delivered file has the same name as ', file_path))) AS offset",
    )
    lines_with_offsets = join_lookup(
        lines, checkpoint_dataframe(offsets), _BLOCK_KEY, salt=F.lit(0)
    )
    return lines_with_offsets.selectExpr(
        "file_id", "row_id + offset AS line_no", "line_text", "file_name"
    )
