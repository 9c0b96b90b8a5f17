"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aquagrade.functions.literals import quoted
from aquagrade.operators.reshape import BROADCAST_ROWS
from aquagrade.runtime import new_scratch_path
from aquagrade.sources.tables import materialize_parquet

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1
# Approximate number of bytes of an Arrow batch to convert to Python objects at a time.
SLICE_BYTES = 1 << 20


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def valid_utf8_text(name: str = "text") -> Column:
    """Like `text_or_empty`, but replace invalid UTF-8 bytes so that Python can decode the text."""
    return F.make_valid_utf8(text_or_empty(name))


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return F.unhex(F.sha2(text, 256))


def sortable_doc_id() -> Column:
    """Return `doc_id` with null mapped to `MAX_DOC_ID`, so that nulls sort last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def restore_doc_id(sortable_id: Column) -> Column:
    """Invert `sortable_doc_id` by mapping `MAX_DOC_ID` back to null."""
    return F.when(sortable_id != MAX_DOC_ID, sortable_id)


def split_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def uniform_from_hash(*keys: Column) -> Column:
    """Hash the keys to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 24) + 0.5) / 2.0**40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of an expensive struct as columns, replacing existing columns with the same names.

    The struct is expanded by a generator so that the optimizer cannot inline its expression into downstream filters.
    """
    field_names = {
        name.lower() for name in df.select(struct_col).schema[0].dataType.names
    }
    other_cols = [
        quoted(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*other_cols, F.inline_outer(F.array(struct_col)))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def apply_preserving_columns(
    docs: DataFrame,
    required_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a `transform` that drops or duplicates rows based on `required_cols`, returning exactly the input columns.

    The other columns are temporarily aliased so that columns added by `transform` cannot overwrite them.
    """
    aliases = [
        name if name in required_cols else f"carried_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet in the shared scratch directory, so it is computed once and supports column pruning."""
    return materialize_parquet(df, new_scratch_path(df.sparkSession, label))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    n_table_rows: int | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup table that has few rows per join key.

    A narrow lookup table is broadcast if the caller provides its row count (`n_table_rows`) and it is small.
    Otherwise the join is salted: `salt_by` spreads each key's rows across the shuffle partitions, and each lookup row
    is replicated only for the salt values that occur with its key. The salted join reads `df` twice.
    """
    if n_table_rows is not None and n_table_rows <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(on), how)
    salt_col = unique_column_name(df, "salt")
    salted = df.withColumn(
        salt_col, F.pmod(F.xxhash64(salt_by), get_shuffle_partitions(df)).cast("int")
    )
    replicated = salted.select(*on, salt_col).distinct().join(lookup_df, list(on))
    return salted.join(replicated, [*on, salt_col], how).drop(salt_col)


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about `n_bytes` from each batch, split on row boundaries."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * n_bytes // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def iter_row_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Yield each slice from `iter_batch_slices` as a list of row tuples."""
    for batch_slice in iter_batch_slices(batches):
        yield list(zip(*(column.to_pylist() for column in batch_slice.columns)))


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)], schema
    )


def flat_map(
    df: DataFrame,
    mapper_factory: Callable[[], Callable[..., Iterable[tuple]]],
    schema: str,
) -> DataFrame:
    """Map each row to zero or more rows in Python, using Arrow with bounded memory.

    Each task calls `mapper_factory` once to create the function that is applied to each row's values.
    """
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = mapper_factory()
        for rows in iter_row_slices(batches):
            yield to_record_batch(
                [result for row in rows for result in mapper(*row)], output_schema
            )

    return df.mapInArrow(map_partition, schema)
