"""Range checks for physically impossible measurements. Cleaning does not remove them, so they can affect the label."""

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from aquagrade.functions.literals import double, quoted
from aquagrade.operators.cleaning import parse_numeric_columns
from aquagrade.water import LABEL_INPUTS, QUANTITY_HEADERS, SAMPLE_KEY

# Inclusive bounds for natural water: degrees Celsius, mg/L of oxygen, pH. Other quantities must be finite and >= 0.
VALID_RANGES = dict.fromkeys(QUANTITY_HEADERS.values(), (0, sys.float_info.max)) | {
    "temp": (-2, 100),
    "do": (0, 50),
    "ph": (0, 14),
}


def find_invalid_values(
    df: DataFrame,
    ranges: Mapping[str, tuple[float, float]] = VALID_RANGES,
    keep: Sequence[str] = SAMPLE_KEY,
) -> DataFrame:
    """Return one row (`keep`, measure_name, value, problem, is_graded) per invalid value in the raw records.

    `problem` is `too_low`, `too_high` or `reversed`. The last is reported for both the minimum and maximum of a
    quantity when each is in range but the minimum exceeds the maximum. Missing and unparseable values are not
    reported. `is_graded` flags the columns that determine the label. Runs in a single scan with no shuffle.
    """
    fields_by_column = {}
    for quantity, (lower_bound, upper_bound) in ranges.items():
        low = double(lower_bound)
        high = double(upper_bound)
        is_reversed = f"{quantity}_min > {quantity}_max AND {quantity}_min <= {high} AND {quantity}_max >= {low}"
        for name in (f"{quantity}_min", f"{quantity}_max"):
            problem = (
                f"CASE WHEN {name} < {low} THEN 'too_low' WHEN {name} > {high} THEN 'too_high'"
                f" WHEN {is_reversed} THEN 'reversed' END"
            )
            fields_by_column[name] = (
                f"'{name}' AS measure_name, {name} AS value, {problem} AS problem"
            )
    structs = ", ".join(
        f"struct({fields}, {name in LABEL_INPUTS} AS is_graded)"
        for name, fields in fields_by_column.items()
    )
    parsed_df = parse_numeric_columns(df, list(fields_by_column), detection_limits={})
    return parsed_df.selectExpr(
        *map(quoted, keep),
        f"inline(filter(array({structs}), cell -> cell.problem IS NOT NULL))",
    )
