"""Missing-value detection and numeric parsing for manually entered fields."""

# Strings that spreadsheets and statistics tools write for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A plain cast is too permissive: it also accepts "1d", "2f", "0x1p3" and "NaN".
NUMBER_PATTERN = r"\A\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:inf(?:inity)?+))\s*+\z"
INTEGER_PATTERN = r"\A\s*+[+-]?+\d{1,18}+\s*+\z"
YEAR_PATTERN = r"\A\d{1,9}+\z"

_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def is_missing(text: str) -> str:
    """Check whether the text is null or exactly matches a missing-value marker."""
    return f"coalesce({text} IN ({_MARKER_LIST}), true)"


def null_if_missing(text: str) -> str:
    """Replace missing-value markers with null."""
    return f"IF({text} IN ({_MARKER_LIST}), NULL, {text})"


def is_number(text: str) -> str:
    """Check whether the text is a decimal number or infinity, ignoring surrounding whitespace."""
    return f"({text} RLIKE r'{NUMBER_PATTERN}')"


def is_integer(text: str) -> str:
    """Check whether the text is an optionally signed integer of up to 18 digits, which always fits a bigint."""
    return f"({text} RLIKE r'{INTEGER_PATTERN}')"


def to_number(text: str) -> str:
    """Parse the text as a double, returning null if it is invalid. The result is never NaN."""
    # Fast path: most values skip the regex. With padding, suffixes and "0x" ruled out, the cast is strict enough.
    is_safe_cast = f"({text} >= '1' OR startswith({text}, '0.')) AND contains('0123456789', substring({text}, -1))"
    return f"IF({is_safe_cast} OR {is_number(text)}, try_cast({text} AS double), NULL)"


def to_year(text: str) -> str:
    """Parse a string of 1 to 9 digits as an int, returning null for anything else."""
    return f"IF({text} RLIKE r'{YEAR_PATTERN}', try_cast({text} AS int), NULL)"
