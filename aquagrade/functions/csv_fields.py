"""Expressions that split individual CSV lines according to RFC 4180.

Spark's CSV reader applies one schema to all files and silently repairs malformed quoting. Deliveries need
per-file schemas and detection of malformed lines, so they are parsed with these expressions instead.
"""

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|[^",]*+)'
WELL_QUOTED_PATTERN = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# Matches one field and its trailing comma; the capture group excludes the enclosing quotes.
FIELD_TEXT_PATTERN = f'"?+((?<="){_QUOTED_TEXT}|[^,]*+)"?+,'

# Spreadsheet-style parsing: a quote is literal unless it starts a field, and text may follow a closing quote.
_LENIENT_FIELD = f'(?:"({_QUOTED_TEXT})"|(?!"))([^,]*+)'
_LENIENT_RECORD = rf"\A{_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+\z"
_UNTIL_OPEN_FIELD = rf'(?:{_LENIENT_FIELD},)*+"{_QUOTED_TEXT}\z'
# Match the first, last and middle lines, respectively, of a record with line breaks inside quoted fields.
OPENS_FIELD_PATTERN = rf"\A\uFEFF?+{_UNTIL_OPEN_FIELD}"
CLOSES_RECORD_PATTERN = rf'\A{_QUOTED_TEXT}"(?:\r|(?:,{_LENIENT_FIELD})*+)\z'
STAYS_OPEN_PATTERN = rf'\A{_QUOTED_TEXT}(?:\z|",{_UNTIL_OPEN_FIELD})'

BYTE_ORDER_MARK = "\ufeff"


def strip_carriage_return(line: str) -> str:
    """Remove the trailing carriage return, if present."""
    return f"IF(endswith({line}, char(13)), substring({line}, 1, length({line}) - 1), {line})"


def strip_byte_order_mark(line: str) -> str:
    """Remove the leading byte-order mark (BOM), if present."""
    return f"IF(startswith({line}, '{BYTE_ORDER_MARK}'), substring({line}, 2), {line})"


def split_fields(line: str, loose_quotes: bool = False) -> str:
    """Split a line into untrimmed fields, leaving inner quotes escaped. Return null if the quoting is malformed.

    With `loose_quotes`, only an unterminated quoted field counts as malformed.
    """

    def extract_all(pattern: str, group: int) -> str:
        return f"regexp_extract_all(concat({line}, ','), r'{pattern}', {group})"

    lenient_branch = (
        f" WHEN {line} RLIKE r'{_LENIENT_RECORD}' THEN zip_with({extract_all(_LENIENT_FIELD + ',', 1)},"
        f""" {extract_all(_LENIENT_FIELD + ",", 2)}, (quoted, bare) -> concat(quoted, replace(bare, '"', '""')))"""
    )
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)"""
        f" WHEN {line} RLIKE r'{WELL_QUOTED_PATTERN}' THEN {extract_all(FIELD_TEXT_PATTERN, 1)}"
        f"{lenient_branch if loose_quotes else ''} END"
    )


def unescape(field: str) -> str:
    """Unescape doubled quotes in a field returned by `split_fields`."""
    return f"""replace({field}, '""', '"')"""
