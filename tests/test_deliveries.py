import csv
import random
from itertools import groupby, product

import pytest
from pyspark.errors import AnalysisException

from aquagrade.functions.csv_fields import split_fields, unescape
from aquagrade.functions.parsing import MISSING_MARKERS
from aquagrade.operators import ordering, reshape
from aquagrade.plans.ingest import ingest_records, read_quarantine
from aquagrade.queries import storage, storage_sql
from aquagrade.runtime import session_settings, create_small_dataframe
from aquagrade.sources import deliveries
from aquagrade.sources.tables import SCHEMAS, read_table
from aquagrade.sources.text_files import number_lines, read_text_files
from aquagrade.sources.wrapped_records import find_multiline_records
from aquagrade.water import CSV_HEADERS, LABEL_INPUTS
from tests.building import HEADER
from tests.comparing import assert_matches_sql, assert_same_rows


def make_lines_df(spark, *files):
    rows = [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["sample_csv_lines"])


def next_parser_state(line, state):
    """Return the CSV parser state after `line`, or "broken" if text follows a multiline field's closing quote."""
    is_multiline = state == "quoted"
    for char in line.removesuffix("\r"):
        if state == "quoted":
            state = "closed" if char == '"' else state
        elif char == '"' and state != "bare":
            state = "quoted"
        elif char == ",":
            state, is_multiline = "start", False
        elif is_multiline:
            return "broken"
        else:
            state = "bare"
    return state


def find_records_sequentially(lines):
    """Scan lines in order and yield each record's (first, last) line indices; last is None if it is truncated."""
    first = 0
    while first < len(lines):
        last = first
        state = next_parser_state(lines[first], "start")
        while state == "quoted" and last + 1 < len(lines):
            last, state = last + 1, next_parser_state(lines[last + 1], state)
        last = None if state in ("quoted", "broken") else last
        yield first, last
        first = (last or first) + 1


def test_rejected_lines_are_quarantined_with_reason(spark, tmp_path):
    # These malformed lines are synthetic test data.
    lines = [HEADER, "7,8,7,1,10", '7,"8', "", "7,8,7,1,10,POND,surplus", "7"]
    records_df = ingest_records(
        make_lines_df(spark, lines, ["pH - Min", "7"], ['"pH', "7"]), str(tmp_path)
    )
    assert_same_rows(
        records_df.select("file_id", "line_no", "ph_min", "ph_max"),
        [(0, 2, 7.0, 8.0), (0, 6, 7.0, None)],
    )
    assert_same_rows(
        read_quarantine(spark, str(tmp_path)),
        [
            (0, 3, "bad_quoting", lines[2]),
            (0, 5, "too_long", lines[4]),
            (1, 2, "missing_label_column", "7"),
            (2, 2, "broken_header", "7"),
        ],
    )


def test_quoted_fields_of_any_length_are_not_truncated(spark, tmp_path):
    water_bodies = ['"', ",", ' a "b", c ', 'x",' * 50_000]
    lines = [
        HEADER,
        *('7,8,7,1,10,"' + body.replace('"', '""') + '"' for body in water_bodies),
    ]
    records_df = ingest_records(make_lines_df(spark, lines), str(tmp_path)).orderBy(
        "line_no"
    )
    assert [row.water_body for row in records_df.collect()] == water_bodies


def test_split_fields_inverts_csv_encoding_for_all_short_lines(spark):
    def get_encodings(field):
        return ['"' + field.replace('"', '""') + '"'] + (
            [] if {'"', ","} & set(field) else [field]
        )

    max_length = 6
    lines = [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product('a,"', repeat=length)
    ]
    one_field = {
        encoded: [field]
        for field in lines
        for encoded in get_encodings(field)
        if len(encoded) <= max_length
    }
    valid = dict(one_field)
    for _ in range(max_length):
        valid |= {
            f"{a},{b}": valid[a] + one_field[b]
            for a in valid
            for b in one_field
            if len(a + b) < max_length
        }

    fields_expr = f"transform({split_fields('line')}, field -> {unescape('field')})"
    actual_df = create_small_dataframe(spark, zip(lines), "line string").selectExpr(
        "line", fields_expr
    )
    assert dict(actual_df.collect()) == {line: valid.get(line) for line in lines}


def test_csv_scan_matches_sql_above_broadcast_threshold(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(reshape, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(deliveries, "LINES_PER_RUN", 10)
    assert_matches_sql(
        storage.csv_scan(spark, awkward_dir), storage_sql.CSV_SCAN, awkward_dir
    )


def test_lines_are_numbered_in_order_across_partitions(spark, tmp_path):
    files = {
        "large + 100%.csv": [
            f"line {number}" if number % 50 else "" for number in range(400)
        ],
        "b.csv": ["x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        text_df = read_text_files(spark, str(tmp_path))
        assert text_df.rdd.getNumPartitions() > 4
        numbered_df = number_lines(text_df)
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_same_rows(numbered_df.select("file_name", "line_no", "line_text"), expected)


def test_multiline_fields_are_reassembled_across_partitions(spark, tmp_path):
    water_bodies = [
        "plain",
        "two\nlines",
        'blank\n\n"and" more',
        "windows\r\nbreak",
        "\n",
    ] * 20
    with (tmp_path / "samples.csv").open("w", newline="") as file:
        csv.writer(file).writerow(HEADER.split(","))
        csv.writer(file).writerows(
            [7, 8, "a\nb"[: n % 3], 1, 10, body] for n, body in enumerate(water_bodies)
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = number_lines(read_text_files(spark, f"{tmp_path}/samples.csv"))
    records_df = ingest_records(lines_df, f"{tmp_path}/out", multiline=True).orderBy(
        "line_no"
    )
    assert [row.water_body for row in records_df.collect()] == water_bodies


def test_long_multiline_record_is_one_sample_and_only_malformed_lines_are_quarantined(
    spark, tmp_path
):
    # The stray quotes and truncated records are synthetic test data.
    valid_line = "7,8,7,1,10,POND"
    long_field = "\n".join(["7,8,7,1,10,WELL"] * 1_500)
    csv_records = ['7,8,7,1,10,6" pipe', *[valid_line] * 500, '7,"cut', valid_line]
    csv_records += [f'7,8,7,1,10,"{long_field}"', '7,8,7,1,10,"Old" well', '"cut']
    lines_df = make_lines_df(
        spark, "\n".join([HEADER, *csv_records, valid_line]).split("\n")
    )
    records_df = ingest_records(lines_df, str(tmp_path), multiline=True).orderBy(
        "line_no"
    )
    assert [row.water_body for row in records_df.collect()] == [
        '6" pipe',
        *["POND"] * 501,
        long_field,
        "Old well",
        "POND",
    ]
    assert_same_rows(
        read_quarantine(spark, str(tmp_path)).select("line_text"),
        [('7,"cut',), ('"cut',)],
    )


@pytest.mark.parametrize("window_rows", [ordering.WINDOW_ROWS, 150])
def test_multiline_records_match_sequential_parser(spark, monkeypatch, window_rows):
    monkeypatch.setattr(ordering, "WINDOW_ROWS", window_rows)
    rng = random.Random(0)
    files = [
        ["".join(rng.choices('a,,""', k=rng.randrange(6))) for _ in range(n)]
        for n in (2_000, 300, 1)
    ]
    expected = [
        (file_id, first + 1, last + 1)
        for file_id, lines in enumerate(files)
        for first, last in find_records_sequentially(lines)
        if last and last > first
    ]
    assert len(expected) > 100
    assert_same_rows(find_multiline_records(make_lines_df(spark, *files)), expected)


def test_spreadsheet_export_scan_matches_csv_reader_on_complete_records(
    spark, medium_dir
):
    lines_df = read_table(spark, medium_dir, "sample_export_lines").orderBy(
        "file_id", "line_no"
    )
    expected = []
    columns = ["stn_code", "monitoring_location", "water_body", "do_min", "fecal_max"]
    for file_id, rows in groupby(lines_df.collect(), lambda row: row.file_id):
        _, line_numbers, lines = map(list, zip(*rows))
        lines[0] = lines[0].removeprefix("\ufeff")
        complete_spans = [
            (first, last)
            for first, last in find_records_sequentially(lines)
            if last is not None
        ]
        headers, *records = csv.reader(
            "\n".join(lines[first : last + 1]) for first, last in complete_spans
        )
        column_names = [CSV_HEADERS.get(header) for header in headers]
        for (first, _), fields in zip(complete_spans[1:], records):
            if set(LABEL_INPUTS) <= set(column_names) and 0 < len(fields) <= len(
                column_names
            ):
                cells = map(
                    dict(reversed(list(zip(column_names, fields)))).get, columns
                )
                expected.append(
                    (
                        file_id,
                        line_numbers[first],
                        *(None if c in MISSING_MARKERS else c for c in cells),
                    )
                )
    assert sum("\n" in (row[3] or "") for row in expected) > 100
    actual_df = storage.spreadsheet_export_scan(spark, medium_dir)
    assert_same_rows(actual_df.select("file_id", "line_no", *columns), expected)


def test_duplicate_file_names_raise(spark, tmp_path):
    for year in ("2023", "2024"):
        (tmp_path / year).mkdir()
        (tmp_path / year / "samples.csv").write_text(HEADER)
    with pytest.raises(Exception, match="same name"):
        number_lines(read_text_files(spark, f"{tmp_path}/*/samples.csv"))


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        storage.csv_scan(spark, str(tmp_path))
