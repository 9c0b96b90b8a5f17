"""Generators for small edge-case input tables. All data is synthetic, including the malformed CSV text."""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from aquagrade.water import CSV_HEADERS, MEASUREMENTS, RECORD_TYPES, TEXT_MEASUREMENTS

# The last two water bodies sort differently by code point and by UTF-16 code unit.
WATER_BODIES = [
    "POND",
    "Pond",
    "POND ",
    "a.b",
    'say "x", y',
    "back`tick\\",
    "two\nlines",
    "Ａ",
    "\U0001f30a",
]
STATES = [
    "NORTH",
    "NORTH",
    "NORTH",
    "ÉST",
    "E\u0301ST",
    "D'OR",
    "-",
    "${x} {0}",
    "water_body_POND",
]
MISSING_VALUES = [None, "", "NA", "None"]
EDGE_CASE_STRINGS = [
    *MISSING_VALUES,
    "BDL",
    "bdl",
    "BDL ",
    " 5 ",
    "\t7\n",
    "5.",
    ".5",
    "+4",
    "5E+3",
    "1e999",
    "inf",
    "-Infinity",
    "NAN",
    "1d",
    "2f",
    "0x10",
    "1_000",
    "1,600",
    "<1",
    "７",
    "-",
    " ",
    "5\u00a0",
    "1e",
    "-0",
]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, -9.0, -0.0, 0.0, 295.0]
START_TIME = datetime(2022, 12, 31, 23, 59, 59, tzinfo=UTC)
HEADER_BY_COLUMN = {column: header for header, column in CSV_HEADERS.items()}


def _generate_record(rng: random.Random) -> dict:
    pollution = rng.random()
    record = dict.fromkeys(TEXT_MEASUREMENTS, "3") | {
        "stn_code": rng.choice(
            ["1001", "1001", "1001.0", "NA", None, str(rng.randrange(40))]
        ),
        "monitoring_location": rng.choice(['weir, "east"', "well", None]),
        "sample_year": rng.choice([2023, 2024, 24, None]),
        "water_body": rng.choice(WATER_BODIES * 3 + MISSING_VALUES),
        "state_name": rng.choice(STATES * 3 + MISSING_VALUES),
        "temp_min": float(rng.randrange(10, 25)),
        "temp_max": rng.gauss(25 + 5 * pollution, 2),
        "ph_min": rng.choice([5.9, 6.0, 6.5, 7.0, 7.25, 7.5]),
        "ph_max": rng.choice([7.75, 8.0, 8.25, 8.5, 9.0, 9.1]),
        "do_min": f"{9 - 6 * pollution:.1f}",
        "bod_max": f"{3.5 * pollution:.1f}",
        "coliform_max": rng.choice(["10", "50", "50", "51", "5000"]),
    }
    for name in rng.sample([*TEXT_MEASUREMENTS, *MEASUREMENTS], rng.choice([0, 1, 3])):
        record[name] = rng.choice(
            EDGE_CASE_STRINGS if RECORD_TYPES[name] == "string" else EDGE_CASE_DOUBLES
        )
    return record


def _generate_samples(rng: random.Random) -> list[dict]:
    samples = [
        _generate_record(rng)
        | {
            "sample_id": 3 * i - 20,
            "received_at": START_TIME + timedelta(days=2 * i, hours=i),
        }
        for i in range(400)
    ]
    samples[-1]["state_name"] = "A LATECOMER"
    return samples


def _generate_revisions(rng: random.Random) -> list[dict]:
    revisions = [
        _generate_record(rng)
        | {
            "revision_id": i,
            "sample_id": rng.randrange(40),
            "revised_at": START_TIME + timedelta(rng.randrange(3)),
        }
        for i in range(80)
    ]
    return revisions + revisions[:15]


def _generate_readings(rng: random.Random) -> list[dict]:
    timestamps = [
        None,
        START_TIME,
        START_TIME + timedelta(seconds=1),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    readings = [
        _generate_record(rng)
        | {
            "reading_id": i,
            "measured_at": rng.choice(timestamps),
            "received_at": START_TIME + timedelta(hours=i),
        }
        for i in range(60)
    ]
    for reading in readings[:6]:
        reading |= {"water_body": "pond", "state_name": rng.choice(["SOUTH", "NORTH"])}
    return [*readings, *readings[:9], {"reading_id": -1, "received_at": START_TIME}]


def _format_csv_line(fields: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue().replace("\n", " ")


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def generate_file(
        columns: list[str], n_rows: int, quoting: int = csv.QUOTE_MINIMAL
    ) -> list[str]:
        records = [_generate_record(rng) for _ in range(n_rows)]
        rows = [
            [HEADER_BY_COLUMN.get(name, name) for name in columns],
            *([r.get(name) for name in columns] for r in records),
        ]
        return [_format_csv_line(row, quoting) for row in rows]

    all_columns = list(RECORD_TYPES)
    valid_lines = generate_file(all_columns, 120)
    malformed_lines = [
        "",
        "\r",
        " ",
        '1,"cut off',
        '1,a"b',
        '1,"a"b',
        '"",""""',
        "7,x,0012",
        "7,x,+1",
        "," * 40,
    ]
    reordered = generate_file(all_columns[::-1], 40, csv.QUOTE_ALL)
    files = [
        valid_lines + malformed_lines + valid_lines[:2],
        [
            f"{line}\r"
            for line in [
                f"\ufeff{reordered[0]}",
                *reordered[1:],
                f"\ufeff{reordered[0]}",
            ]
        ],
        generate_file(
            [
                "Remark",
                "ph_min",
                "ph_max",
                "do_min",
                "bod_max",
                "coliform_max",
                "ph - min",
                "",
            ],
            20,
        ),
        [
            f"{valid_lines[0]},pH - Min,Conductivity (µmho/cm) - Min",
            *(f"{line},1,2" for line in valid_lines[1:9]),
        ],
        generate_file([name for name in all_columns if name != "bod_max"], 5),
        ['"STN code,Year', "1,2", ""],
        ["", "1"],
        valid_lines[:1],
    ]
    return [
        {"file_id": file_id, "line_no": 2 * line_index - file_id, "line_text": line}
        for file_id, lines in enumerate(files)
        for line_index, line in enumerate(lines)
    ]


def _generate_prediction_log(rng: random.Random) -> list[dict]:
    edge_cases = [
        (0.5, 0.5, 0.0),
        (0.0, 1.0, None),
        (None, None, None),
        (math.nan, 0.3, 0.7),
        (0.1 * 6, 0.2, 0.2),
    ]
    runs = {
        1: (
            "Decision Tree",
            ["full", "reduced"],
            range(4),
            [0, 1, 2, 2, 7, None],
            None,
        ),
        2: ("A/B = 50% Tree", ["full", 'odd, "one"', ""], [0, -1], [0, 1], None),
        3: ("decision tree", ["full", "reduced"], [0, 3], [1], (0.25, 0.75, None)),
        4: ("Linear Model", ["reduced"], [0], [None], None),
    }
    rows = []
    for run_id, (model, variants, folds, true_labels, fixed_probas) in runs.items():
        for variant, fold, row_no in (
            (v, f, r)
            for v in variants
            for f in folds
            for r in range(rng.randrange(20, 30))
        ):
            draws = [rng.random() for _ in range(3)]
            probas = fixed_probas or rng.choice(
                [rng.choice(edge_cases), [draw / sum(draws) for draw in draws]]
            )
            row_key = {
                "run_id": run_id,
                "model_name": model,
                "variant_name": variant,
                "fold": fold,
                "row_no": row_no,
            }
            rows.append(
                row_key
                | {f"proba_{k}": p for k, p in enumerate(probas)}
                | {"y_true": rng.choice(true_labels)}
            )
    return rows


_THRESHOLDS = {
    "temp_min": [15, 19],
    "temp_max": [27.5],
    "do_min": [0.15, 5, 7],
    "ph_min": [6.5],
    "ph_max": [8.5],
}
_INDICATORS = [
    "water_body_POND",
    "water_body_RETIRED",
    "water_body_two\nlines",
    "state_name_NORTH",
    "state_name_NA",
]
_FEATURES = [
    {"name": name, "fill": 7.0}
    for name in [*_INDICATORS, *MEASUREMENTS, "state_name_D'OR"]
]


def generate_tree_nodes(
    rng: random.Random, depth: int, n_classes: int = 3, node_id: int = 1
) -> list[dict]:
    """Generate saved-tree nodes with repeated features, unreachable branches and degenerate indicator splits."""
    if depth == 0 or (node_id > 3 and rng.random() < 0.3):
        weights = [
            rng.choice([1.0, 2.5]),
            *(rng.choice([0.0, 1.0, 2.5, 9.0]) for _ in range(n_classes - 1)),
        ]
        return [
            {
                "node": node_id,
                "feature": None,
                "threshold": None,
                "weights": weights + [0.0] * (3 - n_classes),
            }
        ]
    left, right = (
        generate_tree_nodes(rng, depth - 1, n_classes, 2 * node_id + side)
        for side in (0, 1)
    )
    feature = rng.choice([*_THRESHOLDS, *_INDICATORS])
    threshold = float(rng.choice(_THRESHOLDS.get(feature, [0.5, 0.5, 0.5, 0, 1, -1])))
    weights = [a + b for a, b in zip(left[0]["weights"], right[0]["weights"])]
    return [
        {
            "node": node_id,
            "feature": feature,
            "threshold": threshold,
            "weights": weights,
        },
        *right,
        *left,
    ]


def _generate_tree_models(rng: random.Random) -> list[dict]:
    shapes = {
        "Decision Tree": (6, 3),
        "Reduced Decision Tree": (3, 3),
        "decision tree": (1, 3),
        "2 of 3/3": (4, 2),
    }
    return [
        {"model_name": n, "features": _FEATURES, "nodes": generate_tree_nodes(rng, *s)}
        for n, s in shapes.items()
    ]


def _generate_linear_models(rng: random.Random) -> list[dict]:
    return [
        {
            "model_name": name,
            "features": [
                f | {"fill": fill, "coefs": [rng.gauss(0, 1) for _ in range(3)]}
                for f in features
            ],
            "intercepts": [0.1, 0.2, -0.3],
        }
        for name, fill, features in [
            ("Wide", 6.0, _FEATURES),
            ("Narrow", 9.0, _FEATURES[6:8]),
        ]
    ]


def _generate_grade_limits(_: random.Random) -> list[dict]:
    limits = [
        ("bathing", 2, "do_min", 5.5, None),
        ("bathing", 2, "do_min", 5.5, None),
        ("bathing", 2, "ph_max", 7.9, 8.5),
        ("bathing", 1, "bod_max", math.nan, 2.0),
        ("Bathing", 3, "nitrate_max", None, None),
        ("Bathing", -1, "temp_max", -math.inf, math.inf),
        ("it's odd", 1, "sample_year", None, None),
        ("it's odd", 2, "PH_MIN", 0.0, None),
    ]
    return [
        dict(
            zip(
                ("rule_set", "grade", "measure_name", "lower_limit", "upper_limit"), row
            )
        )
        for row in limits
    ]


def write_edge_case_tables(output_dir: Path, like: str) -> None:
    """Write all eight input tables in shuffled row order, using the table schemas from the `like` directory."""
    generators = {
        "water_samples": _generate_samples,
        "sample_revisions": _generate_revisions,
        "field_readings": _generate_readings,
        "sample_csv_lines": _generate_csv_lines,
        "prediction_log": _generate_prediction_log,
        "tree_models": _generate_tree_models,
        "linear_models": _generate_linear_models,
        "grade_limits": _generate_grade_limits,
    }
    for name, generate_rows in generators.items():
        rng = random.Random(name)
        rows = generate_rows(rng)
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows, pq.read_schema(f"{like}/{name}.parquet"))
        pq.write_table(table, output_dir / f"{name}.parquet")
