"""Small input tables with edge-case rows. All data is synthetic, including the corrupted text."""

import datetime
import hashlib
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from featuresweep.queries.inputs_sql import (
    CONNECTION_FEATURES,
    BANKNOTE_FEATURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
)

NAN, INF = math.nan, math.inf
BIG_ID = 10**10
SETS = {"train_full": 260, "train_fifth": 170, "test_full": 90, "test_hard": 60}
SERVICES = [
    "web",
    "web",
    "web",
    "mail",
    "Web",
    "web ",
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f600",
    "x" * 2800,
]
ATTACKS = ["flood", "probe", "normal ", "Normal", "normal.", "n\u043ermal", None]
CONNECTION_FIELDS = [*CONNECTION_FEATURES, "class", "level"]
START = datetime.datetime(2024, 3, 14)

_TYPES = {
    **dict.fromkeys(
        ["conn_id", "note_id", "line_id", "line_no", "run_id", "score_id"], pa.int64()
    ),
    **dict.fromkeys(["k", "k_from", "k_to", "k_step"], pa.int32()),
    **dict.fromkeys(["started_at", "written_at", "scored_at"], pa.timestamp("us")),
    **dict.fromkeys(
        [*TEXT_FEATURES, "set_name", "file_name", "line", "model"], pa.string()
    ),
    **dict.fromkeys(["dataset", "train_set", "test_set"], pa.string()),
    "with_chi": pa.bool_(),
}


def _make_table(columns, rows):
    types = {**_TYPES, "class": pa.string() if "conn_id" in columns else pa.float64()}
    schema = pa.schema({name: types.get(name, pa.float64()) for name in columns})
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def _assign_ids(rows):
    return [(BIG_ID + 3 * i, *row) for i, row in enumerate(rows)]


def _make_connection(rng, set_name):
    is_attack = rng.random() < (0.4 if set_name.startswith("train") else 0.6)
    has_attack_features = is_attack != (rng.random() < 0.2)
    record = {}
    for i, name in enumerate(NUMERIC_FEATURES):
        value = float(
            rng.randrange(2 + i % 4)
            + (rng.random() < 0.6 and has_attack_features == i % 3)
        )
        record[name] = value / 10 if name.endswith("rate") else value
    return record | {
        "protocol_type": rng.choice(
            ["tcp", "tcp", "udp", "icmp" if has_attack_features else "udp"]
        ),
        "service": rng.choice(
            SERVICES + ["unseen", "web,old"] * set_name.startswith("test")
        ),
        "flag": rng.choice(["OK", "HALF", "DENY" if has_attack_features else "OK"]),
        "src_bytes": float(int(rng.lognormvariate(4 + has_attack_features, 2))),
        "num_outbound_cmds": 0.0,
        "urgent": 0.1 if set_name == "train_full" else rng.choice([0.1, 3.0]),
        "land": rng.choice([0.0, -0.0, 0.0, 1.0]),
        "class": (
            rng.choice(ATTACKS + ["novel"] * set_name.startswith("test"))
            if is_attack
            else "normal"
        ),
        "level": rng.choice([1.0, 21.0, None, NAN, -1.0]),
    }


def _make_connection_records(rng):
    invalid_overrides = [
        {"duration": None},
        {"service": None},
        {"hot": NAN},
        {"count": INF},
        {"land": -INF},
        {"dst_bytes": -1.0},
    ]
    invalid_overrides.append({"flag": None, "hot": NAN})
    for set_name, size in SETS.items():
        records = [_make_connection(rng, set_name) for _ in range(size)]
        records += records[:6] + [
            records[0] | override for override in invalid_overrides
        ]
        yield from (
            (set_name, [record[name] for name in CONNECTION_FIELDS])
            for record in records
        )


def _make_banknote_records(rng):
    records = []
    for _ in range(260):
        is_forged = rng.random() < 0.45
        values = [
            round(rng.gauss(shift * is_forged, 2), digits)
            for shift, digits in ((-3, 1), (-1, 0), (2, 4), (0, 1))
        ]
        records.append([*values, float(is_forged)])
    edge_cases = [[0.0, -0.0, 0.0, 0.0, 1.0], [-0.0, 0.0, 0.0, 0.0, 0.0]]
    edge_cases += [[40.0, -40.0, 1.0, 1.0, 0.0], [-41.0, 41.0, 1.0, 1.0, 1.0]]
    edge_cases += [[value, 1.0, 2.0, 3.0, 0.0] for value in (None, NAN, INF, -INF)]
    edge_cases += [
        [1.0, 2.0, 3.0, 4.0, label] for label in (None, NAN, -1.0, 2.0, -0.0)
    ]
    return records + records[:8] + edge_cases


def _to_csv_line(values):
    special_values = {"None": "", "nan": "NaN", "inf": "Inf", "-inf": "-Inf"}
    fields = [special_values.get(str(value), str(value)) for value in values]
    return ",".join(f'"{field}"' if "," in field else field for field in fields)


def _make_malformed_lines(valid_line, header):
    suffix = valid_line[valid_line.index(",") :]
    first_fields = ['"1.5"', " 2 ", "+3", "1.5E+01", ".5", "7."]
    first_fields += ["12kb", "12d", "0x1p3", "1.2.3", "?", '""', " ", "infinity", "#1"]
    malformed_lines = [
        "",
        "   ",
        ",".join(header),
        valid_line[: len(valid_line) // 2],
        valid_line + ",7,rechecked",
        valid_line + "," * 4000,
        ",",
    ]
    return [
        *malformed_lines,
        valid_line.replace(",", ";"),
        valid_line.rsplit(",", 2)[0],
        *(field + suffix for field in first_fields),
    ]


def _make_connection_lines(rng):
    rows = [
        (name, f"{name}/part-{rng.randrange(2)}.txt", _to_csv_line(values))
        for name, values in _make_connection_records(rng)
    ]
    valid_line = next(line for _, _, line in rows if ",mail," in line)
    lines = [
        *_make_malformed_lines(valid_line, CONNECTION_FIELDS),
        valid_line.replace("mail", "back\\slash"),
        valid_line.replace("mail", '"a\\"'),
    ]
    return _assign_ids(
        rows
        + [("test_full", "odd \u00e9/=.txt", line) for line in lines]
        + [("", "nameless.txt", valid_line)]
    )


def _make_sweep_runs():
    intrusion = ("intrusion", "train_full", "test_hard")
    banknote = ("banknote",) * 3
    requests = [
        (*intrusion, 4, 11, 2),
        (*banknote, None, None, None),
        (*banknote, 2, 3, 1),
        ("banknote", None, "whatever", 3, 3, 5),
        (*intrusion, 1, 60, 1),
        (*intrusion, 2**31 - 3, 2**31 - 1, 2),
        (None, None, None, 2, 4, 1),
        ("Intrusion", "train_full", "test_full", 2, 4, 0),
        ("intrusion", "train", "test_full", 0, 4, 1),
        ("intrusion", "train_full", None, 2, 4, 1),
        (*intrusion, 0, 4, 1),
        (*intrusion, 5, None, 1),
        (*intrusion, 2, 4, 0),
        (*intrusion, 2, 4, -2),
        (*banknote, 2, 4, 1),
    ]
    return [
        (BIG_ID + i, *request[:3], i % 2 == 0, *request[3:], START)
        for i, request in enumerate(requests)
    ]


def _make_run_results(rng):
    def make_result(run, model, k, au_roc=None, au_pr=None):
        aucs = (
            rng.choice([0.5, 0.75, 1.0, 0.0, rng.random()]) if auc is None else auc
            for auc in (au_roc, au_pr)
        )
        return (
            BIG_ID + run,
            model,
            k,
            *aucs,
            START + datetime.timedelta(days=rng.randrange(4)),
        )

    ks_by_run = {0: [4, 5, 6, 10, 12], 1: [2, 3, 4], 2: [3], 3: [3], 4: range(1, 40)}
    ks_by_run |= {5: [2**31 - 3, 2**31 - 1], 6: [2], 12: [2]}
    rows = [
        make_result(run, model, k)
        for run in ks_by_run
        for k in ks_by_run[run]
        for model in ("svm", "logreg", "nb")
        for _ in range(2)
    ]
    rows += [
        make_result(0, model, 8)
        for model in ("svm", "SVM", "", "nb ", "a/b=c", "7", "\u00e9" * 300)
    ]
    rows += [
        make_result(99, "svm", 2),
        make_result(1, "svm", -(2**31), -0.0, 0.0001),
        make_result(1, "svm", 0, 1e-9, 0.9999999),
    ]
    rows += [
        (BIG_ID + 14, "svm", 2, *aucs, START)
        for aucs in ((None, 0.5), (0.5, NAN), (87.5, 0.5), (0.5, -0.1))
    ]
    rows += [(BIG_ID + 1, "nb", 2, NAN, 0.5, START + datetime.timedelta(days=9))]
    return rows + rows[:10]


def _make_scored_rows(rng):
    def make_noisy_scores(size, transform):
        labels = [float(rng.random() < 0.4) for _ in range(size)]
        return [(transform(rng.gauss(label - 0.5, 1)), label) for label in labels]

    groups = {
        (0, "svm", 4): make_noisy_scores(700, lambda margin: round(margin, 3)),
        (0, "logreg", 4): make_noisy_scores(
            60, lambda margin: round(1 / (1 + math.exp(-margin)), 1)
        ),
        (0, "nb", 4): make_noisy_scores(60, lambda margin: float(margin > 0)),
        (1, "svm", 2): [
            (0.0, 1.0),
            (-0.0, 0.0),
            (1e308, 1.0),
            (-1e308, -0.0),
            (5e-324, 0.0),
        ],
        (1, "SVM", 2): [(0.25, 1.0), (0.5, 0.0), (0.75, 0.0)],
        (2, "svm", 2): [(1.0, 1.0), (2.0, 1.0)],
        (6, "svm", 2): [(1.0, 0.0), (2.0, 0.0)],
        (99, "", 2): [(0.5, 1.0), (0.5, 0.0), (0.5, 0.0)],
        (3, "svm", 3): [(4.0, 1.0), (3.0, 0.0), (2.0, 0.0), (1.0, 1.0)],
        (4, "svm", 3): [
            (None, 1.0),
            (NAN, 0.0),
            (INF, 1.0),
            (-INF, 0.0),
            (0.5, None),
            (0.5, -1.0),
            (0.5, NAN),
        ],
    }
    rows = _assign_ids(
        (
            BIG_ID + run,
            model,
            k,
            score,
            label,
            START + datetime.timedelta(hours=12 * rng.randrange(6), microseconds=-1),
        )
        for (run, model, k), scores in groups.items()
        for score, label in scores
    )
    return rows + rows[::9] + rows[:1] * 50


def _make_report_lines():
    sets_header = "Train dataset: train_full; Test dataset: test_full"
    svm_lines = ["chiSqNum: 1 0.1 0.2", sets_header, "chiSqNum: 2 0.1 0.2"]
    svm_lines += ["Dataset: intrusion  ", sets_header + " ", "chiSqNum: 4 0.5 1.0E-4  "]
    svm_lines += [
        "",
        "task lost: made-up error",
        "Train dataset: late; Test dataset: ignored",
        "chiSqNum: 006 NaN 87.5",
    ]
    svm_lines += [f"chiSqNum: {k} 0.75 0.25" for k in range(40)]
    svm_lines += [
        "Dataset: a",
        "Dataset:  b",
        "",
        sets_header,
        "chiSqNum: 8 0.5 0.5",
        "Dataset: c",
        "chiSqNum: 9 0.5 0.5",
    ]
    svm_lines += [
        "Dataset: d",
        "Train dataset: ; Test dataset: x; Test dataset: y",
        "chiSqNum: 3 0.5 0.5",
        "Dataset: ",
    ]
    svm_lines += [
        "chiSqNum: 1234567890 0.5 0.5",
        "chiSqNum: 4  0.5 0.5",
        "chiSqNum: 4 1 0.5",
        "chiSqNum: \u0664 0.5 0.5",
    ]
    svm_lines += [
        "chisqnum: 4 0.5 0.5",
        "chiSqNum: 4 0.chiSqNum: 4 0.5 0.5",
        "chiSqNum: 3 0.5 0.5",
        "Dataset: last",
    ]
    other_lines = [
        sets_header,
        "chiSqNum: 2 0.9 0.8",
        "Dataset: banknote",
        "Train dataset: ba",
        "chiSqNum: 3 0.9 0.8",
    ]
    rows = [("bench/old/svm.txt", line) for line in svm_lines]
    return _assign_ids(
        rows
        + [
            (name, line)
            for line in other_lines
            for name in ("nb.txt.txt", "bench.txt/logreg")
        ]
    )


def build_tables():
    """Return all input tables keyed by name. Rows are shuffled because queries must not depend on row order."""
    rng = random.Random(7)
    descriptor_rows = [("intrusion", f"{name},symbolic") for name in CONNECTION_FIELDS]
    descriptor_rows += [
        ("banknote", f"{name},symbolic") for name in [*BANKNOTE_FEATURES, "class"]
    ]
    connections = [(name, *values) for name, values in _make_connection_records(rng)]
    connections += [("Test_Full", *row[1:]) for row in connections[:2]]
    connections += [("test_full", *connections[0][1:-2], "", 0.0)]
    banknote_lines = [_to_csv_line(values) for values in _make_banknote_records(rng)]
    banknote_lines += _make_malformed_lines(
        banknote_lines[0], [*BANKNOTE_FEATURES, "class"]
    )
    tables = {
        "descriptor_lines": ("line_no dataset line", _assign_ids(descriptor_rows)),
        "connections": (
            " ".join(["conn_id set_name", *CONNECTION_FIELDS]),
            _assign_ids(connections),
        ),
        "connection_lines": (
            "line_id set_name file_name line",
            _make_connection_lines(rng),
        ),
        "banknotes": (
            " ".join(["note_id", *BANKNOTE_FEATURES, "class"]),
            _assign_ids(_make_banknote_records(rng)),
        ),
        "banknote_lines": (
            "line_id file_name line",
            _assign_ids(("notes.txt", line) for line in banknote_lines),
        ),
        "sweep_runs": (
            "run_id dataset train_set test_set with_chi k_from k_to k_step started_at",
            _make_sweep_runs(),
        ),
        "run_results": (
            "run_id model k au_roc au_pr written_at",
            _make_run_results(rng),
        ),
        "scored_rows": (
            "score_id run_id model k score label scored_at",
            _make_scored_rows(rng),
        ),
        "report_lines": ("line_id file_name line", _make_report_lines()),
    }
    return {
        name: _make_table(columns.split(), rng.sample(rows, len(rows)))
        for name, (columns, rows) in tables.items()
    }


def is_in_train_split(key, seed=11):
    """Return whether the hash-based split assigns this key to the training set."""
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) < 0.6 * 2**32


def _filter_tables(tables, **predicates):
    def filter_rows(table, predicate):
        return pa.Table.from_pylist(
            [row for row in table.to_pylist() if predicate(row)], table.schema
        )

    return tables | {
        name: filter_rows(tables[name], predicate)
        for name, predicate in predicates.items()
    }


def without_training(tables):
    """Return the tables with all training records removed."""
    return _filter_tables(
        tables,
        connections=lambda row: not row["set_name"].startswith("train"),
        connection_lines=lambda row: not row["set_name"].startswith("train"),
        banknotes=lambda row: not is_in_train_split(row["note_id"]),
        banknote_lines=lambda row: not is_in_train_split(row["line_id"]),
    )


def with_one_class(tables):
    """Return the tables with the training records filtered to a single class."""
    return _filter_tables(
        tables,
        connections=lambda row: not row["set_name"].startswith("train")
        or row["class"] == "normal",
        connection_lines=lambda row: not row["set_name"].startswith("train")
        or ",normal," in row["line"],
        banknotes=lambda row: not is_in_train_split(row["note_id"])
        or row["class"] == 1,
        banknote_lines=lambda row: not is_in_train_split(row["line_id"])
        or row["line"].endswith(",1.0"),
    )


def write(tables, output_dir):
    """Write each table as a Parquet file in ``output_dir`` and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
