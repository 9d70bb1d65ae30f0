"""Integration tests for the library and CLI using descriptor and CSV files on disk."""

import gzip
import json
from dataclasses import replace
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from featuresweep.cli import main
from featuresweep.config import Config
from featuresweep.datasets import BANKNOTE, INTRUSION
from featuresweep.functions.expressions import create_small_df
from featuresweep.plans.experiment import INTRUSION_FULL, STANDARD_SUITE
from featuresweep.plans.loading import load_delivery
from featuresweep.plans.suite import run_suite
from featuresweep.queries import loading
from featuresweep.sinks.results import get_results_table
from featuresweep.sources.deliveries import CsvSource
from featuresweep.sources.descriptor import parse_descriptor_schema
from featuresweep.sources.lines import parse_lines, read_lines
from featuresweep.streaming.records import start_loading
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql

EXAMPLE = str(Path(__file__).parent.parent / "examples" / "suite.json")


def export_text_files(data_dir, output_dir, sql):
    """Write the ``(path, line)`` rows returned by the SQL query to text files."""
    for row in run_sql(data_dir, sql).to_pylist():
        path = output_dir / row["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8") as file:
            print(row["line"], file=file)


def write_config(config_dir, config):
    (config_dir / "config.json").write_text(json.dumps(config))
    return str(config_dir / "config.json")


@pytest.fixture(scope="module")
def example(sample_dir, tmp_path_factory):
    """Export the sample lines to temporary files and return the example config pointing at them."""
    input_dir = tmp_path_factory.mktemp("files")
    export_text_files(
        sample_dir,
        input_dir,
        "SELECT dataset || '/columns.txt' AS path, line FROM descriptor_lines ORDER BY line_no",
    )
    export_text_files(
        sample_dir,
        input_dir,
        "SELECT 'intrusion/' || file_name AS path, line FROM connection_lines ORDER BY line_id",
    )
    export_text_files(
        sample_dir,
        input_dir,
        "SELECT 'banknote/' || file_name AS path, line FROM banknote_lines ORDER BY line_id",
    )
    return json.loads(Path(EXAMPLE).read_text().replace("data/", f"{input_dir}/"))


def test_file_scan_matches_raw_lines_table_scan(spark, sample_dir, example):
    source = CsvSource(INTRUSION, **example["inputs"]["intrusion"])
    expected = (
        loading.descriptor_csv_scan(spark, sample_dir)
        .filter("set_name = 'test_hard'")
        .drop("line_id")
    )
    assert_same_rows(
        source.scan(spark, ["test_hard"]).select(expected.columns).collect(),
        expected.collect(),
    )
    with pytest.raises(ValueError, match="Unknown set 'test'"):
        source.scan(spark, ["test"])


@pytest.mark.parametrize("split_bytes", [300, 1 << 20])
def test_line_numbers_are_independent_of_file_splits(spark, tmp_path, split_bytes):
    lines = [f"line {i}" if i % 7 else "" for i in range(1, 1001)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]))
    (tmp_path / "b.txt").write_bytes("\r\n".join(lines[100:]).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    assert sorted(
        read_lines(session, str(tmp_path)).select("line_id", "line").collect()
    ) == list(enumerate(lines, 1))


def test_parses_quoted_fields_and_special_column_names(spark):
    schema = parse_descriptor_schema(
        ["it's,symbolic", "", "a.b `c`\\,continuous"], ["it's"]
    )
    # Synthetic lines covering CSV parsing edge cases.
    expected = {
        '"say ""hi"", then go",1e3': ('say "hi", then go', 1000.0),
        " padded ,-Inf": (" padded ", float("-inf")),
        'in"side,1f': ('in"side', None),
        "#not a comment,-.5": ("#not a comment", -0.5),
        "wide,2" + "," * 50_000: ("wide", 2.0),
        ",-": (None, None),
    }
    parsed_df = parse_lines(
        spark.createDataFrame([(line,) for line in expected], "line string"), schema
    )
    assert parsed_df.columns == ["line", "it's", "a.b `c`\\"]
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.characters(codec="utf-8") | st.sampled_from('\uffff\ufeff\x00\r\n",#\\')
        ),
        min_size=1,
    )
)
def test_arbitrary_text_does_not_corrupt_other_fields_or_lines(spark, characters):
    texts = ["\uffff", *map("".join, characters)]
    fields = [
        '"' + text.replace('"', '""') + '"' if {'"', ","} & set(text) else text
        for text in texts
    ]
    lines = [
        line
        for text, field in zip(texts, fields)
        for line in (f"1,{field},2", text, "3,clean,4")
    ]
    lines_df = create_small_df(spark, enumerate(lines), "no int, line string").coalesce(
        1
    )
    parsed_rows = sorted(
        parse_lines(lines_df, parse_descriptor_schema(["a", "b", "c"], ["b"])).collect()
    )
    assert [row[2:] for row in parsed_rows[::3]] == [
        (1, text or None, 2) for text in texts
    ]
    assert {row[2:] for row in parsed_rows[2::3]} == {(3, "clean", 4)}


@pytest.mark.parametrize(
    "lines", [[], ["a,continuous", "A,continuous"], ["line_id,continuous"]]
)
def test_invalid_descriptors_are_rejected(lines):
    with pytest.raises(ValueError):
        parse_descriptor_schema(lines, [])


@pytest.mark.parametrize("as_stream", [False, True])
def test_each_file_is_loaded_exactly_once(spark, example, tmp_path, as_stream):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "loaded")
    input_dir.mkdir()
    source = CsvSource(
        BANKNOTE,
        example["inputs"]["banknote"]["descriptor"],
        {"banknote": str(input_dir)},
    )

    def run_load():
        if not as_stream:
            return load_delivery(spark, source, output_dir)
        query, target = start_loading(
            source.stream(spark), BANKNOTE, source.schema(spark), output_dir
        )
        query.awaitTermination()
        return target

    (input_dir / "first.txt").write_text(
        "1,2,3,4,0\n1,2,3,4,0\n\n1,2,?,4,1\n1,2,Inf,4,1\n1,2,3,4,2\n"
    )
    run_load()
    assert len(run_load().ledger.loads()) == 1
    (input_dir / "second.txt").write_text("5,6,7,8,1\n")
    target = run_load()

    assert sorted(
        row.variance for row in target.read_records("banknote").collect()
    ) == [1, 1, 5]
    expected_rejects = [(3, "", "blank"), (4, "1,2,?,4,1", "missing")]
    expected_rejects += [
        (5, "1,2,Inf,4,1", "out_of_range"),
        (6, "1,2,3,4,2", "unknown_class"),
    ]
    ledger_rows = sorted(target.ledger.read().collect())
    line_no = col("line_id") - ledger_rows[0].first_line_id + 1
    assert (
        sorted(target.read_quarantine().select(line_no, "line", "reason").collect())
        == expected_rejects
    )
    assert [row[2:-2] for row in ledger_rows] == [
        (6, 1, 1, 1, 1, 2, 2),
        (1, 0, 0, 0, 0, 1, 0),
    ]


def test_line_ids_are_unique_and_independent_of_batching_order_and_directory(
    spark, example, tmp_path
):
    dataset = replace(BANKNOTE, set_names=("a", "b"))
    descriptor = example["inputs"]["banknote"]["descriptor"]

    def load_batches(base_dir, batches, as_stream):
        for name in dataset.set_names:
            (base_dir / name).mkdir(parents=True)
        source = CsvSource(
            dataset, descriptor, {"a": f"{base_dir}/a", "b": f"{base_dir}/b/*.txt"}
        )
        for file_names in batches:
            for name in file_names:
                (base_dir / name).write_text(
                    "".join(f"{i},{len(name)},3,4,{i % 2}\n" for i in range(100))
                )
            if as_stream:
                query, target = start_loading(
                    source.stream(spark),
                    dataset,
                    source.schema(spark),
                    f"{base_dir}/out",
                )
                query.awaitTermination()
            else:
                target = load_delivery(spark, source, f"{base_dir}/out")
        return sorted(target.read_records().drop("file_name").collect())

    first = "a/one.txt"
    second = "b/one.txt"
    third = "a/it's 100%.txt"
    single_batch_rows = load_batches(
        tmp_path / "x", [[first, second, third]], as_stream=False
    )
    assert (
        len({row.line_id for row in single_batch_rows}) == len(single_batch_rows) == 300
    )
    assert (
        load_batches(
            tmp_path / "y" / "deeper", [[second], [first, third]], as_stream=False
        )
        == single_batch_rows
    )
    assert (
        load_batches(tmp_path / "z", [[third, second], [first]], as_stream=True)
        == single_batch_rows
    )


def test_incremental_load_skips_loaded_files_and_rejects_id_collisions(
    spark, example, tmp_path
):
    source = CsvSource(
        BANKNOTE,
        example["inputs"]["banknote"]["descriptor"],
        {"banknote": f"{tmp_path}/in"},
    )
    for name in ("in/first.txt.gz", "moved/first.txt.gz"):
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(gzip.compress(b"1,2,3,4,0\n"))
    load_delivery(spark, source, f"{tmp_path}/out")
    # Corrupt the loaded file so that any attempt to read it again fails.
    (tmp_path / "in/first.txt.gz").write_text("not compressed")
    (tmp_path / "in/second.txt").write_text("5,6,7,8,1\n")
    assert load_delivery(spark, source, f"{tmp_path}/out").read_records().count() == 2
    with pytest.raises(ValueError, match="shares line ids"):
        load_delivery(
            spark,
            replace(source, files={"banknote": f"{tmp_path}/moved"}),
            f"{tmp_path}/out",
        )


def test_records_from_interrupted_load_are_not_read(
    spark, example, tmp_path, monkeypatch
):
    source = CsvSource(BANKNOTE, **example["inputs"]["banknote"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            "featuresweep.plans.loading.LoadTarget._count_per_file", lambda *_: 1 / 0
        )
        load_delivery(spark, source, str(tmp_path))
    target = load_delivery(spark, source, str(tmp_path))
    assert target.read_records().count() == target.ledger.read().first().n_loaded > 0
    with pytest.raises(ValueError, match="no checkpoint"):
        start_loading(
            source.stream(spark), BANKNOTE, source.schema(spark), str(tmp_path)
        )


def test_example_config_matches_standard_suite():
    assert tuple(Config.read(EXAMPLE).experiments) == STANDARD_SUITE


def test_suite_command(spark, sample_dir, example, tmp_path):
    main(
        [
            "suite",
            write_config(tmp_path, example),
            "--output",
            str(tmp_path / "out"),
            "--run-id",
            "42",
        ]
    )

    results_df = (
        get_results_table(spark, str(tmp_path / "out"))
        .read(only="svm")
        .filter("run_id = 42")
    )
    splits = [
        brute_force.read_connections(sample_dir, name, raw=True)
        for name in INTRUSION_FULL.sets
    ]
    rows = brute_force.run_sweep(
        brute_force.connection_examples, *splits, INTRUSION_FULL.ks, teachers=splits
    )
    expected = [(row["k"], row["svm_au_roc"], row["svm_au_pr"]) for row in rows]
    assert results_df.count() == 41
    assert_same_rows(
        results_df.filter("train_set = 'train_full'")
        .select("k", "au_roc", "au_pr")
        .collect(),
        expected,
    )


@pytest.mark.parametrize(
    "mistake",
    [
        {"dataset": "Intrusion"},
        {"test_set": "test"},
        {"k_step": 0},
        {"k_to": 3},
        {"fit_on": "all"},
        {"kstep": 1},
    ],
)
def test_invalid_experiment_config_fails_fast(example, tmp_path, mistake):
    config = example | {
        "experiments": [example["experiments"][0], example["experiments"][1] | mistake]
    }
    with pytest.raises(SystemExit):
        main(
            ["suite", write_config(tmp_path, config), "--output", str(tmp_path / "out")]
        )
    assert not (tmp_path / "out").exists()


def test_experiment_without_input_files_fails_fast(spark, example, tmp_path):
    source = CsvSource(INTRUSION, **example["inputs"]["intrusion"])
    for sources in (
        [source],
        [replace(source, files={"train_full": source.files["train_full"]})],
    ):
        with pytest.raises(ValueError, match="No (input|files)"):
            run_suite(spark, sources, STANDARD_SUITE, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_custom_dataset_end_to_end(spark, tmp_path):
    # Synthetic machine readings: hot machines of kind "b" tend to fail.
    states = ["failed" if i % 11 + 3 * (i % 3 == 0) > 8 else "fine" for i in range(300)]
    lines = [
        f"{'ab'[i % 3 == 0]},{i % 11},{i % 4},{state}" for i, state in enumerate(states)
    ]
    (tmp_path / "readings.csv").write_text("\n".join(lines))
    (tmp_path / "columns.txt").write_text(
        "kind,symbolic\nheat,continuous\nshift,continuous\nstate,symbolic"
    )
    dataset = {
        "name": "machines",
        "key": "id",
        "classes": ["fine", "failed"],
        "set_names": ["all"],
        "recipe": "minmax",
    }
    config = {
        "datasets": [dataset | {"target": "state", "text_columns": ["kind", "state"]}],
        "inputs": {
            "machines": {
                "descriptor": f"{tmp_path}/columns.txt",
                "files": {"all": f"{tmp_path}/readings.csv"},
            }
        },
        "experiments": [
            {
                "dataset": "machines",
                "train_set": "all",
                "test_set": "all",
                "k_to": 3,
                "models": ["nb"],
            }
        ],
    }
    config_path, loaded_dir, model_dir, output_dir = write_config(tmp_path, config), *(
        str(tmp_path / name) for name in "abc"
    )

    main(["load", config_path, "machines", "--output", loaded_dir])
    main(["sweep", config_path, "1", "--loaded", loaded_dir, "--output", output_dir])
    main(
        [
            "train",
            config_path,
            "machines",
            "--loaded",
            loaded_dir,
            "--set",
            "all",
            "--k",
            "2",
            "--model",
            model_dir,
        ]
    )
    main(
        ["score", config_path, "machines", "--model", model_dir, "--output", output_dir]
    )

    assert sorted(
        row.k
        for row in get_results_table(spark, output_dir)
        .read()
        .filter("au_roc IS NOT NULL")
        .collect()
    ) == [2, 3]
    assert list(
        json.loads(Path(model_dir, "model.json").read_text())["models"][0]["weights"]
    ) == ["kind", "heat"]
    assert (
        spark.read.parquet(f"{output_dir}/scores")
        .filter("svm_class IN ('fine', 'failed')")
        .count()
        == 300
    )


def test_import_and_query_commands(spark, odd_dir, tmp_path):
    svm_report_sql = "FROM report_lines WHERE file_name LIKE '%svm%' ORDER BY line_id"
    export_text_files(
        odd_dir, tmp_path, f"SELECT 'old/svm.txt' AS path, line {svm_report_sql}"
    )
    main(["import-reports", str(tmp_path / "old"), "--output", str(tmp_path)])
    main(
        [
            "query",
            "report_import",
            odd_dir,
            "--keep-in",
            f"{tmp_path}/kept",
            "--save",
            f"{tmp_path}/saved",
        ]
    )

    imported_rows, persisted_rows, saved_rows = (
        spark.read.parquet(f"{tmp_path}/{name}")
        .filter("model = 'svm'")
        .drop("line_id", "file_name", "load")
        .collect()
        for name in ("imported_results", "kept/imported_results", "saved")
    )
    assert len(imported_rows) == 48
    assert_same_rows(imported_rows, saved_rows)
    assert_same_rows(persisted_rows, saved_rows)
