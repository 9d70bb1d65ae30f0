"""CLI: ``python -m featuresweep <command>``, or ``spark-submit featuresweep/__main__.py <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from featuresweep import folders
from featuresweep.config import Config
from featuresweep.plans.classifier import Classifier, score_delivery
from featuresweep.plans.loading import LoadTarget
from featuresweep.plans.report_import import import_reports
from featuresweep.plans.restart import resume_suite
from featuresweep.plans.suite import run_suite
from featuresweep.plans.sweep import AUC_METRICS, pivot_by_model
from featuresweep.queries.catalog import QUERIES
from featuresweep.session import build_session
from featuresweep.sources.deliveries import RawSource
from featuresweep.sources.lines import read_lines
from featuresweep.streaming.records import start_loading

MAX_DISPLAY_ROWS = 100


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _load_delivery(spark: SparkSession, source: RawSource, base_dir: str) -> LoadTarget:
    target = LoadTarget.at(
        spark, f"{base_dir}/{source.dataset.name}", source.dataset, source.schema(spark)
    )
    if not target.ledger.loads():
        raise ValueError(
            f"Nothing of {source.dataset.name} has been loaded into {base_dir}"
        )
    return target


def _run_suite_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the experiments from raw files, appending to the results table and the text reports."""
    sources = list(arguments.config.deliveries.values())
    experiments = arguments.config.experiments
    results_df = run_suite(
        spark, sources, experiments, arguments.output, arguments.run_id
    )
    key_columns = ["experiment_no", "dataset", "train_set", "test_set", "k"]
    _show(pivot_by_model(results_df, key_columns, AUC_METRICS).orderBy(*key_columns))


def _run_load_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load a dataset's new files into a typed table, quarantine invalid rows and update the ledger."""
    source = arguments.config.delivery(arguments.dataset)
    output = f"{arguments.output}/{arguments.dataset}"
    lines_df = source.stream(spark)
    schema = source.schema(spark)
    streaming_query, target = start_loading(
        lines_df, source.dataset, schema, output, arguments.every
    )
    streaming_query.awaitTermination()
    _show(target.ledger.read())


def _run_sweep_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the experiments on loaded records and write results and reports. Rerun to resume an interrupted run."""
    config = arguments.config
    names = {experiment.dataset.name for experiment in config.experiments}
    records = {
        name: _load_delivery(
            spark, config.delivery(name), arguments.loaded
        ).read_records()
        for name in names
    }
    resume_suite(records, config.experiments, arguments.output, arguments.run_id)


def _run_train_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Fit preprocessing, feature selection and three models on a loaded set, and save them."""
    source = arguments.config.delivery(arguments.dataset)
    source.dataset.require_sets([arguments.set])
    if folders.exists(spark, arguments.model):
        raise FileExistsError(f"{arguments.model} exists already; name a new folder")
    train_df = _load_delivery(spark, source, arguments.loaded).read_records(
        arguments.set
    )
    Classifier.fit(train_df, source.dataset, arguments.k).save(spark, arguments.model)


def _run_score_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Score a dataset's raw files with a saved model."""
    _show(
        score_delivery(
            spark,
            arguments.model,
            arguments.config.delivery(arguments.dataset),
            arguments.output,
        )
    )


def _run_import_reports_command(
    spark: SparkSession, arguments: argparse.Namespace
) -> None:
    """Read text reports named <model>.txt into a table."""
    _show(import_reports(read_lines(spark, arguments.reports), arguments.output))


def _run_query_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables."""
    query = QUERIES[arguments.name]
    if arguments.keep_in:
        if "output" not in inspect.signature(query).parameters:
            raise ValueError(
                f"{arguments.name} stores nothing; use --save for its result"
            )
        query = partial(query, output=arguments.keep_in)
    result_df = query(spark, arguments.data_dir)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        _show(result_df)


_ARGUMENTS = {
    "config": {"help": "JSON file with the inputs and experiments"},
    "dataset": {"help": "name of a data set among the inputs"},
    "reports": {"nargs": "+", "help": "report files, folders or patterns"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": f"one of: {', '.join(QUERIES)}",
    },
    "data_dir": {"help": "folder of <table>.parquet"},
    "--output": {"required": True, "help": "folder to append to"},
    "--loaded": {"required": True, "help": "output folder of the load command"},
    "--model": {"required": True, "help": "folder of the saved model"},
    "--set": {"required": True, "help": "set to train on"},
    "--k": {"type": int, "help": "number of features to keep (default: all)"},
    "--run-id": {
        "type": int,
        "help": "id under which results are stored (default: the time)",
    },
    "run_id": {"type": int, "help": "id under which results are stored and looked up"},
    "--every": {
        "help": "keep watching the input folders at this interval, such as '1 minute'"
    },
    "--keep-in": {
        "help": "folder for the tables and reports that the query stores; a stream resumes from it"
    },
    "--save": {"help": "new folder to write the result to, instead of showing it"},
}
_COMMANDS = {
    "suite": (_run_suite_command, ["config", "--output", "--run-id"]),
    "load": (_run_load_command, ["config", "dataset", "--output", "--every"]),
    "sweep": (_run_sweep_command, ["config", "run_id", "--loaded", "--output"]),
    "train": (
        _run_train_command,
        ["config", "dataset", "--loaded", "--set", "--k", "--model"],
    ),
    "score": (_run_score_command, ["config", "dataset", "--model", "--output"]),
    "import-reports": (_run_import_reports_command, ["reports", "--output"]),
    "query": (_run_query_command, ["name", "data_dir", "--keep-in", "--save"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Invalid arguments or configuration fail before any data is read."""
    parser = argparse.ArgumentParser(
        prog="featuresweep", description="Feature selection experiments on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, argument_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in argument_names:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    arguments = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("featuresweep").setLevel(logging.INFO)
    try:
        if "config" in arguments:
            arguments.config = Config.read(arguments.config)
        arguments.run(build_session(), arguments)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.error(str(error))
