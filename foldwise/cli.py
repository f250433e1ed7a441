"""Run a job from the command line: python -m foldwise JOB --source ... --output ..."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldwise.plans import preparation, scoring, studies
from foldwise.plans.outputs import job_outputs
from foldwise.plans.preparation import PASSENGER_CSV_LAYOUT, set_up
from foldwise.session import build_session
from foldwise.sources.csv_lines import read_lines
from foldwise.sources.published import latest
from foldwise.streaming import starters


def ingest(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load passenger CSV files into a typed table, quarantining malformed lines."""
    return (
        PASSENGER_CSV_LAYOUT.publish(read_lines(spark, source), output)
        .groupBy("status")
        .count()
    )


def score(
    spark: SparkSession, source: str, output: str, model: str, id_column: str
) -> DataFrame:
    """Score new Parquet rows with a published model and append them to the predictions table."""
    loaded_model = scoring.load_model(spark, model)
    return scoring.score_new_rows(
        spark.read.parquet(source), loaded_model, output, id_column
    )


def give_reasons(
    spark: SparkSession, source: str, output: str, model: str, id_column: str
) -> DataFrame:
    """Score Parquet rows with a published model and explainer, adding the top three reasons."""
    with job_outputs(spark, output) as outputs:
        reasons_df = scoring.explain_predictions(
            spark.read.parquet(source), model, id_column
        )
        return outputs.write_rows("reasons", reasons_df)


BATCH_JOBS = (
    ingest,
    set_up,
    studies.regress_fare,
    studies.train_logistic,
    studies.explain_logistic,
    studies.weigh_features,
    studies.tune_neighbors,
    studies.tune_svm,
    studies.tune_tree,
    studies.train_forest,
    studies.tune_boosting,
    studies.tune_penalties,
    studies.compare_tree_models,
    studies.train_network,
    studies.search_networks,
    score,
    give_reasons,
)
STREAM_JOBS = (
    starters.watch_files,
    starters.watch_bookings,
    starters.watch_unknown_values,
    starters.watch_thresholds,
    starters.watch_daily_metrics,
    starters.watch_entries,
    starters.watch_providers,
    starters.watch_line,
)
REQUIRED_OPTIONS = {
    "source": {"help": "the CSV or Parquet files to read"},
    "output": {"help": "the folder for the results"},
    "model": {"help": "the output folder of a study"},
    "id_column": {"help": "the column that identifies a row"},
    "passengers": {"help": "the Parquet files of the training passengers"},
    "row": {"help": "prepared features by name, as JSON", "type": json.loads},
}
PREPROCESSING_PRESETS = {
    "passengers": preparation.PASSENGERS,
    "customers": preparation.CUSTOMERS,
    "customers-by-provider": preparation.CUSTOMERS_BY_PROVIDER,
    "any": preparation.ANY_TABLE,
}
PRESET_OPTIONS = {"label": str, "id_column": str, "seed": int, "test_share": float}


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(prog="foldwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*BATCH_JOBS, *STREAM_JOBS):
        name = job.__name__.replace("_", "-")
        parameters = inspect.signature(job).parameters
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for option, kwargs in REQUIRED_OPTIONS.items():
            if option in parameters:
                command.add_argument(_format_flag(option), required=True, **kwargs)
        if "recipe" in parameters:
            command.add_argument(
                "--recipe", choices=PREPROCESSING_PRESETS, default="passengers"
            )
            for option, arg_type in PRESET_OPTIONS.items():
                command.add_argument(
                    _format_flag(option), type=arg_type, default=argparse.SUPPRESS
                )
        if job in STREAM_JOBS:
            command.add_argument(
                "--once", action="store_true", help="stop when caught up"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    once = options.pop("once", False)
    if "recipe" in options:
        overrides = {
            name: options.pop(name) for name in PRESET_OPTIONS if name in options
        }
        options["recipe"] = dataclasses.replace(
            PREPROCESSING_PRESETS[options["recipe"]], **overrides
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("foldwise").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()

    if job in BATCH_JOBS:
        job(spark, **options).show(25)
        print(f"published {latest(spark, options['output'])}")
        return
    monitor, stream = job(spark, **options)
    if once:
        monitor.catch_up(stream).show(25)
    else:
        monitor.start(stream).awaitTermination()
