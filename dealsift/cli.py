"""Screen trade news, prepare the deal tracker, train the deal classifier and label new descriptions."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from dealsift.frames import require_columns
from dealsift.functions.keywords import KeywordRules
from dealsift.jobs import hosted_model, prediction, preparation, stages
from dealsift.jobs.training import LearningTask
from dealsift.jobs.triage import article_sheet, triage_sheet, write_sheet
from dealsift.models import store
from dealsift.models.base import LabelModel
from dealsift.models.mini_batch import TrainingSettings
from dealsift.models.networks import HashedLinear
from dealsift.operators import model_calls, predictions, screening
from dealsift.operators.splitting import SEED, VALIDATION_SHARE
from dealsift.plans.catalogue import get_all_queries
from dealsift.session import build_session
from dealsift.sources import files, storage
from dealsift.sources.tables import table_path
from dealsift.sources.versions import read_output

log = logging.getLogger("dealsift")

_MODEL_HELP = "a trained model's folder, or a data folder with the saved_models table"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(spark or build_session(options.master), options)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dealsift", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if it is not given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    sub = add_command("triage", _run_triage)
    sub.add_argument(
        "articles",
        help="a .csv, .parquet or .xlsx table with the text in its second column",
    )
    sub.add_argument("output")
    mode_group = sub.add_mutually_exclusive_group(required=True)
    mode_group.add_argument(
        "--responder", metavar="MODULE:FUNCTION", help="a function from prompt to reply"
    )
    mode_group.add_argument("--replies", help="the log of earlier model calls")
    mode_group.add_argument(
        "--offline", action="store_true", help="judge by the keyword rules alone"
    )
    sub.add_argument(
        "--rules",
        help="a keyword rule table; without it the built-in technology tags apply",
    )
    sub.add_argument(
        "--templates",
        help="a prompt template table; without it the built-in prompts apply",
    )
    sub.add_argument(
        "--pause",
        type=float,
        default=model_calls.DEFAULT_PAUSE_SECONDS,
        help="seconds after each call",
    )
    sub.add_argument(
        "--callers", type=int, help="how many tasks call the model side by side"
    )
    sub.add_argument(
        "--instalment",
        type=int,
        default=hosted_model.CALLS_PER_BATCH,
        help="calls per caller between saves",
    )
    sub.add_argument(
        "--retry-failures",
        action="store_true",
        help="ask again where an earlier run's call failed",
    )

    sub = add_command("prepare", _run_prepare)
    sub.add_argument("tracker", help="a .csv or .parquet tracker, or .xlsx workbooks")
    sub.add_argument("output")

    sub = add_command("train", _run_train)
    sub.add_argument("tracker", help="a .csv or .parquet tracker, or .xlsx workbooks")
    sub.add_argument("folder", help="gets the subfolders training_data and model")
    sub.add_argument(
        "--regenerate",
        action="store_true",
        help="write the training file anew even if there is one",
    )
    sub.add_argument(
        "--validation-share",
        type=float,
        default=VALIDATION_SHARE,
        help="default: %(default)s",
    )
    sub.add_argument(
        "--split-seed", type=int, default=SEED, help="default: %(default)s"
    )
    sub.add_argument(
        "--shards",
        type=int,
        default=0,
        help="tasks that train side by side; 0 goes by the data",
    )
    sub.add_argument(
        "--buckets",
        type=int,
        default=HashedLinear.buckets,
        help="hash buckets for the tokens",
    )
    for name, default in asdict(TrainingSettings()).items():
        sub.add_argument(
            f"--{name.replace('_', '-')}",
            type=type(default),
            default=default,
            help=f"default: {default}",
        )

    sub = add_command("predict", _run_predict)
    sub.add_argument(
        "input", help="a .csv, .parquet or .xlsx table with a Description column"
    )
    sub.add_argument("output", nargs="?", help="by default predictions_<date>_<time>")
    sub.add_argument(
        "threshold", nargs="?", type=float, default=predictions.DEFAULT_THRESHOLD
    )
    sub.add_argument("--model", required=True, help=_MODEL_HELP)

    sub = add_command("label", _run_label)
    sub.add_argument("texts", nargs="+")
    sub.add_argument("--model", required=True, help=_MODEL_HELP)
    sub.add_argument("--threshold", type=float, default=predictions.DEFAULT_THRESHOLD)

    sub = add_command("export", _run_export)
    sub.add_argument("output", help="the output path of a job")
    sub.add_argument(
        "table",
        help="such as results, counts, Predictions, Summary_Statistics or Model_Info",
    )
    sub.add_argument("target", help="a new .csv or .parquet folder")

    sub = add_command("query", _run_query)
    sub.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="one of: %(choices)s"
    )
    sub.add_argument("data_dir")
    sub.add_argument(
        "--output", help="a new .parquet or .csv folder for the whole result"
    )
    return parser


def _run_triage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Judge, summarise and tag articles."""
    if options.offline and not options.rules:
        raise ValueError("--offline needs --rules")
    rules = KeywordRules.technology_defaults()
    if options.rules:
        rules = KeywordRules.from_table(files.read_file(spark, options.rules))

    if options.responder:
        call_settings = (
            options.pause,
            options.callers,
            options.instalment,
            options.retry_failures,
        )
        model = hosted_model.HostedModel(
            pkgutil.resolve_name(options.responder), *call_settings
        )
        templates = options.templates and model_calls.templates_by_stage(
            files.read_file(spark, options.templates)
        )
        with article_sheet(spark, options.articles) as articles_df:
            hosted_model.triage_with_model(
                articles_df, model, rules, options.output, templates
            )
    elif options.replies:
        triage_sheet(spark, options.articles, options.replies, rules, options.output)
    else:
        with article_sheet(spark, options.articles) as articles_df:
            write_sheet(
                screening.triage_by_keywords(articles_df, rules),
                articles_df,
                options.output,
            )
    counts_df = read_output(spark, options.output, "counts")
    counts_df.orderBy(counts_df["article_count"].desc()).show(truncate=False)


def _run_prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the training file from the tracker."""
    preparation.prepare_file(spark, options.tracker, options.output)


def _run_train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Prepare and train, reusing whichever stage is already finished."""
    settings = TrainingSettings(
        **{
            field.name: getattr(options, field.name)
            for field in fields(TrainingSettings)
        }
    )
    task = LearningTask(
        network=HashedLinear(options.buckets),
        validation_share=options.validation_share,
        split_seed=options.split_seed,
        shards=options.shards,
    )
    for result in stages.prepare_and_train(
        spark, options.tracker, options.folder, options.regenerate, settings, task
    ):
        log.info("Stage %s: %s, %d rows", *result)


def _run_predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Label a table of descriptions and store predictions, statistics and run information."""
    model = _load_model(spark, options.model)
    with files.numbered_records(spark, options.input) as descriptions_df:
        require_columns(descriptions_df.drop("row_no"), ["description"])
        result_df = prediction.predict_descriptions(
            descriptions_df, model, options.output, options.threshold
        )
    predictions.preview_predictions(
        result_df.orderBy("row_no").limit(3), "row_no"
    ).show(truncate=False, vertical=True)


def _run_label(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the labels of a few texts."""
    result_df = prediction.predict_texts(
        spark, _load_model(spark, options.model), options.texts, options.threshold
    )
    for row in result_df.orderBy("text_no").take(len(options.texts)):
        print(row.text)
        for label in sorted(
            label for label, is_predicted in row.predictions.items() if is_predicted
        ):
            print(f"  {label}: {row.confidence_scores[label]:.3f}")


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a table of a job's newest output, for example as CSV for a spreadsheet, in the input's order."""
    df = read_output(spark, options.output, options.table)
    sort_columns = [
        name
        for name in ("row_no", "file_id", "record_no", "line_no")
        if name in df.columns
    ]
    files.write_file(df.orderBy(*sort_columns) if sort_columns else df, options.target)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the ready-made queries on a data folder."""
    result_df = get_all_queries()[options.name](spark, options.data_dir)
    if options.output:
        files.write_file(result_df, options.output)
    else:
        result_df.show(truncate=60)


def _load_model(spark: SparkSession, path: str) -> LabelModel:
    if storage.exists(spark, table_path(path, "saved_models")):
        return store.load_latest_model(spark, path)
    return store.load_model(spark, path)
