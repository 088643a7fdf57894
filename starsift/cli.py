"""Command-line interface: `python -m starsift <job> <data_dir> [options]`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from starsift.errors import (
    ConfigurationError,
    MissingModelError,
    MissingTableError,
    ModelSizeError,
    SchemaError,
)
from starsift.plans import (
    complaints,
    evaluation,
    features,
    ingest,
    insight,
    lookup,
    profile,
    ratings,
    recommenders,
    refresh,
    scoring,
    serving,
    text,
    training,
)
from starsift.session import build_session
from starsift.sources.tables import save_table
from starsift.streaming import files, requests, sentiment
from starsift.streaming import ratings as rating_stream

_BATCH_MODULES = (ingest, text, profile, features, training, scoring, complaints)
_RECOMMENDER_MODULES = (
    ratings,
    recommenders,
    evaluation,
    serving,
    lookup,
    insight,
    refresh,
)
_STREAMING_MODULES = (files, sentiment, requests, rating_stream)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name)
    for module in (*_BATCH_MODULES, *_RECOMMENDER_MODULES, *_STREAMING_MODULES)
    for name in module.__all__
}

_OPTION_HELP = {
    "output_dir": "folder for the job's tables (default: a new folder under spark.checkpoint.dir)",
    "model_dir": "folder with saved_models and model_terms (default: the data folder)",
    "release_dir": "output folder of a job that published a release",
    "csv_dir": "folder of CSV files (default: the table review_files, laid out as files)",
    "fallback_encoding": "single-byte encoding of the files that are not UTF-8, such as cp1252",
    "reviews_dir": "folder where Parquet files of reviews land (default: replay the table)",
    "requests_dir": "folder where Parquet files of requests land (default: replay the table)",
    "changes_dir": "folder where Parquet files of changes land (default: replay the table)",
    "max_train_rows": "most labelled reviews to fit on; all are scored (default: %(default)s)",
    "exact_neighbours": "oversample towards the true nearest neighbours, whatever the search costs",
    "tagger_dir": "output folder of an earlier run, whose tagger to apply",
    "keep_running": "wait for more files instead of stopping when all have been handled",
    "user": "answer for this one name only",
    "csv_file": "the file to import (default: reviews.csv in the data folder)",
    "lists_dir": "output folder of an earlier run, to answer from",
    "method": "user or item (default: both)",
    "recommender_dir": "output folder of an earlier run, to answer from",
    "ratings_table": "table of the new users' user_id, item_id and rating",
}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    help_text = _OPTION_HELP.get(parameter.name, "default: %(default)s")
    if default is False:
        subparser.add_argument(flag, action="store_true", help=help_text)
    else:
        subparser.add_argument(
            flag,
            type=str if default is None else type(default),
            default=default,
            help=help_text,
        )


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword parameter of that job."""
    parser = argparse.ArgumentParser(
        prog="starsift", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-as", metavar="PATH", help="also store the returned rows as a table"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print (default: 20)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("save_as")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
        (save_table(result_df, output_path) if output_path else result_df).show(
            n_rows, truncate=60
        )
    except (
        ConfigurationError,
        MissingModelError,
        MissingTableError,
        ModelSizeError,
        SchemaError,
    ) as exc:
        print(f"starsift: {exc}", file=sys.stderr)
        return 1
    return 0
