"""Run one job: ``python -m reelmood <job> --data-dir <folder> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from reelmood.functions.labels import DEFAULT_MODEL, TFIDF
from reelmood.operators import forest, word2vec
from reelmood.plans import (
    corpus,
    evaluation,
    features,
    increments,
    preprocessing,
    profiling,
    reports,
    scoring,
    training,
    tuning,
)
from reelmood.plans.inputs import load_analyzer, load_word_lists
from reelmood.session import create_session
from reelmood.sources.folders import publish_table
from reelmood.sources.model_store import load_features, load_models
from reelmood.streaming import reviews, submissions
from reelmood.streaming.runner import FILES_PER_BATCH, StreamTarget, read_input_stream

BATCH_MODULES = (
    corpus,
    preprocessing,
    features,
    training,
    tuning,
    evaluation,
    scoring,
    increments,
    profiling,
    reports,
)
STREAM_MODULES = {"reviews": reviews, "submissions": submissions}

OPTION_HELP = {
    "data_dir": "folder of input tables and word lists",
    "output_dir": "folder for everything that the job stores",
    "model_dir": "folder of saved models (default: the data folder)",
    "reports_dir": "the 'reports' folder of training runs (default: the table run_reports)",
    "source_dir": "folder with one subfolder of files per source split",
    "source_format": "parquet, orc, json or csv (default: parquet)",
    "run_dir": "output folder of an earlier run",
    "model": f"name of the saved model (default: {DEFAULT_MODEL})",
    "models": "names of the saved models (default: all)",
    "default_word_lists": "use the built-in stop list and nouns instead of those in the data folder",
    "min_count": f"occurrences that a word needs to get a vector (default: {word2vec.MIN_COUNT})",
    "vector_partitions": f"tasks that train word vectors side by side (default: {word2vec.PARTITIONS})",
    "max_training_rows": f"most labelled reviews that a forest is grown on (default: {forest.MAX_TRAINING_ROWS})",
    "inbox": "folder in which Parquet files arrive",
    "interval": "keep running and look for files this often, such as '1 minute'",
}
# Extra argparse settings for non-string options.
OPTION_KWARGS = {
    "models": {"nargs": "+"},
    "default_word_lists": {"action": "store_true"},
    **dict.fromkeys(
        ("min_count", "vector_partitions", "max_training_rows"), {"type": int}
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(prog="reelmood", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        job: Callable, required: Sequence[str], optional: Sequence[str]
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        for name in dict.fromkeys([*required, *optional]):
            flag = f"--{name.replace('_', '-')}"
            kwargs = OPTION_KWARGS.get(name, {})
            command.add_argument(
                flag, required=name in required, help=OPTION_HELP[name], **kwargs
            )
        command.add_argument(
            "--show", type=int, default=20, help="number of result rows to print"
        )
        command.set_defaults(job=job)
        return command

    for module in BATCH_MODULES:
        for job in discover_jobs(module):
            _, *parameters = inspect.signature(job).parameters.values()
            required = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            optional = [parameter.name for parameter in parameters] + ["output_dir"]
            add_command(job, required, optional).set_defaults(run=run_batch)
    for table, module in STREAM_MODULES.items():
        for job in discover_jobs(module):
            optional = ["model_dir", "default_word_lists", "interval"]
            if "analyzer" in inspect.signature(job).parameters:
                optional.append("model")
            command = add_command(job, ["data_dir", "inbox", "output_dir"], optional)
            command.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
            command.add_argument(
                "--state-partitions", type=int, help="fixed by the job's first start"
            )
            command.set_defaults(run=run_stream, table=table)
    return parser


def run_batch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a batch job. If an output directory is set, write the result there under ``results/<job>``."""
    parameters = inspect.signature(options.job).parameters
    job_kwargs = {
        name: value
        for name, value in vars(options).items()
        if name in parameters and value is not None
    }
    result = options.job(spark, **job_kwargs)
    if options.output_dir:
        return publish_table(
            result, f"{options.output_dir}/results/{options.job.__name__}"
        )
    return result


def run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a streaming job's dependencies once and run it on the inbox directory."""
    model_dir = options.model_dir or options.data_dir
    model = getattr(options, "model", None) or DEFAULT_MODEL
    loaders = {
        "arrivals": lambda: read_input_stream(
            spark, options.inbox, options.table, options.files_per_batch
        ),
        "target": lambda: StreamTarget(
            options.output_dir, options.interval, options.state_partitions
        ),
        "word_lists": lambda: load_word_lists(
            spark, options.data_dir, options.default_word_lists
        ),
        "analyzer": lambda: load_analyzer(
            spark, options.data_dir, model_dir, model, options.default_word_lists
        ),
        "model_set": lambda: load_models(spark, model_dir),
        "vocabulary": lambda: load_features(spark, model_dir, TFIDF),
    }
    return options.job(
        **{name: loaders[name]() for name in inspect.signature(options.job).parameters}
    )


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelmood").setLevel(logging.INFO)
    options.run(create_session(), options).show(options.show, truncate=60)


def discover_jobs(module: ModuleType) -> list[Callable]:
    """Return the public functions defined in a module that take an input stream, or a session and CLI options."""

    def is_job(function: Callable) -> bool:
        first, *rest = inspect.signature(function).parameters
        return first == "arrivals" or (
            first == "spark" and set(rest) <= OPTION_HELP.keys()
        )

    public = (
        value
        for name, value in vars(module).items()
        if inspect.isfunction(value) and not name.startswith("_")
    )
    return [
        function
        for function in public
        if function.__module__ == module.__name__ and is_job(function)
    ]
