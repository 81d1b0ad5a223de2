"""Run one corpus job: ``python -m reelmood.llm <job> --data-dir <folder> [options]``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmood.llm import jobs
from reelmood.session import create_session
from reelmood.sources.folders import publish_table

JOBS = (
    jobs.reshard_documents,
    jobs.extract_page_texts,
    jobs.nearest_embeddings,
    jobs.license_report,
    jobs.identify_languages,
    jobs.segment_documents,
    jobs.contamination_report,
    jobs.near_duplicate_report,
    jobs.secret_report,
    jobs.pseudonymize_documents,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(prog="reelmood.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        command.add_argument("--data-dir", required=True, help="folder of input tables")
        command.add_argument(
            "--output-dir", help="folder for everything that the job stores"
        )
        command.add_argument(
            "--show", type=int, default=20, help="number of result rows to print"
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if name not in ("spark", "data_dir", "output_dir"):
                flag = f"--{name.replace('_', '-')}"
                default = parameter.default
                arg_type = str if default is None else type(default)
                command.add_argument(
                    flag, type=arg_type, default=default, help="default: %(default)s"
                )
        command.set_defaults(job=job)
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a job. If an output directory is set, write the result there under ``results/<job>``."""
    _, *parameter_names = inspect.signature(options.job).parameters
    result = options.job(
        spark, **{name: getattr(options, name) for name in parameter_names}
    )
    if options.output_dir:
        return publish_table(
            result, f"{options.output_dir}/results/{options.job.__name__}"
        )
    return result


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    run(create_session(), options).show(options.show, truncate=60)
