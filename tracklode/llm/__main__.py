"""Command-line interface for the corpus jobs: `python -m tracklode.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tracklode.llm import jobs
from tracklode.session import get_session

JOBS = (
    jobs.near_duplicate_groups,
    jobs.bpe_round_trip,
    jobs.quality_scores,
    jobs.archive_pages,
    jobs.export_tokens,
    jobs.source_mix,
    jobs.document_fingerprints,
    jobs.rule_verdicts,
    jobs.secret_findings,
    jobs.pseudonymous_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tracklode.llm", description="Prepare text for training on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=inspect.getdoc(job))
        command.set_defaults(job=job)
        command.add_argument(
            "--data",
            dest="data_dir",
            required=True,
            help="the folder of Parquet tables",
        )
        command.add_argument(
            "--output",
            required=True,
            help="new folder to write the result to as Parquet",
        )
        if "output_dir" in inspect.signature(job).parameters:
            command.add_argument(
                "--files",
                dest="output_dir",
                required=True,
                help="empty folder for the job's files",
            )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    job(SparkSession.getActiveSession() or get_session(), **options).write.parquet(
        output
    )


if __name__ == "__main__":
    main()
