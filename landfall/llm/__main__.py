"""Run one corpus job on a data directory and write its result as Parquet to a new directory."""

import argparse

from landfall.llm import jobs
from landfall.session import build_session


def main() -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser("landfall.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs.JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=job.__doc__)
        job_parser.add_argument("data_dir")
        job_parser.add_argument("output")
        job_parser.set_defaults(job=job)
    arguments = parser.parse_args()
    arguments.job(build_session(), arguments.data_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
