"""The command line: ``python -m hazardlake.llm JOB --source-dir DIR --output-dir DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from hazardlake.llm import jobs
from hazardlake.session import build_session

JOBS = (
    jobs.benchmark_contamination,
    jobs.deduplicated_passages,
    jobs.formatted_conversations,
    jobs.language_model_scores,
    jobs.near_duplicate_classes,
    jobs.nearest_embeddings,
    jobs.packed_pieces,
    jobs.predicted_languages,
    jobs.quality_scores,
    jobs.token_length_histogram,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="hazardlake.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=job.__doc__)
        job_parser.add_argument(
            "--source-dir", required=True, help="the folder of the input tables"
        )
        job_parser.add_argument(
            "--output-dir", required=True, help="a new folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.source_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
