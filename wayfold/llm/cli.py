"""Apply a corpus operator, with its production settings, to a folder of Parquet tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wayfold.catalog import get_doc_summary
from wayfold.llm import queries
from wayfold.session import build_session
from wayfold.sources import files
from wayfold.sources.workspace import scratch_space

JOBS = {
    "filter-urls": queries.url_verdicts,
    "identify-languages": queries.document_languages,
    "score-toxicity": queries.toxicity_scores,
    "find-copies": queries.exact_duplicates,
    "find-near-copies": queries.near_duplicates,
    "find-repeated-passages": queries.repeated_passages,
    "plan-mix": queries.source_mix,
    "encode": queries.encoded_documents,
    "search-embeddings": queries.closest_embeddings,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and write its result as Parquet. Fail fast if the output path already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = spark or build_session(f"wayfold {args.job}")
    if files.exists(spark, args.output):
        parser.error(f"the output exists already: {args.output}")
    with scratch_space(spark):
        JOBS[args.job](spark, args.input).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m wayfold.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=get_doc_summary(job), description=get_doc_summary(job)
        )
        job_parser.add_argument(
            "--input",
            required=True,
            help="folder that holds documents.parquet and the other tables",
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    return parser
