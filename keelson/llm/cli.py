"""Prepare a text corpus: apply one operator to an entire table in a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from keelson.llm import queries
from keelson.session import build_session

JOBS = (
    queries.page_texts,
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.license_notices,
    queries.language_model_scores,
    queries.document_fingerprints,
    queries.benchmark_matches,
    queries.source_mix,
    queries.formatted_conversations,
    queries.infilled_documents,
    queries.token_counts,
    queries.encoded_documents,
    queries.token_records,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and either write the result to Parquet or show its first rows."""
    args = _build_parser().parse_args(argv)
    job_kwargs = {"output_dir": args.output_dir} if "output_dir" in args else {}
    result = args.job(build_session(args.master), args.data_dir, **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keelson.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default spark-submit decides"
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = commands.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        command.add_argument(
            "data_dir",
            help="the folder with the table of documents, pages or conversations",
        )
        command.add_argument(
            "--save",
            help="a new folder for the rows, as Parquet; by default the first few are shown",
        )
        if "output_dir" in inspect.signature(job).parameters:
            command.add_argument(
                "--output-dir",
                help="a new folder in which to keep the records or the index",
            )
        command.set_defaults(job=job)
    return parser
