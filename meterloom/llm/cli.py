"""Command-line entry point for running one corpus job: ``python -m meterloom.llm.cli <job>``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meterloom.llm import jobs
from meterloom.llm.shuffles import CORPUS_SPARK_CONF
from meterloom.session import build_session
from meterloom.sources.results import publish

JOBS = {
    "toxicity": jobs.toxicity_grades,
    "quality": jobs.quality_verdicts,
    "similar-documents": jobs.similar_document_groups,
    "repeated-passages": jobs.repeated_passages,
    "secrets": jobs.secret_findings,
    "count-tokens": jobs.token_counts,
    "encode": jobs.piece_ids,
    "pack": jobs.packed_pieces,
    "nearest-vectors": jobs.nearest_vectors,
    "shard": jobs.shard_slots,
    "spelling-variants": jobs.spelling_variants,
    "whiten": jobs.whitened_embeddings,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a data directory, publish the result table and print its location."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        overrides=CORPUS_SPARK_CONF
    )
    with publish(spark, args.output) as results:
        results.write_table(args.job.__name__, args.job(spark, args.data))
    print(results.location(args.job.__name__))


def build_common_parser() -> ArgumentParser:
    """Build the parent parser with the options shared by all corpus commands."""
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--data", required=True, help="path or URI of the corpus tables' folder"
    )
    parser.add_argument(
        "--output", required=True, help="path or URI of the folder for results"
    )
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        description="Prepare a text corpus for training a language model."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            parents=[build_common_parser()],
            help=job.__doc__,
            description=job.__doc__,
        )
        subparser.set_defaults(job=job)
    return parser


if __name__ == "__main__":
    main()
