"""Run a ready-made corpus query, and show its first rows or save it whole."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillworth.llm import queries
from tillworth.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.quality_verdicts,
        queries.document_licenses,
        queries.toxicity_scores,
        queries.cross_entropy_scores,
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.packed_pieces,
        queries.balanced_shards,
        queries.token_records,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m tillworth.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--corpus", required=True, help="folder of the corpus's Parquet tables"
    )
    parser.add_argument("--save-as", help="a new folder for the result")
    args = parser.parse_args(argv)
    result = QUERIES[args.name](
        SparkSession.getActiveSession() or build_session(), args.corpus
    )
    if args.save_as:
        result.write.parquet(args.save_as)
    else:
        result.show()


if __name__ == "__main__":
    main()
