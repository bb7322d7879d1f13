"""Run a corpus query over a folder of Parquet tables, and save its result."""

import argparse
from collections.abc import Sequence

from crossgrain.llm import queries
from crossgrain.session import session_builder

_QUERIES = [
    queries.near_duplicate_classes,
    queries.pseudonymised_documents,
    queries.archived_pages,
    queries.document_languages,
    queries.document_fingerprints,
    queries.toxicity_scores,
    queries.document_shards,
    queries.benchmark_contamination,
    queries.document_token_counts,
    queries.source_mix,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m crossgrain.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(query.__name__, help=summary)
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of <table>.parquet tables"
        )
        subparser.add_argument(
            "--save", required=True, help="a new Parquet table for the result"
        )
    args = parser.parse_args(argv)
    args.query(session_builder().getOrCreate(), args.data_dir).write.parquet(args.save)


if __name__ == "__main__":
    main()
