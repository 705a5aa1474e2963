"""Runs one of the ready-made corpus queries and writes its whole result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from termweave.llm import queries
from termweave.runtime.session import build_session

_QUERIES = [
    queries.balanced_shards,
    queries.benchmark_leaks,
    queries.deduplicated_lines,
    queries.document_languages,
    queries.embedding_neighbors,
    queries.license_mentions,
    queries.near_duplicate_documents,
    queries.packed_sequences,
    queries.toxicity_scores,
    queries.url_verdicts,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = ArgumentParser(prog="termweave.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("tables", help="a folder of <table>.parquet")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
