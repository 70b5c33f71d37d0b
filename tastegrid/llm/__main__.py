"""CLI: `python -m tastegrid.llm <query> --data <folder> [--save <folder>]`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tastegrid.llm import queries
from tastegrid.session import build_session

QUERIES = (
    queries.document_languages,
    queries.quality_scores,
    queries.repeated_lines,
    queries.repeated_passages,
    queries.near_duplicates,
    queries.benchmark_overlap,
    queries.personal_data,
    queries.leaked_secrets,
    queries.source_mix,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and either write the result to Parquet or print a preview."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(
        prog="python -m tastegrid.llm",
        description="Run a corpus query on a data folder.",
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="folder with the input tables as <table>.parquet"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    arguments = parser.parse_args(argv)

    result_df = queries_by_name[arguments.query](build_session(), arguments.data)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
