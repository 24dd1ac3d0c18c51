"""Run a corpus query on a directory of tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hubloom.llm import queries
from hubloom.runtime import build_session

_QUERIES = (
    queries.html_extraction,
    queries.language_id,
    queries.exact_dedup,
    queries.simhash_dedup,
    queries.line_dedup,
    queries.substring_dedup,
    queries.decontamination,
    queries.lm_scoring,
    queries.token_counts,
    queries.source_mixing,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="hubloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        summary = query.__doc__.partition("\n")[0]
        subparser = subparsers.add_parser(
            query.__name__, help=summary, description=summary
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument("output", help="new folder for the result, as Parquet")
        if query is queries.token_counts:
            subparser.add_argument(
                "--cache-dir", help="folder of counts to reuse and add to"
            )
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output = options.pop("output")
    query(spark or build_session(), **options).write.parquet(output)


if __name__ == "__main__":
    main()
