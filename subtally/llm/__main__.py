"""Run one corpus operator on the tables of a folder and store its whole result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from subtally.llm import queries
from subtally.session import build_session
from subtally.sources.stores import FolderStore

OPERATORS = {
    query.__name__: query
    for query in (
        queries.html_main_text,
        queries.quality_classifier,
        queries.toxic_spans,
        queries.exact_dedup,
        queries.minhash_near_dedup,
        queries.suffix_array_dedup,
        queries.benchmark_decontamination,
        queries.best_fit_packing,
        queries.document_shards,
        queries.binary_token_output,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write the result as a table named after the operator. Shards and token files go to the same folder."""
    parser = argparse.ArgumentParser(prog="python -m subtally.llm", description=__doc__)
    parser.add_argument("name", choices=OPERATORS)
    parser.add_argument(
        "--source", required=True, metavar="FOLDER", help="where the input tables are"
    )
    parser.add_argument(
        "--target",
        required=True,
        metavar="FOLDER",
        help="where the results are written",
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    target_store = FolderStore(spark, args.target)
    output_args = {
        "document_shards": [target_store],
        "binary_token_output": [f"{args.target}/tokens"],
    }
    target_store.write(
        args.name,
        OPERATORS[args.name](spark, args.source, *output_args.get(args.name, ())),
    )


if __name__ == "__main__":
    main()
