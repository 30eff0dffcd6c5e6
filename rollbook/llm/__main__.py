"""Run a predefined corpus query and write its result: ``python -m rollbook.llm QUERY CORPUS OUTPUT``."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rollbook.llm import queries
from rollbook.workspace import clear_workspace

_QUERIES = (
    queries.pseudonymized_texts,
    queries.secret_spans,
    queries.benchmark_leaks,
    queries.quality_scores,
    queries.packed_pieces,
    queries.simhash_groups,
    queries.document_fingerprints,
    queries.url_verdicts,
    queries.stored_token_ids,
    queries.language_model_scores,
)


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    query_help = "\n".join(f"{query.__name__:22} {query.__doc__}" for query in _QUERIES)
    parser = ArgumentParser(
        prog="rollbook.llm",
        epilog=query_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=[query.__name__ for query in _QUERIES],
        metavar="query",
        help="see below",
    )
    parser.add_argument("corpus", help="the folder of the corpus's tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> None:
    getattr(queries, args.query)(spark, args.corpus).write.parquet(args.output)


def main() -> None:
    """Run a query in its own SparkSession. The master URL and other settings come from ``spark-submit``."""
    args = parse_arguments()
    with SparkSession.builder.appName("rollbook.llm").config(
        "spark.ui.enabled", "false"
    ).getOrCreate() as spark:
        try:
            run(spark, args)
        finally:
            clear_workspace(spark)


if __name__ == "__main__":
    main()
