"""Run a single report on a directory of corpus tables and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from chartpulse.llm.queries import REPORTS
from chartpulse.session import build_session
from chartpulse.sources.workspace import temporary_workspaces


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m chartpulse.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and embeddings"
    )
    parser.add_argument("result", help="a path that doesn't exist yet")
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_workspaces(spark):
        REPORTS[args.report](spark, args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
