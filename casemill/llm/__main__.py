"""``python -m casemill.llm REPORT --data DATA``: run one operator on its input table."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from casemill.llm.queries import REPORTS
from casemill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Write the selected report as Parquet, or show its first rows."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        "casemill.llm", description="Reports on a training corpus."
    )
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, pages and benchmark",
    )
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    options = parser.parse_args(argv)
    result_df = reports[options.report](build_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
