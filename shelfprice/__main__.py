"""The command line, also usable as the script for ``spark-submit``."""

import argparse
import inspect
import os
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from shelfprice.jobs import JOBS
from shelfprice.plans.daily import run_daily_pricing
from shelfprice.plans.release import ReleaseInputs, release_prices
from shelfprice.policy import CLUSTER_COUNT
from shelfprice.session import session_builder
from shelfprice.sources.database import DatabaseTable
from shelfprice.sources.files import save_table
from shelfprice.sources.tables import Tables


def price(jdbc_url: str | None, **options) -> None:
    """Recommend a price for every item in every store, from delivered files."""
    url = jdbc_url or os.environ.get("DB_URL")
    spark = session_builder().getOrCreate()
    done = run_daily_pricing(
        spark, database=DatabaseTable(url) if url else None, **options
    )
    print(f"{done.row_count:,} prices recommended")
    spark.createDataFrame(done.preview, done.recommendations.schema).show()


def release(
    stock: str, till: str, data_dir: str, output_path: str, run_date: date
) -> None:
    """Release a guarded price list from delivered files, in place of the earlier one."""
    spark = session_builder().getOrCreate()
    inputs = replace(
        ReleaseInputs.among(Tables(spark, data_dir)), stock=stock, till=till
    )
    released = release_prices(spark, inputs, run_date, output_path)
    released.groupBy("price_source", "gap_broken").count().orderBy(
        "count", ascending=False
    ).show()


def run(
    job: str, data_dir: str, as_of: date, output_path: str | None, **paths: str | None
) -> None:
    """Run one job or report over a data folder."""
    accepted = inspect.signature(JOBS[job]).parameters
    options = {name: path for name, path in paths.items() if path}
    if unknown := options.keys() - accepted.keys():
        raise SystemExit(f"{job} takes no {', '.join(sorted(unknown))}")
    if "as_of" in accepted:
        options["as_of"] = as_of
    result = JOBS[job](
        session_builder(f"shelfprice {job}").getOrCreate(), data_dir, **options
    )
    (save_table(result, output_path) if output_path else result).show()


def jobs() -> None:
    """List the jobs and reports."""
    for name, function in JOBS.items():
        print(f"{name:32}{function.__doc__.splitlines()[0]}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfprice", description="Localized retail pricing."
    )
    commands = parser.add_subparsers(required=True)

    def options_of(command):
        sub = commands.add_parser(command.__name__, help=command.__doc__)
        sub.set_defaults(command=command)
        return sub.add_argument

    option = options_of(price)
    option(
        "stock_path", help="the stock file: Parquet if it ends in .parquet, else CSV"
    )
    option("till_path", help="the transaction log, likewise")
    option(
        "--date", dest="calendar_date", type=date.fromisoformat, help="default: today"
    )
    option(
        "--elasticities",
        dest="elasticity_path",
        help="coefficients by item and cluster",
    )
    option(
        "--cluster-count", type=int, default=CLUSTER_COUNT, help="default: %(default)s"
    )
    option(
        "--clusters",
        dest="clusters_path",
        help="a saved grouping to use instead of a new one",
    )
    option(
        "--output",
        dest="output_path",
        help="a Parquet folder to replace with the prices",
    )
    option("--jdbc-url", help="a database to append the prices to; default: $DB_URL")

    option = options_of(release)
    option("stock", help="the stock file: Parquet if it ends in .parquet, else CSV")
    option("till", help="the transaction log, likewise")
    option(
        "data_dir",
        help="the folder with the clusters, catalog, rival prices and overrides",
    )
    option("output_path", help="the folder of the released lists")
    option("--date", dest="run_date", type=date.fromisoformat, default=date.today())

    option = options_of(run)
    option("job", choices=JOBS, metavar="job", help="see the jobs command")
    option("data_dir", help="the folder of the chain's Parquet tables")
    option(
        "--as-of", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    option(
        "--output",
        dest="output_path",
        help="a Parquet folder to replace with the result",
    )
    option(
        "--state",
        dest="state_path",
        help="where an incremental job keeps its lasting state",
    )
    option(
        "--save-working",
        dest="working_path",
        help="where to save a run for later reports",
    )
    option(
        "--run",
        dest="run_path",
        help="a saved run to report on, instead of pricing afresh",
    )

    options_of(jobs)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Carry out one command."""
    options = vars(_parser().parse_args(arguments))
    options.pop("command")(**options)


if __name__ == "__main__":
    main()
