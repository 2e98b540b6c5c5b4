"""Command-line interface: ``python -m tillsight JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs import JOBS
from tillsight.operators.quality import has_passed
from tillsight.plans.dashboard import PortfolioDashboard
from tillsight.session import build_session
from tillsight.sources.catalog import discover_tables
from tillsight.sources.storage import exists

# Exit code that tells a scheduler that no data passed the job's quality gate.
EXIT_QUALITY_GATE_FAILED = 3


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> int:
    """Run one job (a sales job by default), show or save its result, and return the exit code."""
    parser = _build_parser(jobs or JOBS | {"sql": sql, "panel": panel})
    options = vars(parser.parse_args(argv))
    job_name, job, save_to, num_rows = (
        options.pop(key) for key in ("name", "job", "save_to", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)
    spark = build_session(
        f"tillsight {job_name}", options.pop("master"), dict(options.pop("conf"))
    )
    if not exists(spark, options["data_dir"]):
        parser.error(f"there is no file or folder {options['data_dir']}")
    result_df = job(spark, **options)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(num_rows, truncate=False)
    return EXIT_QUALITY_GATE_FAILED if _was_halted(job_name, result_df) else 0


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement on the tables in an ETL job's output directory."""
    discover_tables(spark, data_dir)
    return spark.sql(statement)


def panel(
    spark: SparkSession, data_dir: str, title: str, years: Sequence[int] = ()
) -> DataFrame:
    """Show a dashboard panel from a directory of exported reports, for all years by default."""
    panels = PortfolioDashboard(spark, data_dir, years or None).panels()
    if title not in panels:
        raise ValueError(
            f"There is no panel {title!r}; choose from {', '.join(panels)}"
        )
    return panels[title]


def _was_halted(job_name: str, result_df: DataFrame) -> bool:
    if job_name in ("daily_etl_job", "csv_etl_job"):
        return result_df.filter(has_passed()).isEmpty()
    return job_name in ("portfolio_etl_job", "outlet_etl_job") and result_df.isEmpty()


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillsight", description="Run a job on a folder of data."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for job_name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        _add_arguments(
            subparsers.add_parser(job_name, help=summary, description=description), job
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add the arguments common to all jobs, plus one for each job-specific parameter."""
    parser.set_defaults(job=job)
    parser.add_argument(
        "data_dir", help="a folder of tables or of CSV files, or one CSV file"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    parser.add_argument("--save-to", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )
    _, _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(flag, **_infer_option_kwargs(parameter))


def _infer_option_kwargs(parameter: inspect.Parameter) -> dict:
    """Infer ``add_argument`` kwargs from the default's type. Tuples are treated as lists of years."""
    default = parameter.default
    if default is None:
        return (
            {"type": date.fromisoformat} if parameter.annotation == date | None else {}
        )
    kwargs = {"default": default, "help": "default: %(default)s"}
    if isinstance(default, bool):
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return kwargs | {"nargs": "*", "type": int}
    if isinstance(default, date):
        return kwargs | {"type": type(default).fromisoformat}
    if isinstance(default, Decimal):
        return kwargs | {"type": _parse_decimal}
    return kwargs | {"type": type(default)}


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", maxsplit=1)
    return key, value


def _parse_decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except ArithmeticError:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None
