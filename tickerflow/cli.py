"""Run a single job. Its options are derived from the job function's parameters.

A table is a directory, or db:NAME in the database at --database-url. A topic is
kafka://SERVERS/NAME or FOLDER#NAME. Secrets are read from environment variables, not from options:
TICKERFLOW_DATABASE_PASSWORD, and for a provider option such as --bar-provider,
TICKERFLOW_BAR_PROVIDER_KEY.
"""

import argparse
import dataclasses
import inspect
import os
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tickerflow import schemas
from tickerflow.plans import (
    close_forecast,
    experiments,
    fetch,
    maintenance,
    model_cycle,
    moving_average,
    price_etl,
    publishing,
)
from tickerflow.queries.catalog import QUERIES, run_query
from tickerflow.session import session_builder
from tickerflow.sources.database import Database
from tickerflow.sources.providers import Provider, open_provider
from tickerflow.sources.tables import Location, overwrite_table
from tickerflow.sources.topics import Topic, open_topic, stream_folder
from tickerflow.streaming import averages, forecasts, history, retention, topic
from tickerflow.streaming.runner import Sink, run_streams

JOBS = [
    fetch.watch_tickers,
    fetch.fetch_daily_bars,
    fetch.refresh_from_providers,
    fetch.refetch_broken_responses,
    price_etl.price_etl,
    publishing.publish_audited_history,
    close_forecast.close_forecast,
    close_forecast.load_and_forecast,
    moving_average.moving_average,
    moving_average.publish_daily_bars,
    moving_average.average_first_messages,
    moving_average.collect_dead_letters,
    maintenance.copy_table,
    maintenance.export_table,
    maintenance.locate_table,
    maintenance.fill_predictions,
    maintenance.merge_into_history,
    maintenance.store_by_month,
    maintenance.backfill_months,
    maintenance.refresh_averages,
    model_cycle.fit_models,
    model_cycle.forecast_from_saved,
    model_cycle.promote_models,
    model_cycle.warm_start,
    model_cycle.retrain_degraded,
    experiments.walk_forward,
    experiments.search_hidden_size,
    experiments.train_sequences,
    experiments.train_pooled,
    experiments.classify_direction,
    topic.stream_publish_responses,
    topic.stream_daily_close,
    topic.stream_topic_activity,
    averages.stream_moving_average,
    retention.stream_retained_average,
    history.stream_history,
    forecasts.stream_quote_forecast,
    forecasts.stream_forecast_outcomes,
    forecasts.stream_online_training,
    run_query,
]

_STREAM_SOURCE_SCHEMAS = {
    "responses": schemas.BAR_RESPONSES,
    "bars": schemas.RAW_BARS,
    "quotes": schemas.DAY_QUOTES,
    "forecasts": schemas.FORECAST_LOG,
}
_DATABASE_PREFIX = "db:"
_NO_DEFAULT = inspect.Parameter.empty


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the selected job, and write or display its result."""
    options = build_parser().parse_args(argv)
    spark = session_builder().getOrCreate()
    parameters = _get_parameters(options.job)
    job_kwargs = {
        name: _resolve_argument(spark, parameter, options)
        for name, parameter in parameters
    }
    result = options.job(**job_kwargs)
    if isinstance(result, close_forecast.ForecastRun):
        result = result.report()
    if isinstance(result, publishing.Publication):
        result = result.folder
    if _is_streaming(options.job):
        run_streams(result, options.checkpoint, options.interval)
    elif isinstance(result, str):
        print(result)
    elif result is not None and options.result:
        overwrite_table(result, _parse_location(options.result, options))
    elif result is not None:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "tickerflow", description=__doc__, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_doc_summary(job),
            description=inspect.getdoc(job),
            epilog=_format_query_list() if job is run_query else None,
            formatter_class=formatter,
        )
        subparser.set_defaults(job=job)
        for name, parameter in _get_parameters(job):
            _add_options(subparser, name, parameter.annotation, parameter.default)
        if _is_streaming(job):
            subparser.add_argument("--checkpoint", required=True)
            subparser.add_argument(
                "--interval", help="keep running, and look for input this often"
            )
        else:
            subparser.add_argument(
                "--result", help="table for the result; otherwise it is shown"
            )
            subparser.add_argument(
                "--database-url", help="JDBC address of the db: tables"
            )
            subparser.add_argument("--database-user")
            subparser.add_argument(
                "--database-driver", help="class name of the JDBC driver"
            )
    return parser


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {_get_doc_summary(query)}" for name, query in QUERIES.items()
    )


def _is_streaming(job: Callable) -> bool:
    return inspect.signature(job).return_annotation == list[Sink]


def _get_parameters(func: Callable):
    return inspect.signature(func).parameters.items()


def _add_options(
    parser: argparse.ArgumentParser, name: str, annotation, default
) -> None:
    if annotation is SparkSession:
        return
    if dataclasses.is_dataclass(annotation):
        for field, parameter in _get_parameters(annotation):
            field_default = getattr(default, field, parameter.default)
            _add_options(parser, field, parameter.annotation, field_default)
        return
    if annotation is bool:
        parser.add_argument("--" + name.replace("_", "-"), action="store_true")
        return
    type_args = typing.get_args(annotation) or (annotation,)
    parser.add_argument(
        "--" + name.replace("_", "-"),
        type=type_args[0] if type_args[0] in (int, float) else str,
        nargs="+" if isinstance(default, tuple) else None,
        required=default is _NO_DEFAULT,
        default=default,
        help=None if default in (_NO_DEFAULT, None) else f"default: {default}",
    )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: argparse.Namespace
):
    name = parameter.name
    annotation = parameter.annotation
    if annotation is SparkSession:
        return spark
    if dataclasses.is_dataclass(annotation):
        return annotation(
            **{
                field: getattr(options, field)
                for field, _ in _get_parameters(annotation)
            }
        )
    value = getattr(options, name)
    if name == "messages":
        return open_topic(value).subscribe(spark)
    if parameter.kind is not parameter.KEYWORD_ONLY:
        return stream_folder(spark, value, _STREAM_SOURCE_SCHEMAS[name])
    if annotation == Provider:
        return open_provider(value, os.environ.get(f"TICKERFLOW_{name.upper()}_KEY"))
    if annotation == Topic:
        return open_topic(value)
    return _parse_location(value, options) if annotation == Location else value


def _parse_location(location: str, options: argparse.Namespace) -> Location:
    if not location.startswith(_DATABASE_PREFIX):
        return location
    if not options.database_url:
        raise SystemExit(f"{location} needs --database-url.")
    password = os.environ.get("TICKERFLOW_DATABASE_PASSWORD")
    jdbc_options = {"driver": options.database_driver}
    database = Database(
        options.database_url, options.database_user, password, options=jdbc_options
    )
    return database.table(location.removeprefix(_DATABASE_PREFIX))
