"""Command-line interface with one subcommand per job, plus ``query`` for named queries."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skiprank import queries
from skiprank.errors import InputError
from skiprank.jobs import (
    data_folder,
    end_to_end,
    featurize,
    ingest,
    preferences,
    ranking,
    search,
    streams,
    training,
    worksheets,
)
from skiprank.plans.scratch import scratch_scope
from skiprank.session import build_session
from skiprank.sources.tables import replace_table


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> DataFrame:
    """Run a named query on a directory of tables and publish the result if an output is given."""
    queries_by_name = queries.get_queries_by_name()
    if name not in queries_by_name:
        raise InputError(
            f"there is no query {name}; choose one of {', '.join(queries_by_name)}"
        )
    result = queries_by_name[name](spark, tables)
    return replace_table(result, output) if output else result


JOBS = (
    worksheets.expand_dataset,
    featurize.build_feature_rankings,
    preferences.build_preference_pairs,
    preferences.build_difference_dataset,
    training.train_ranker,
    ranking.rank_with_saved_model,
    end_to_end.clicks_to_reranked_sheets,
    end_to_end.catalog_to_trained_ranker,
    ingest.audit_files,
    ingest.ingest_catalog_files,
    ingest.load_catalog_export,
    ingest.ingest_click_files,
    ingest.ingest_pair_files,
    ingest.ingest_feature_files,
    ingest.upsert_catalog,
    worksheets.ingest_sheets,
    worksheets.lay_out_sheets,
    worksheets.merge_workbooks,
    featurize.export_ranked_files,
    featurize.refresh_feature_store,
    featurize.repair_feature_store,
    preferences.publish_training_set,
    data_folder.publish_data_folder,
    preferences.pair_click_log,
    preferences.clicks_to_training_rows,
    preferences.estimate_strengths,
    training.fit_scaler,
    training.fit_ranker,
    training.choose_c,
    training.ablate_fields,
    ranking.rank_feature_files,
    ranking.standardize_features,
    ranking.interleave_rankings,
    ranking.compare_on_pairs,
    ranking.compare_on_clicks,
    search.search_catalog,
    search.search_stored_index,
    streams.stream_click_ingest,
    streams.stream_daily_click_rates,
    streams.stream_preference_votes,
    streams.stream_model_monitor,
    streams.stream_click_files_upsert,
    streams.stream_top_results,
    streams.stream_catalog_index,
    streams.stream_online_ranker,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skiprank", description="Learning to rank from clicks."
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="result rows to print (default: 20)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.partition("\n")[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    job, master, rows_to_show = (
        options.pop(name) for name in ("job", "master", "show")
    )
    spark_conf = dict(setting.partition("=")[::2] for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skiprank").setLevel(logging.INFO)
    spark = build_session(master, spark_conf)
    try:
        with scratch_scope(spark):
            result = job(spark, **options)
            if rows_to_show:
                result.show(rows_to_show, truncate=60)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    return 0


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter after ``spark``, typed from its annotation."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        annotation = parameter.annotation
        arg_type = next(iter(typing.get_args(annotation)), annotation)
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if arg_type is bool
            else {"type": arg_type}
        )
        if typing.get_origin(annotation) is tuple:
            kwargs["nargs"] = "+"
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        else:
            kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
