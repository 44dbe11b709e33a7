"""The command line: ``python -m patronlens --help``."""

from __future__ import annotations

import argparse
import atexit
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronlens.graph import devices, identities
from patronlens.metrics import jobs as metric_jobs
from patronlens.metrics.semantic import (
    AGGREGATIONS,
    GRAINS,
    SEMANTIC_LAYER,
    SEMANTIC_VIEW,
    FactQuery,
    MetricQuery,
)
from patronlens.ml import anomalies, churn, consumers, recommendations, segments
from patronlens.models import jobs as model_jobs
from patronlens.models.catalog import Models
from patronlens.operators.frames import aggregate_by, union_all
from patronlens.plans import build, loading, publishing, releasing, routine
from patronlens.plans.audit import wall_clock
from patronlens.quality import jobs as quality_jobs
from patronlens.reports import (
    commerce,
    escalations,
    estimates,
    executive,
    marketing,
    risk,
    segmentation,
)
from patronlens.session import create_session
from patronlens.sources.readers import (
    SEGMENT_TABLE,
    read_landing_folders,
    read_segments_csv,
)
from patronlens.sources.store import PRODUCTION, Store
from patronlens.streaming import jobs as stream_jobs
from patronlens.streaming.base import LiveTable

_JOB_MODULES = (
    *(
        loading,
        build,
        publishing,
        releasing,
        routine,
        model_jobs,
        quality_jobs,
        metric_jobs,
    ),
    *(segmentation, executive, marketing, risk, escalations, commerce, estimates),
    *(
        segments,
        anomalies,
        consumers,
        recommendations,
        churn,
        devices,
        identities,
        stream_jobs,
    ),
)


def _is_job(member: object) -> bool:
    """Whether a function needs nothing but a session and an input folder."""
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [each.name for each in parameters if each.default is each.empty] == [
        "spark",
        "data_dir",
    ]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if _is_job(job) and job.__module__ == module.__name__
}
LIVE_TABLES = {table.name: table for table in LiveTable.__subclasses__()}


def _get_spark_session() -> SparkSession:
    spark = create_session()
    atexit.register(spark.stop)
    return spark


def _list(_: argparse.Namespace) -> int:
    """Name and describe all jobs."""
    for name, job in JOBS.items():
        print(f"{name:35}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run(arguments: argparse.Namespace) -> int:
    """Run one job, and show or save its result."""
    job = JOBS[arguments.job]
    accepted = inspect.signature(job).parameters
    options = {
        name: value
        for name in ("store_dir", "as_of", "environment", "full_refresh", "resume")
        if (value := getattr(arguments, name))
    }
    if unknown := options.keys() - accepted.keys():
        raise SystemExit(f"{arguments.job} does not take {', '.join(sorted(unknown))}")
    if arguments.resume and not arguments.as_of:
        raise SystemExit("--resume needs the --as-of of the run that was stopped")
    if "as_of" in accepted:
        options.setdefault("as_of", wall_clock())
    result = job(_get_spark_session(), arguments.input, **options)
    _output_result(result, arguments)
    return int(
        job is build.ci_validation_build
        and not result.filter("status = 'failed'").isEmpty()
    )


def _load(arguments: argparse.Namespace) -> int:
    """Load new files from a folder per feed into a store, which can then serve as input."""
    store = Store.at(_get_spark_session(), arguments.store_dir)
    files = read_landing_folders(
        store.spark, arguments.landing, loading.archived_paths(store)
    )
    reports = union_all(
        loading.load_new_files(store, files, each) for each in loading.FILE_FORMATS
    )
    if arguments.segments:
        store.table(SEGMENT_TABLE).replace(
            read_segments_csv(store.spark, arguments.segments)
        )
    totals = {name: f"sum({name})" for name in ("rows_loaded", "rows_rejected")}
    aggregate_by(reports, ["feed"], files="count(*)", **totals).show()
    return 0


def _refresh(arguments: argparse.Namespace) -> int:
    """Load new files into a store, rebuild and test it, and export the dashboard and the feed."""
    store = Store.at(_get_spark_session(), arguments.store_dir)
    files = read_landing_folders(
        store.spark, arguments.landing, loading.archived_paths(store)
    )
    return _output_result(
        routine.refresh_store(store, files, arguments.as_of or wall_clock()), arguments
    )


def _publish(arguments: argparse.Namespace) -> int:
    """Publish one mart or feature table; the exit status tells whether it passed its tests."""
    store = Store.at(_get_spark_session(), arguments.store_dir)
    models = Models(store.spark, arguments.input, arguments.as_of or wall_clock())
    return _get_exit_code(
        releasing.publish_table(models, arguments.table, store, arguments.environment)
    )


def _test(arguments: argparse.Namespace) -> int:
    """Test tables as they are stored; the exit status tells whether they passed."""
    store = Store.at(_get_spark_session(), arguments.store_dir)
    return _get_exit_code(
        releasing.check_stored_tables(
            store,
            arguments.tables,
            arguments.environment,
            core_only=not arguments.all_tests,
        )
    )


def _score(arguments: argparse.Namespace) -> int:
    """Cluster, score for anomalies and export the feed from the stored feature tables alone."""
    store = Store.at(_get_spark_session(), arguments.store_dir)
    consumers.run_consumers(
        store, arguments.as_of or wall_clock(), arguments.environment
    )
    return 0


def _validate(arguments: argparse.Namespace) -> int:
    """Build and test all models outside production; the exit status tells whether they passed."""
    spark = _get_spark_session()
    models = Models(spark, arguments.input, arguments.as_of or wall_clock())
    validation = build.validate(
        models, Store.at(spark, arguments.store_dir), arguments.environment
    )
    for result in validation.results:
        print(f"{result.status:9}{result.target_schema}.{result.model}")
    return 0 if validation.passed else 1


def _follow(arguments: argparse.Namespace) -> int:
    """Keep a live table up to date until the process is stopped."""
    table = LIVE_TABLES[arguments.table](
        _get_spark_session(),
        arguments.input,
        arguments.store_dir,
        arguments.files_per_batch,
    )
    table.prepare(arguments.as_of or wall_clock())
    table.start(arguments.interval).awaitTermination()
    return 0


def _metrics(arguments: argparse.Namespace) -> int:
    """Answer a metric query from the profile that the daily build has stored."""
    vocabulary = SEMANTIC_VIEW if arguments.view else SEMANTIC_LAYER
    names = ("metrics", "by", "grain", "between", "fill_gaps")
    options = {name: getattr(arguments, name) for name in names}
    return _run_query(partial(MetricQuery, **options, vocabulary=vocabulary), arguments)


def _facts(arguments: argparse.Namespace) -> int:
    """Aggregate facts of the semantic view from the profile that the daily build has stored."""
    return _run_query(
        partial(FactQuery, arguments.facts, arguments.by, arguments.how), arguments
    )


def _run_query(
    question: Callable[[], MetricQuery | FactQuery], arguments: argparse.Namespace
) -> int:
    try:
        query = question()
    except ValueError as error:
        raise SystemExit(str(error)) from error
    store = Store.at(_get_spark_session(), arguments.store_dir)
    profile = publishing.get_model_table(
        store, "fct_customer_value", arguments.environment
    ).read()
    return _output_result(query.run(profile.filter(arguments.where)), arguments)


def _get_exit_code(outcome: releasing.Outcome) -> int:
    # There is a row per test.
    for test in outcome.report.filter("failures > 0").collect():
        print(
            f"{test.status:7}{test.relation}.{test.column_name} {test.test}: {test.failures}"
        )
    return 0 if outcome.passed else 1


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> int:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "patronlens", description="Customer analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable[[argparse.Namespace], int]) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    command(_list)
    run, load, refresh, publish = map(command, (_run, _load, _refresh, _publish))
    test, score, validate, follow = map(command, (_test, _score, _validate, _follow))
    metrics, facts = map(command, (_metrics, _facts))

    run.add_argument("job", choices=JOBS, metavar="job", help="see the list command")
    run.add_argument("--environment", help="prod, or a prefix for all schemas")
    run.add_argument(
        "--full-refresh", action="store_true", help="rebuild feature tables"
    )
    run.add_argument(
        "--resume", action="store_true", help="keep what this run time has stored"
    )

    load.add_argument("--segments", help="a CSV file that replaces the segment table")

    published = releasing.PUBLISHED_TABLES
    publish.add_argument("table", choices=published)
    test.add_argument("--tables", nargs="+", choices=published, default=published)
    test.add_argument(
        "--all-tests", action="store_true", help="not only the core tests"
    )

    validate.add_argument(
        "--environment", default="ci", help="a prefix for all schemas"
    )

    follow.add_argument("table", choices=LIVE_TABLES)
    follow.add_argument(
        "--interval", default="1 minute", help="the time between batches"
    )
    follow.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )

    metrics.add_argument("metrics", nargs="+")
    metrics.add_argument(
        "--grain", choices=GRAINS, default="day", help="of time dimensions"
    )
    metrics.add_argument(
        "--between", nargs=2, type=date.fromisoformat, help="days of last order"
    )
    metrics.add_argument(
        "--fill-gaps", action="store_true", help="add the empty periods"
    )
    metrics.add_argument(
        "--view", action="store_true", help="use the semantic view's names"
    )

    facts.add_argument("facts", nargs="+")
    facts.add_argument("--how", nargs="+", choices=AGGREGATIONS, default=AGGREGATIONS)

    for each in (
        run,
        load,
        refresh,
        publish,
        test,
        score,
        validate,
        follow,
        metrics,
        facts,
    ):
        needed = each not in (run, validate)
        each.add_argument(
            "--store", dest="store_dir", required=needed, help="the output folder"
        )
    for each in (load, refresh):
        each.add_argument(
            "--landing", required=True, help="the folder with a folder per feed"
        )
    for each in (run, publish, validate, follow):
        each.add_argument("--input", required=True, help="the folder of raw tables")
    for each in (run, refresh, publish, score, validate, follow):
        each.add_argument(
            "--as-of", type=datetime.fromisoformat, help="default: now, in UTC"
        )
    for each in (publish, test, score, metrics, facts):
        each.add_argument(
            "--environment", default=PRODUCTION, help="prod, or a schema prefix"
        )
    for each in (metrics, facts):
        each.add_argument("--by", nargs="+", default=[], help="dimensions to group by")
        each.add_argument(
            "--where", default="true", help="a SQL condition on profile columns"
        )
    for each in (run, refresh, metrics, facts):
        each.add_argument(
            "--output", help="save the result as Parquet in this new folder"
        )
        each.add_argument("--rows", type=int, default=50, help="how many rows to show")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    return arguments.action(arguments)
