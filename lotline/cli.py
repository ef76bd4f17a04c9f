"""The command line: rebuild a catalog, publish a folder, ingest a table of files, or run one job."""

import argparse
import dataclasses
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lotline.operators.gates import ValidationError
from lotline.plans import (
    appraisal,
    cleaning,
    files,
    maps,
    owners,
    publishing,
    quality,
    reporting,
    sales,
    streams,
)
from lotline.plans.datasets import CURRENT_ROLL_YEAR, TableFolder
from lotline.publishing import catalog, ingest
from lotline.rolls.deeds import DEFAULT_CUTOFF
from lotline.session import build_session
from lotline.sinks.roll_store import RollStore
from lotline.sources.deliveries import read_file_table
from lotline.sources.layouts import HeaderError
from lotline.sources.tables import read_table


def get_jobs() -> dict[str, Callable]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: job
        for module in (
            cleaning,
            files,
            quality,
            publishing,
            reporting,
            owners,
            sales,
            appraisal,
            maps,
            streams,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lotline").setLevel(logging.INFO)
    if options.command == "jobs":
        for name, job in get_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if (
        options.command == "run"
        and options.output_root
        and not _accepts_output_root(get_jobs()[options.job])
    ):
        parser.error(
            f"{options.job} stores nothing of its own; use --save-to for its result"
        )
    try:
        return options.action(build_session(options.master), options)
    except catalog.UnknownSourceError as exc:
        parser.error(str(exc))


def _build(spark: SparkSession, options: argparse.Namespace) -> int:
    sources = catalog.load_catalog(options.catalog)
    report = catalog.run_catalog(
        spark, options.source_root, options.output_root, options.source, sources
    )
    print(json.dumps(report.reply()))
    return 0 if report.written else 1


def _publish(spark: SparkSession, options: argparse.Namespace) -> int:
    source = catalog.build_county_folder_source(
        options.name,
        options.year,
        options.cutoff,
        options.date_form,
        options.quoted_line_breaks,
    )
    try:
        curation = catalog.curate(
            spark, source, options.source_root, _read_code_lists(spark, options)
        )
        publication = catalog.publish(
            curation, source, RollStore(spark, options.output_root)
        )
    except (HeaderError, ValidationError) as exc:
        print(json.dumps({"failed": str(exc)}))
        return 1
    print(json.dumps(dataclasses.asdict(publication)))
    return 0


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    results_df = ingest.ingest(
        read_file_table(spark, options.file_table),
        _read_code_lists(spark, options),
        RollStore(spark, options.output_root),
        cutoff=options.cutoff,
        resume=options.resume,
    )
    status_counts = dict(results_df.groupBy("status").count().collect())
    print(json.dumps(status_counts))
    return 0 if "written" in status_counts else 1


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    job_kwargs = {"output_root": options.output_root} if options.output_root else {}
    result_df = get_jobs()[options.job](
        spark, TableFolder(options.data_dir, options.year, options.cutoff), **job_kwargs
    )
    if options.save_to:
        result_df.write.parquet(options.save_to)
    else:
        result_df.show()
    return 0


def _accepts_output_root(job: Callable) -> bool:
    return "output_root" in inspect.signature(job).parameters


def _read_code_lists(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    return (
        read_table(spark, options.code_lists, "code_lists")
        if options.code_lists
        else None
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lotline", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master such as local[8]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    build_cmd = subparsers.add_parser("build", help="rebuild the sources of a catalog")
    build_cmd.add_argument(
        "source_root", help="where the catalog's relative paths start"
    )
    build_cmd.add_argument("output_root", help="where rolls are published")
    build_cmd.add_argument(
        "--catalog",
        help="a TOML catalog; by default three sources over raw Parquet tables",
    )
    build_cmd.add_argument("--source", help="rebuild only this source")
    build_cmd.set_defaults(action=_build)

    publish_cmd = subparsers.add_parser(
        "publish", help="publish an assembled roll from one folder of pipe files"
    )
    publish_cmd.add_argument(
        "source_root",
        help="the folder; its files or subfolders start with their layout's name",
    )
    publish_cmd.add_argument("output_root", help="where rolls are published")
    publish_cmd.add_argument(
        "--name", default="placer", help="the source's name in the store"
    )
    publish_cmd.add_argument(
        "--date-form",
        action="append",
        default=[],
        help="a further Spark datetime pattern",
    )
    publish_cmd.add_argument(
        "--quoted-line-breaks", action="store_true", help="let quoted cells span lines"
    )
    publish_cmd.set_defaults(action=_publish)

    ingest_cmd = subparsers.add_parser(
        "ingest", help="publish every source in a table of delivered files"
    )
    ingest_cmd.add_argument("file_table", help="a Parquet table with one file per row")
    ingest_cmd.add_argument("output_root", help="where rolls are published")
    ingest_cmd.add_argument(
        "--resume", action="store_true", help="leave finished sources untouched"
    )
    ingest_cmd.set_defaults(action=_ingest)

    run_cmd = subparsers.add_parser(
        "run", help="run one job over a folder of raw tables"
    )
    run_cmd.add_argument(
        "job", choices=get_jobs(), metavar="job", help="a name that 'jobs' lists"
    )
    run_cmd.add_argument("data_dir", help="the folder of raw Parquet tables")
    run_cmd.add_argument(
        "--save-to",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    run_cmd.add_argument(
        "--output-root",
        help="where the job keeps its rolls, model or stream; a rerun goes on there",
    )
    run_cmd.set_defaults(action=_run)

    for command in (publish_cmd, ingest_cmd):
        command.add_argument(
            "--code-lists",
            help="a Parquet table of code lists, in place of the built-in ones",
        )
    for command in (publish_cmd, run_cmd):
        command.add_argument(
            "--year", type=int, default=CURRENT_ROLL_YEAR, help="the roll year"
        )
    for command in (publish_cmd, ingest_cmd, run_cmd):
        parse_date = datetime.date.fromisoformat
        command.add_argument(
            "--cutoff",
            type=parse_date,
            default=DEFAULT_CUTOFF,
            help="sales count if they are before it",
        )

    subparsers.add_parser("jobs", help="list the jobs")
    return parser
