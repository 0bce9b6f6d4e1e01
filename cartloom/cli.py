"""Command-line interface for running a job on a data directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from cartloom.plans import (
    baselines,
    cleaning,
    exploration,
    features,
    gaps,
    incremental,
    ingest,
    preparation,
    reorders,
    scoring,
    selection,
    study,
)
from cartloom.plans.workspace import Settings
from cartloom.session import build_session
from cartloom.sources.store import Store

_JOB_MODULES = (
    study,
    ingest,
    exploration,
    cleaning,
    features,
    selection,
    preparation,
    baselines,
    reorders,
    gaps,
    scoring,
    incremental,
)

# Job-specific keyword arguments, mapped to their type and help text.
_SETTINGS = {
    field.name: (field.type, f"{field.metadata['meaning']} ({field.default})")
    for field in fields(Settings)
}
_JOB_OPTIONS = _SETTINGS | {
    "model_dir": (str, "an earlier output folder, whose model a scoring job is to use"),
    "max_depth": (int, "the deepest level of the trees that fill missing values (30)"),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function in `cartloom.plans` that takes `spark` and `data_dir`."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartloom").setLevel(logging.INFO)

    job = discover_jobs()[args.job]
    supported = set(inspect.signature(job).parameters)
    supported |= set(_SETTINGS) if "settings" in supported else set()
    options = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported := sorted(set(options) - supported):
        parser.error(f"{args.job} does not take {', '.join(map(_flag, unsupported))}")
    if "output_dir" in supported:
        options["output_dir"] = args.output

    spark = build_session(args.master, dict(args.conf))
    result_df = job(spark, args.data_dir, **options)
    if args.output:
        result_df = Store(spark, args.output).write(f"results/{args.job}", result_df)
    result_df.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    summaries = [
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in discover_jobs().items()
    ]
    parser = argparse.ArgumentParser(
        prog="cartloom",
        description="Shopping-basket analytics on Apache Spark.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job",
        choices=list(discover_jobs()),
        metavar="job",
        help="one of the jobs below",
    )
    parser.add_argument(
        "data_dir", help="the folder with the input tables, as Parquet or CSV"
    )
    parser.add_argument(
        "--output",
        help="the folder for the result, and for the job's tables, reports and models",
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="how many result rows to print",
    )
    settings_group = parser.add_argument_group(
        "settings, for the jobs that they apply to"
    )
    for name, (option_type, help_text) in _JOB_OPTIONS.items():
        settings_group.add_argument(_flag(name), type=option_type, help=help_text)
    return parser


def _flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, but got {text!r}")
    return key, value
