"""Command-line interface to list and run batch jobs, train on prepared files, and start streaming jobs."""

from __future__ import annotations

import argparse
import logging
import tomllib
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from leadvalue.jobs import JOBS, JOBS_BY_SUBJECT
from leadvalue.plans.training.from_files import train_from_sides, train_from_table
from leadvalue.plans.training.recipes import RECIPES
from leadvalue.session import build_session
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources, save_table
from leadvalue.sources.schemas import LABEL
from leadvalue.storage import join_path
from leadvalue.streaming.inbox import Inbox
from leadvalue.streaming.jobs import STREAMS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leadvalue").setLevel(logging.INFO)
    arguments.command(arguments)


def _list(_arguments: argparse.Namespace) -> None:
    job_groups = {
        subject: {job.__name__: job for job in jobs}
        for subject, jobs in JOBS_BY_SUBJECT.items()
    }
    for subject, jobs in (job_groups | {"Streams": STREAMS}).items():
        print(f"\n{subject}")
        for name, job in jobs.items():
            print(f"  {name:31}{job.__doc__.splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    settings = _resolve_settings(arguments)
    _output_result(
        JOBS[arguments.job](build_session(arguments.master), arguments.data, settings),
        arguments,
    )


def _train(arguments: argparse.Namespace) -> None:
    options = {
        "name": arguments.name,
        "target": arguments.target,
        "keys": arguments.key,
        "unwanted": arguments.unwanted,
        "numeric_only": arguments.numeric_only,
        "recipe": RECIPES[arguments.recipe],
        "settings": _resolve_settings(arguments),
    }
    spark = build_session(arguments.master)
    if arguments.test:
        _output_result(
            train_from_sides(spark, arguments.table, arguments.test, **options),
            arguments,
        )
    else:
        _output_result(train_from_table(spark, arguments.table, **options), arguments)


def _stream(arguments: argparse.Namespace) -> None:
    settings = _resolve_settings(arguments)
    if not settings.output_dir:
        raise SystemExit(
            "A stream needs --output, so that it can find its progress when it is started again."
        )
    checkpoint_dir = join_path(settings.output_dir, "progress")
    inbox = Inbox(
        arguments.inbox,
        checkpoint_dir,
        interval=arguments.interval,
        state_partitions=arguments.partitions,
    )
    sources = Sources.from_folder(
        build_session(arguments.master), arguments.data, settings
    )
    STREAMS[arguments.stream](inbox, sources, settings)


def _resolve_settings(arguments: argparse.Namespace) -> Settings:
    """Return the default settings, overridden by the config file and then by CLI arguments."""
    overrides = (
        tomllib.loads(arguments.config.read_text(encoding="utf-8"))
        if arguments.config
        else {}
    )
    if arguments.output:
        overrides["output_dir"] = arguments.output
    if arguments.experiment:
        overrides["experiment"] = arguments.experiment
    for name, entries in {
        "model_params": arguments.param,
        "search": arguments.search,
        "tags": arguments.tag,
    }.items():
        overrides[name] = overrides.get(name, {}) | dict(entries)
    try:
        return DEFAULTS.replace(**(overrides | dict(arguments.set)))
    except ValueError as error:
        raise SystemExit(str(error)) from error


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.result:
        save_table(result, arguments.result)
    else:
        result.show(arguments.show)


def _assignment(text: str) -> tuple[str, Any]:
    """Parse ``name=value``. The value is parsed as TOML, falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"'{text}' is not of the form NAME=VALUE")
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    repeatable = {"action": "append", "default": []}
    assignments = {**repeatable, "type": _assignment, "metavar": "NAME=VALUE"}

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output", help="folder for saved tables, models and the run log"
    )
    common.add_argument("--config", type=Path, help="TOML file of settings")
    common.add_argument("--set", **assignments, help="change one setting")
    common.add_argument(
        "--param", **assignments, help="change one model parameter, such as trees=200"
    )
    common.add_argument(
        "--search",
        **assignments,
        help="change one range of a search, such as depth=[6,9]",
    )
    common.add_argument("--experiment", help="the experiment to log runs under")
    common.add_argument(
        "--tag", **assignments, help="log a note of your own with each run"
    )
    common.add_argument(
        "--master", help="Spark master URL, if spark-submit does not supply one"
    )
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--data", default=".", help="folder that holds the input tables"
    )
    result_parser = argparse.ArgumentParser(add_help=False)
    result_parser.add_argument(
        "--result", help="new .parquet, .csv or .xlsx folder for the returned rows"
    )
    result_parser.add_argument(
        "--show", type=int, default=20, help="rows to print if there is no --result"
    )

    parser = argparse.ArgumentParser(
        prog="leadvalue", description="Estimate the lifetime value of insurance leads."
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs and streams").set_defaults(
        command=_list
    )

    run = commands.add_parser(
        "run", parents=[input_parser, common, result_parser], help="run a batch job"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.set_defaults(command=_run)

    train = commands.add_parser(
        "train", parents=[common, result_parser], help="train on a prepared table"
    )
    train.add_argument(
        "table", help="the training rows; without --test, a share of them is held out"
    )
    train.add_argument("--test", help="the test rows")
    train.add_argument(
        "--name",
        default="model",
        help="the model's name in the output folder and the run log",
    )
    train.add_argument("--target", default=LABEL, help="the label column")
    train.add_argument(
        "--key", **repeatable, help="a column that helps to identify a row"
    )
    train.add_argument(
        "--unwanted", **repeatable, help="a column that is not a feature"
    )
    train.add_argument(
        "--numeric-only", action="store_true", help="leave out the categories"
    )
    train.add_argument(
        "--recipe",
        choices=RECIPES,
        default="blended",
        help="the parameters to start from",
    )
    train.set_defaults(command=_train)

    stream = commands.add_parser(
        "stream", parents=[input_parser, common], help="start or resume a stream"
    )
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--interval", help="keep running and look this often, such as '5 minutes'"
    )
    stream.add_argument(
        "--partitions",
        type=int,
        help="tasks that share the state; fixed at the first start",
    )
    stream.set_defaults(command=_stream)
    return parser
