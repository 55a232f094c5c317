"""Command-line interface. Each job is a subcommand generated from its function signature and docstring."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args, get_origin, get_type_hints

from spendsift.jobs import JOBS
from spendsift.session import get_spark_session

_OPTION_HELP = {
    "data_dir": "folder that holds the tables, each as <name>.parquet",
    "inbox": "folder with one subfolder of CSV files per source",
    "out_dir": "where to write; by default a fresh folder under spark.checkpoint.dir",
    "model_dir": "the 'model' folder that a training job wrote",
    "files_per_batch": "the most files to take into one micro-batch",
    "window": "rows among which neighbours are sought (default: 1024); 0 asks for the exact, slower search",
    "received_at": "the load time to record, such as '2024-07-01 08:00'; by default when the export was last changed",
    "interval": "keep running and look for new files this often, such as '1 minute'",
}


class _StoreOnce(argparse.Action):
    """Argparse action that rejects a repeated option, such as two different parameter grids."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if hasattr(namespace, self.dest):
            parser.error(f"{option_string} may be given only once")
        setattr(namespace, self.dest, values)


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser whose namespace contains the selected ``job`` and the arguments supplied for it."""
    parser = argparse.ArgumentParser(
        prog="spendsift", description="Clean, relabel and classify money transactions."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as 'local[*]'; by default that of spark-submit",
    )
    parser.add_argument(
        "--result",
        help="write the job's result to this new Parquet folder instead of showing it",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(job.__name__, help=summary, description=description),
            job,
        )
    return parser


def _add_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(job=job)
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        help_text = _OPTION_HELP.get(name)
        if parameter.default is parameter.empty:
            subparser.add_argument(name, help=help_text)
            continue
        arg_type = next(iter(get_args(hints[name])), hints[name])
        nargs = "+" if get_origin(hints[name]) is Sequence else None
        flag_kwargs = {"action": argparse.BooleanOptionalAction}
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            default=argparse.SUPPRESS,
            help=help_text or f"default: {parameter.default}",
            **(
                flag_kwargs
                if arg_type is bool
                else {"action": _StoreOnce, "type": arg_type, "nargs": nargs}
            ),
        )


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Run the selected job and display its result or write it to Parquet."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job, master, result_path = (
        arguments.pop(name) for name in ("job", "master", "result")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spendsift").setLevel(logging.INFO)
    try:
        result = job(get_spark_session(master), **arguments)
    except (FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"{job.__name__}: {exc}") from exc
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)
