"""Command-line interface: ``python -m clickpath JOB --data-dir DIR --out-dir DIR [options]``.

Each job's options come from its keyword-only arguments, and its help text from its docstring.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path

from clickpath.jobs import JOBS
from clickpath.plans.common import DAYS_SETTING
from clickpath.session import build_session
from clickpath.settings import Shop
from clickpath.sources.inputs import SHARDS_SETTING
from clickpath.sources.tables import publish

_OPTIONAL_TYPES = {"date | None": date.fromisoformat, "int | None": int}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job. If it takes no ``out_dir``, write its result to a table named after the job."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, data_dir, out_dir, show_rows = map(
        options.pop, ["job", "data_dir", "out_dir", "show"]
    )
    job = jobs[name]
    spark = build_session(f"clickpath {name}")
    for option, conf_key in {"shards": SHARDS_SETTING, "days": DAYS_SETTING}.items():
        if date_range := options.pop(option):
            spark.conf.set(conf_key, date_range)
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, data_dir, out_dir, **options)
    else:
        result = publish(job(spark, data_dir, **options), out_dir, name)
    if show_rows:
        result.show(show_rows, truncate=60)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="clickpath", description="Run a clickstream job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        command.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--out-dir", required=True, help="folder of the job's tables"
        )
        command.add_argument(
            "--show", type=int, default=0, metavar="N", help="print N rows"
        )
        command.add_argument(
            "--shards", metavar="FIRST..LAST", help="read only these shards"
        )
        command.add_argument(
            "--days", metavar="FIRST..LAST", help="use only these days' events"
        )
        _add_options(command, job)
    return parser


def _add_options(command: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = inspect.get_annotations(job)
    for name, default in (job.__kwdefaults__ or {}).items():
        if isinstance(default, Shop):
            kwargs = {
                "type": _load_shop_config,
                "metavar": "FILE",
                "help": "shop settings as JSON",
            }
        elif isinstance(default, tuple):
            kwargs = {"type": date.fromisoformat, "nargs": "*", "metavar": "DATE"}
        elif default is None:
            kwargs = {"type": _OPTIONAL_TYPES[type_hints[name]]}
        else:
            kwargs = {"type": type(default), "help": f"default: {default}"}
        command.add_argument(f"--{name.replace('_', '-')}", default=default, **kwargs)


def _load_shop_config(file: str) -> Shop:
    try:
        return Shop.from_json(Path(file).read_text("utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
