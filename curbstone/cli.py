"""CLI for ``python -m curbstone list`` and ``python -m curbstone run JOB DATA_DIR``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

from curbstone import plans, runtime, streaming
from curbstone.errors import CurbstoneError

Job = Callable[..., DataFrame]

# argparse settings keyed by the job parameter's type annotation. Other types are read as strings.
_OPTION_FORMATS = {
    int: {"type": int},
    float: {"type": float},
    datetime: {"type": datetime.fromisoformat},
    Sequence[datetime]: {"type": datetime.fromisoformat, "nargs": "+"},
}


def get_job_modules() -> list[ModuleType]:
    """Import the ``queries`` module of each ``plans`` subpackage and of ``streaming``."""
    submodules = iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    packages = [
        *(module.name for module in submodules if module.ispkg),
        streaming.__name__,
    ]
    return [import_module(f"{package}.queries") for package in packages]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `module`, keyed by name."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Run the command in `argv` using the jobs in `modules` (default: `get_job_modules`)."""
    modules = modules or get_job_modules()
    options = vars(_build_parser(modules).parse_args(argv))
    if options.pop("command") == "list":
        print(_format_job_list(modules))
        return
    job = options.pop("job")
    output_dir = options.pop("save")
    spark = runtime.session_builder(f"curbstone {job.__name__}").getOrCreate()
    try:
        result_df = job(spark, **options)
    except CurbstoneError as error:
        raise SystemExit(f"{job.__name__}: {error}") from error
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show()


def _format_job_list(modules: Sequence[ModuleType]) -> str:
    lines = []
    for module in modules:
        lines += ["", module.__doc__]
        for name, job in get_module_jobs(module).items():
            lines.append(f"  {name:<27} {inspect.getdoc(job).splitlines()[0]}")
    return "\n".join(lines[1:])


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbstone")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    job_parsers = run_parser.add_subparsers(metavar="JOB", required=True)
    for module in modules:
        for name, job in get_module_jobs(module).items():
            _add_options(
                job_parsers.add_parser(name, description=inspect.getdoc(job)), job
            )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add the common arguments and one CLI option per job-specific parameter."""
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument(
        "--save", metavar="DIR", help="write the result to this new Parquet folder"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            **_OPTION_FORMATS.get(parameter.annotation, {}),
        )
