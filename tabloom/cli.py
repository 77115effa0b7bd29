"""Command-line interface: ``python -m tabloom`` lists the jobs, ``python -m tabloom JOB DATA_DIR`` runs one."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tabloom import plans
from tabloom.runtime.session import build_session
from tabloom.runtime.storage import checkpoint
from tabloom.sources.snapshots import write_snapshot

# Modules in tabloom.plans that do not define jobs.
SUPPORT_MODULES = ("inputs", "sql")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function defined in a :mod:`tabloom.plans` module."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(plans.__path__)
        if info.name not in SUPPORT_MODULES
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """List the jobs, or run one and show its first rows. ``jobs`` defaults to the result of :func:`discover_jobs`."""
    jobs = jobs or discover_jobs()
    parser = argparse.ArgumentParser(
        prog="tabloom", description="Run a job, or list all jobs."
    )
    parser.add_argument(
        "job", nargs="?", help="the job to run; leave it out to list them"
    )
    parser.add_argument(
        "data_dir", nargs="?", help="the folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--output-dir", help="where the result and the job's other output are written"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    args = parser.parse_args(argv)

    if args.job is None:
        for name, job in sorted(jobs.items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs or args.data_dir is None:
        parser.error("give a listed job and its data folder")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabloom").setLevel(logging.INFO)
    job, output_dir = jobs[args.job], args.output_dir
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = job(
        build_session(),
        args.data_dir,
        **({"output_dir": output_dir} if accepts_output_dir else {}),
    )
    if output_dir:
        result_df = checkpoint(result_df)
        write_snapshot(result_df, f"{output_dir}/returned/{args.job}")
    result_df.show(args.rows)
