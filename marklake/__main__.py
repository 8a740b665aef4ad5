"""Command line: run one job over a folder of input tables.

    python -m marklake <job> <base_dir> [--out PATH] [--show N] [--master URL]

Without ``--out`` the first ``--show`` rows are printed; with it the result
is written as Parquet (replacing what is there).  ``python -m marklake list``
prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marklake.plans import audits, batch, cell_jobs, jobs, statistics, store_jobs, views
from marklake.session import build_session
from marklake.streaming import marks as streams

MODULES = [jobs, cell_jobs, views, statistics, audits, batch, store_jobs, streams]


def _is_job(name: str, fn) -> bool:
    """Public functions of (spark, base_dir) returning a DataFrame."""
    if name.startswith("_") or not inspect.isfunction(fn):
        return False
    sig = inspect.signature(fn)
    params = list(sig.parameters.values())
    required_extra = [p for p in params[2:] if p.default is inspect.Parameter.empty]
    return ([p.name for p in params[:2]] == ["spark", "base_dir"] and not required_extra
            and sig.return_annotation in ("DataFrame", "'DataFrame'"))


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and _is_job(name, fn):
            return fn
    raise SystemExit(f"unknown job {name!r}; see 'python -m marklake list'")


def job_names() -> list[str]:
    return sorted({name for module in MODULES for name, fn in vars(module).items()
                   if _is_job(name, fn)})


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m marklake")
    parser.add_argument("job")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return
    if not args.base_dir:
        parser.error("base_dir is required")
    fn = find_job(args.job)
    spark = build_session(args.master)
    result = fn(spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
