"""Run one job from the command line and write its result as Parquet.

    python -m maitred JOB ROOT OUT [--master local[*]] [--param name=value ...]

JOB is a job name such as ``tab_totals_by_venue``; ROOT is the folder holding
the tables as ``<name>.parquet``; OUT is the folder to create for the result.
Parameters are passed to the job as keyword arguments (integers and decimals
are converted).
"""

from __future__ import annotations

import argparse
import inspect

from maitred.plans import admission, billing, bookings, checks, forecast, ingest, loading, \
    people, products, registry
from maitred.session import build_session

MODULES = (admission, billing, bookings, checks, forecast, ingest, loading, people, products,
           registry)


def jobs() -> dict:
    """Every public job function: name -> function(spark, root, **params)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__
                    and not name.startswith("_")
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]):
                found[name] = fn
    return found


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m maitred", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("root")
    parser.add_argument("out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    result = jobs()[args.job](spark, args.root, **{k: _value(v) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
