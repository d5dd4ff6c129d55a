"""Run a named job from the command line.

    python -m fleetlens <job> <data_dir> [--out PATH] [--show N] [--master URL]

Without --out the first rows are printed; with --out the whole result is written as parquet.
`python -m fleetlens --list` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import jobs, streams


def available() -> dict:
    named = {}
    for module in (jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    named[name] = fn
    return named


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetlens", description="Run a fleetlens job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    named = available()
    if args.list or not args.job:
        for name, fn in sorted(named.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in named or not args.data_dir:
        parser.error("give a job from --list and a data folder")
    from .session import build_session

    spark = build_session(f"fleetlens-{args.job}", master=args.master)
    result = named[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
