"""Run one job from the command line.

    python -m tremorlake JOB --data-dir DIR [--output PATH] [--param NAME=VALUE ...]

JOB is a job name such as ``area_summary`` or ``load_historical``; ``--list`` prints
them all.  The result is written as Parquet to ``--output`` (replacing it), or its
first rows are shown.  Parameters are passed as keyword arguments (text; dates and
instants in ISO form, numbers as written).
"""

from __future__ import annotations

import argparse
import inspect

from tremorlake.plans import catalogue, changes, documents, feeds, loads, questions, relations, spans, storage, transforms
from tremorlake.session import build_session
from tremorlake.streaming import compaction, corrections, events, feeds as stream_feeds, silences

_MODULES = (questions, relations, transforms, documents, feeds, storage, loads, catalogue, changes, spans,
            events, stream_feeds, compaction, corrections, silences)


def jobs() -> dict:
    """Every public function taking ``(spark, data_dir, ...)`` in the job modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tremorlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data-dir")
    parser.add_argument("--output")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.data_dir:
        parser.error(f"need a known job and --data-dir (see --list); got {args.job!r}")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session()
    result = registry[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
