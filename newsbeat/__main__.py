"""Run one job from the command line.

    python -m newsbeat <job> <input> [--out PATH] [--set NAME=VALUE ...] [--show N]

`<job>` is a function of a job module, e.g. `daily_top_articles` or `trends.topic_rolling_7day`;
`<input>` is the folder of the feed tables, or for jobs over raw feed files a path pattern. Without
`--out` the first rows are printed; with it the result is written as Parquet. `run_mention_job` and
`run_article_job` write their JSON reports to `--out` instead. `--set` gives a job's other
parameters, e.g. `--set k=5 --set strict=true`. `python -m newsbeat --list` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from newsbeat.plans import (article_job, coverage, editorial, entities, feed_quality, graphs, learning,
                            loading, mention_job, outlets, places, sketches, stories, trends)
from newsbeat.session import build_session

MODULES = [mention_job, article_job, trends, coverage, entities, feed_quality, loading, sketches,
           graphs, learning, outlets, stories, places, editorial]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        short = module.__name__.rsplit(".", 1)[-1]
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and params[:1] == ["spark"]
                    and params[1:2] in (["tables"], ["feed_glob"])):
                found[f"{short}.{name}"] = fn
                found.setdefault(name, fn)
    return found


def job_arguments(job, settings: dict[str, str]) -> dict:
    """The job's parameters after its input, read from text; fails on unknown or missing ones."""
    params = dict(list(inspect.signature(job, eval_str=True).parameters.items())[2:])
    if unknown := settings.keys() - params.keys():
        raise ValueError(f"Unknown parameters: {', '.join(sorted(unknown))}")
    if missing := [n for n, p in params.items() if p.default is p.empty and n not in settings]:
        raise ValueError(f"Missing parameters: {', '.join(missing)}")
    return {name: text.lower() == "true" if params[name].annotation is bool else params[name].annotation(text)
            for name, text in settings.items()}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="newsbeat")
    parser.add_argument("job", nargs="?")
    parser.add_argument("input", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(n for n in table if "." in n)))
        return
    if args.job not in table or not args.input:
        parser.error("name a job of --list and its input")
    job = table[args.job]
    settings = dict(s.partition("=")[::2] for s in args.set)
    writes_report = "output" in inspect.signature(job).parameters
    if writes_report and args.out:
        settings["output"] = args.out
    try:
        values = job_arguments(job, settings)
    except ValueError as error:
        parser.error(str(error))
    result = job(build_session(f"newsbeat {args.job}"), args.input, **values)
    if writes_report:
        return
    if not isinstance(result, DataFrame):
        print(result)
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
