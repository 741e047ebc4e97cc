"""Command-line entry: run one report over a folder of tables.

    spark-submit --py-files tradelens.zip tradelens/cli.py \\
        brazil_export_transaction_average --tables /data/trade --output /reports/export_average

The core reports also read landed text files and take other filters:

    python -m tradelens brazil_transaction_average --text /landing/2016 --country Chile

and files with another delimiter or order of fields, which are named by position:

    python -m tradelens brazil_transaction_average --text /landing/pipes --sep "|" \\
        --field price=1 --field country=2 --field year=3

Reports described in a JSON file (see :mod:`tradelens.plans.recipes`) run together:

    python -m tradelens user_defined_reports --tables /landing --recipes reports.json --output /reports/own

Jobs that write (text reports, stores, tables) put their output at
``--output`` when the job accepts one, or under ``spark.checkpoint.dir``.
Other reports are written as Parquet to ``--output`` when it is given and
printed otherwise.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tradelens.operators.lines import SEMICOLON, Layout
from tradelens.plans import (
    competitiveness,
    coverage,
    curation,
    exports,
    forecasts,
    line_breakdowns,
    line_quality,
    line_reports,
    names,
    recipes,
    record_reports,
    report_suite,
    revisions,
    shifts,
    storage,
)
from tradelens.session import build_session

#: Arguments that are passed on to the jobs that take them.
OPTIONS = {"country": str, "flow": str, "year": str, "n_files": int, "store": str, "recipes": recipes.read_recipes}
MODULES = (line_reports, line_breakdowns, line_quality, record_reports, storage, curation, report_suite, revisions,
           competitiveness, names, coverage, shifts, exports, forecasts, recipes)


def available_jobs() -> dict:
    """Every ``*_job`` function of the report modules, by report name."""
    jobs = {}
    for module in MODULES:
        for name, member in vars(module).items():
            if (name.endswith("_job") and not name.startswith("_") and callable(member)
                    and name != "table_job"):
                jobs[name[:-len("_job")]] = member
    return jobs


def given_layout(sep: str | None, fields: list[str] | None) -> Layout:
    """The usual layout with another delimiter, other ``fields`` (name=position), or both."""
    positions = {name: int(position) for name, position in (f.split("=") for f in fields or [])}
    return Layout(sep or SEMICOLON.sep, positions or SEMICOLON.positions, SEMICOLON.numbers)


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the chosen report and write or show it."""
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tradelens", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=sorted(jobs), metavar="report",
                        help="one of: " + ", ".join(sorted(jobs)))
    parser.add_argument("--tables", help="folder holding <table>.parquet folders")
    parser.add_argument("--text", help="core reports: text files to read instead of a table")
    for name, kind in OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=kind, help=f"{name} of the reports that take one")
    parser.add_argument("--sep", help="the character between the fields of a line")
    parser.add_argument("--field", action="append", metavar="NAME=POSITION",
                        help="a field and its position from 1 (repeatable); give all that the report reads")
    parser.add_argument("--output", help="where the job writes its result")
    parser.add_argument("--show", type=int, default=50, help="rows to print when not writing")
    parser.add_argument("--where", help="custom_summary: SQL row filter over the parsed lines (default: none)")
    parser.add_argument("--key", action="append", help="custom_summary: grouping column (repeatable)")
    parser.add_argument("--measure", action="append", help="custom_summary: SQL aggregate (repeatable)")
    args = parser.parse_args(argv)

    job = jobs[args.report]
    takes = inspect.signature(job).parameters
    options = {name: value for name in ("text", *OPTIONS) if (value := getattr(args, name)) is not None}
    if args.sep or args.field:
        options["layout"] = given_layout(args.sep, args.field)
    if unknown := sorted(options.keys() - takes.keys()):
        parser.error(f"{args.report} does not take: {', '.join(unknown)}")
    if not (args.tables or args.text or args.store or args.recipes):
        parser.error("one of --tables, --text, --store and --recipes is needed")
    spark = build_session(f"tradelens-{args.report}")
    takes_output = "output" in takes
    custom = args.report == "custom_summary" and (args.where or args.key or args.measure)
    if takes_output:
        result = job(spark, args.tables, output=args.output, **options)
    else:
        if custom:
            result = job(spark, args.tables, where=args.where or "true", key=args.key or "category",
                         measures=args.measure, **options)
        else:
            result = job(spark, args.tables, **options)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
    if not args.output:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
