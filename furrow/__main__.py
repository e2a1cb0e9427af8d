"""Command line: run any analysis by name over a folder of tables.

    python -m furrow list
    python -m furrow run course_revenue_by_subject /data/tables --out /data/out/revenue
    python -m furrow run crop_production_report /data/tables
    python -m furrow load crop_records /data/csv /data/tables
    python -m furrow ask "SELECT crop, sum(production) FROM crop_records GROUP BY crop" /data/tables

``run`` writes the result as Parquet to ``--out`` when given, and otherwise
prints the first rows.  ``load`` turns comma-separated files with a header line
into one of the tables that the analyses read.  ``ask`` answers SQL over the
cleaned listings and crop records.  Reports and other storing jobs write under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from furrow.plans import course_files, courses, crop_files, crops, jobs
from furrow.sources.files import register_views
from furrow.sources.tables import table_path


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="furrow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("name")
    run.add_argument("root", help="folder holding <table>.parquet datasets")
    load = sub.add_parser("load", help="make a table of comma-separated files")
    load.add_argument("table", choices=["course_listings", "crop_records"])
    load.add_argument("path", help="the files, each with a header line")
    load.add_argument("root", help="folder for the table, which must not exist there")
    ask = sub.add_parser("ask", help="answer an SQL question")
    ask.add_argument("question")
    ask.add_argument("root", help="folder holding <table>.parquet datasets")
    for command in (run, ask):
        command.add_argument("--out", help="write the result here as Parquet (must not exist)")
        command.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name in table:
            print(name)
        return
    if args.command == "run" and args.name not in table:
        parser.error(f"unknown analysis {args.name!r}; see 'python -m furrow list'")
    spark = SparkSession.builder.appName(f"furrow {args.command}").getOrCreate()
    if args.command == "load":
        read = crop_files.raw_crops_from_csv if args.table == "crop_records" else course_files.courses_from_csv
        read(spark, args.path).write.parquet(table_path(args.root, args.table))
        return
    if args.command == "ask":
        register_views(spark, course_listings=courses.cleaned_courses(spark, args.root), crop_records=crops.cleaned_crops(spark, args.root))
        result = spark.sql(args.question)
    else:
        result = table[args.name](spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
