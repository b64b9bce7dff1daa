"""Command line: run one lake job with ``python -m cinelake <job> ...`` (for spark-submit too)."""

from __future__ import annotations

import argparse

from cinelake.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cinelake", description=__doc__)
    jobs = parser.add_subparsers(dest="job", required=True)

    build = jobs.add_parser("build", help="store a genre report as a table, once")
    export = jobs.add_parser("export", help="replace the export of a stored report and publish it")
    refresh = jobs.add_parser("refresh", help="rewrite a genre TSV file and its table")
    serve = jobs.add_parser("serve", help="refresh every valid request of a request log")
    for sub in (build, export, refresh, serve):
        sub.add_argument("--lake", required=True, help="lake root holding movies/, ratings/, ratings-alt/")
    for sub in (build, export, refresh):
        sub.add_argument("--database", required=True)
        sub.add_argument("--table", required=True)
    for sub in (build, refresh):
        sub.add_argument("--genre", default="Sci-Fi", help="regular expression matched inside genres")
    export.add_argument("--format", default="csv", choices=["csv", "tsv", "json"])
    serve.add_argument("--requests", required=True, help="Parquet request log")
    serve.add_argument("--database-prefix", default="")
    parser.add_argument(
        "--session-catalog",
        action="store_true",
        help="keep tables in this run's in-memory catalog instead of the shared metastore",
    )
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(f"cinelake-{args.job}", persistent_catalog=not args.session_catalog)
    if args.job == "build":
        from cinelake.jobs.build import build_genre_table

        build_genre_table(spark, args.lake, args.database, args.genre, args.table)
    elif args.job == "export":
        from cinelake.jobs.export import export_genre_table

        print(export_genre_table(spark, args.lake, args.database, args.table, args.format))
    elif args.job == "refresh":
        from cinelake.jobs.refresh import refresh_genre

        refresh_genre(spark, args.lake, args.database, args.genre, args.table)
    else:
        from cinelake.jobs.requests import serve_genre_requests

        serve_genre_requests(
            spark, args.lake, spark.read.parquet(args.requests), args.database_prefix
        ).show(truncate=False)


if __name__ == "__main__":
    main()
