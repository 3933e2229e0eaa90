"""Command-line entry point for the file-producing jobs.

Example::

    python -m rowsmith.cli clean-tickets \\
        --raw /data/parking_tickets.parquet --output /out/clean_tickets

On a cluster, ship the package with ``spark-submit --py-files`` and call ``rowsmith.cli.main``
from the submitted driver script. Session settings (time zone, shuffle partitions,
``spark.checkpoint.dir``) come from the submit command or the cluster defaults.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .plans import comments, segmentation, sessions, tickets, weblogs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="rowsmith", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("clean-tickets", help="clean raw tickets and write the cleaned table")
    s.add_argument("--raw", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--dataframe-rules", action="store_true", help="use the looser rule set")

    s = sub.add_parser("revenue-hotspots", help="rank locations by tickets with fine revenue")
    s.add_argument("--cleaned", required=True)
    s.add_argument("--raw", required=True)
    s.add_argument("--fines", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("suspicious-clients", help="top-3 clients per hour as a TSV report")
    s.add_argument("--logs", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--format", choices=["parquet", "text"], default="parquet")
    s.add_argument("--range", help="hour range 'SS-EE' for the overall top 3 instead")

    s = sub.add_parser("sessions", help="rebuild sessions from raw shop events")
    s.add_argument("--events", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("segments", help="seeded k-means segments of customers")
    s.add_argument("--tables", required=True, help="folder holding click_events.parquet")
    s.add_argument("--state", required=True, help="folder for per-round k-means state")
    s.add_argument("--output", required=True)

    s = sub.add_parser("comment-model", help="train and save the comment classifier")
    s.add_argument("--tables", required=True, help="folder holding comments_train.parquet")
    s.add_argument("--model-dir", required=True)

    s = sub.add_parser("score-comments", help="score test comments with the saved model")
    s.add_argument("--tables", required=True)
    s.add_argument("--output", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"rowsmith-{args.job}").getOrCreate()
    if args.job == "clean-tickets":
        rules = (tickets.TK.CleaningRules.dataframe_rules() if args.dataframe_rules
                 else tickets.TK.FULL_RULES)
        tickets.write_clean_tickets(spark, args.raw, args.output, rules)
    elif args.job == "revenue-hotspots":
        tickets.write_revenue_hotspots(spark, args.cleaned, args.raw, args.fines, args.output)
    elif args.job == "suspicious-clients":
        if args.range:
            weblogs.write_suspicious_clients_in_range(
                spark, args.logs, args.output, args.range, fmt=args.format
            )
        else:
            weblogs.write_suspicious_clients_report(spark, args.logs, args.output, fmt=args.format)
    elif args.job == "sessions":
        sessions.write_sessions(spark, args.events, args.output)
    elif args.job == "segments":
        segmentation.write_seeded_segments(spark, args.tables, args.state, args.output)
    elif args.job == "comment-model":
        comments.train_comment_classifier(spark, args.tables, args.model_dir).show()
    elif args.job == "score-comments":
        comments.write_batch_scores(spark, args.tables, args.output)


if __name__ == "__main__":
    main()
