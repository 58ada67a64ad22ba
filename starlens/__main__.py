"""Command line: run the batch trust job or print one output.

    python -m starlens trust-job --data DIR [--namespace NS] [--sentiment lexicon|cached]
    python -m starlens show OUTPUT --data DIR [--rows N]

``DIR`` holds the review tables as Parquet (review_rows, sentiment_terms,
review_logits, review_file_lines); OUTPUT is any job of
``starlens.plans.folder_jobs`` (for example product_scores).
"""

import argparse
import sys

from starlens.plans import folder_jobs, trust_job
from starlens.session import build_session
from starlens.sources.reviews import read_review_logits, read_review_rows, read_sentiment_terms


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="starlens")
    sub = parser.add_subparsers(dest="command", required=True)

    job = sub.add_parser("trust-job", help="standardize, clean, score and publish the four tables")
    job.add_argument("--data", required=True)
    job.add_argument("--namespace", default="trust_scores")
    job.add_argument("--sentiment", choices=["lexicon", "cached"], default="lexicon")
    job.add_argument("--rating-weight", type=float, default=trust_job.RATING_WEIGHT)
    job.add_argument("--sentiment-weight", type=float, default=trust_job.SENTIMENT_WEIGHT)
    job.add_argument("--marketplace", default="US")
    job.add_argument("--format", default="parquet")
    job.add_argument("--master")

    show = sub.add_parser("show", help="compute one output and print it")
    show.add_argument("output")
    show.add_argument("--data", required=True)
    show.add_argument("--rows", type=int, default=20)
    show.add_argument("--master")

    args = parser.parse_args(argv)
    spark = build_session(master=args.master)

    if args.command == "trust-job":
        config = trust_job.TrustJobConfig(
            marketplace=args.marketplace, rating_weight=args.rating_weight,
            sentiment_weight=args.sentiment_weight, namespace=args.namespace,
            table_format=args.format,
        )
        raw = read_review_rows(spark, args.data)
        if args.sentiment == "cached":
            result = trust_job.cached_trust_job(raw, read_review_logits(spark, args.data), config)
        else:
            result = trust_job.review_trust_job(raw, read_sentiment_terms(spark, args.data), config)
        result.table_counts().show()
        result.funnel.show()
        for name, report in result.reports.items():
            print(name)
            report.show(truncate=False)
        return 0

    job_fn = getattr(folder_jobs, args.output, None)
    if job_fn is None or args.output.startswith("_"):
        parser.error(f"unknown output {args.output!r}")
    job_fn(spark, args.data).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
