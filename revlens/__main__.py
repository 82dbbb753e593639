"""Command-line entry points, for ``spark-submit`` or ``python -m revlens``.

Each sub-command runs one job end to end: read the inputs with a fixed
schema, compute, write the result (replacing earlier output) and print the
output location. Examples::

    spark-submit -m revlens engagement-appraisal --reviews R --products P --out O
    python -m revlens customer-preferences --review office=R1 --review movies=R2 --out O
"""

from __future__ import annotations

import argparse
import sys

from revlens.plans import appraisal, keywords, prediction, preferences
from revlens.session import build_session
from revlens.sources import raw_lines


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="revlens", description=__doc__.splitlines()[0])
    p.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    sub = p.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str) -> argparse.ArgumentParser:
        j = sub.add_parser(name, help=help_text)
        j.add_argument("--out", required=True, help="output folder (replaced)")
        j.add_argument("--format", default="json", choices=["json", "parquet"],
                       help="format of the input files")
        j.add_argument("--category", default=None,
                       help="tag every input row with this category (files of one category)")
        return j

    for name, text in [("engagement-appraisal", "most-bought and best-rated titles, engagement-weighted"),
                       ("text-weighted-appraisal", "most-bought and best-rated titles, text-weighted"),
                       ("purchase-regression", "ridge model per category; actual and predicted purchases")]:
        j = job(name, text)
        j.add_argument("--reviews", required=True)
        j.add_argument("--products", required=True)
        if name != "text-weighted-appraisal":
            j.add_argument("--image-weight", type=int, default=1, help="weight of an image in ratings")
            j.add_argument("--vote-weight", type=int, default=1, help="weight of a vote in ratings")
        if name == "engagement-appraisal":
            j.add_argument("--more-than", type=int, default=100)
    j = job("customer-preferences", "verified review counts per customer and preferred category")
    j.add_argument("--review", action="append", required=True, metavar="CATEGORY=PATH",
                   help="one review source per category, in tie-breaking order")
    j = job("positive-review-keyphrases", "scored key phrases of positive reviews, per category")
    j.add_argument("--reviews", required=True)
    j.add_argument("--stop-words", required=True, help="Parquet table with a 'word' column")
    j = job("ingest", "parse raw review and metadata lines; quarantine bad lines")
    j.add_argument("--lines", required=True, help="folder of JSON Lines files (gzipped or not)")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = _session(args.master)
    if args.job == "engagement-appraisal":
        appraisal.run_engagement_appraisal(spark, args.reviews, args.products, args.out,
                                           args.format, args.more_than, category=args.category,
                                           image_weight=args.image_weight, vote_weight=args.vote_weight)
    elif args.job == "text-weighted-appraisal":
        appraisal.run_text_weighted_appraisal(spark, args.reviews, args.products, args.out,
                                              args.format, category=args.category)
    elif args.job == "purchase-regression":
        prediction.run_purchase_regression(spark, args.reviews, args.products, args.out,
                                           args.format, category=args.category,
                                           image_weight=args.image_weight, vote_weight=args.vote_weight)
    elif args.job == "customer-preferences":
        paths = dict(item.split("=", 1) for item in args.review)
        preferences.run_customer_preferences(spark, paths, args.out, args.format)
    elif args.job == "positive-review-keyphrases":
        keywords.run_positive_review_keyphrases(spark, args.reviews, args.stop_words, args.out,
                                                args.format, category=args.category)
    elif args.job == "ingest":
        raw_lines.run_ingest(spark, raw_lines.read_source_lines(spark, args.lines), args.out)
    print(args.out)
    return 0


def _session(master: str | None):
    """The session ``spark-submit`` configured, or a local one when run directly."""
    from pyspark import SparkConf
    if master is None and SparkConf().contains("spark.master"):
        from pyspark.sql import SparkSession
        return SparkSession.builder.getOrCreate()
    return build_session(master or "local[*]")


if __name__ == "__main__":
    sys.exit(main())
