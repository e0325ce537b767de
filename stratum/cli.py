"""Command-line entry points.

    python -m stratum.cli price-mean --csv EXPORTS
    python -m stratum.cli price-variance --csv EXPORTS
    python -m stratum.cli cv --train TRAIN.csv --test TEST.csv --folds 3 --epochs 100 --lr 1e-4 --out PREDS_CSV
    python -m stratum.cli tf-idf-matrix --csv REVIEWS_CSV --top 20 [--text Review] [--key review_id]

Inputs are CSV files, or folders of them, with a header.  The price jobs also
take ``--lines``, a Parquet table of lines (``line_id, chunk_id, line``), and
``cv`` two Parquet tables with a ``student_id`` whose names end in
``.parquet``.  Without ``--key`` every record of the matrix is a document of
its own.  ``--master`` chooses the Spark master (``local[*]`` by default); on
a cluster set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import logging
import sys

from stratum.session import build_session


def _fmt(v) -> str:
    return "null" if v is None else repr(v)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stratum")
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("price-mean", "price-variance"):
        p = sub.add_parser(name)
        source = p.add_mutually_exclusive_group(required=True)
        source.add_argument("--csv", help="folder of listing exports")
        source.add_argument("--lines", help="Parquet table of export lines")
    cv = sub.add_parser("cv")
    cv.add_argument("--train", required=True)
    cv.add_argument("--test", required=True)
    cv.add_argument("--folds", type=int, default=3)
    cv.add_argument("--epochs", type=int, default=100)
    cv.add_argument("--lr", type=float, default=1e-4)
    cv.add_argument("--out", required=True)
    tm = sub.add_parser("tf-idf-matrix")
    tm.add_argument("--csv", required=True)
    tm.add_argument("--top", type=int, default=20)
    tm.add_argument("--rows", type=int, default=20)
    tm.add_argument("--key", help="document key column, if there is one")
    tm.add_argument("--text", default="Review", help="text column")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(args.master)
    from stratum.plans import csv_jobs

    if args.command in ("price-mean", "price-variance"):
        if args.csv:
            r = csv_jobs.price_moments_from_files(spark, args.csv).first()
        elif args.command == "price-mean":
            r = csv_jobs.price_mean(spark.read.parquet(args.lines)).first()
        else:
            r = csv_jobs.price_variance(spark.read.parquet(args.lines)).first()
        print(*(_fmt(r[c]) for c in (("mean", "count") if args.command == "price-mean" else ("mean", "var", "count"))))
    elif args.command == "cv":
        settings = args.folds, args.epochs, args.lr, args.out
        if args.train.rstrip("/").endswith(".parquet"):
            csv_jobs.cv_job(spark.read.parquet(args.train), spark.read.parquet(args.test), *settings)
        else:
            csv_jobs.cv_job_from_files(spark, args.train, args.test, *settings)
    else:
        if args.key:
            matrix = csv_jobs.csv_tf_idf_matrix(spark, args.csv, args.top, key=args.key, text=args.text)
        else:
            matrix = csv_jobs.keyless_csv_tf_idf_matrix(spark, args.csv, args.top, text=args.text)
        matrix.show(args.rows, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
