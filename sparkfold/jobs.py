"""Command-line entry points for the batch jobs.

    python -m sparkfold.jobs import --table digit_train --files train.csv --data DIR
    python -m sparkfold.jobs knn --data DIR --out OUT [--k 10] [--d 50]
    python -m sparkfold.jobs knn-grid --data DIR
    python -m sparkfold.jobs forest --data DIR [--model-out PATH]
    python -m sparkfold.jobs mlp --data DIR [--model-out PATH]
    python -m sparkfold.jobs trending-reports --data DIR --out OUT
    python -m sparkfold.jobs validate --data DIR --out OUT

``DIR`` holds the input tables as ``<name>.parquet``; ``import`` makes one of them
from raw CSV or JSON files.  Run with
``spark-submit`` on a cluster (shipping this package with ``--py-files``) or
with plain ``python`` for a local session.
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import functions as F

from sparkfold.operators import metrics
from sparkfold.plans import digits, ratings, reports, trending
from sparkfold.session import build_session
from sparkfold.sources import categories, movies
from sparkfold.sources import digits as digit_files
from sparkfold.sources import trending as trending_files
from sparkfold.sources.tables import table_path


#: Readers of the raw files of every table but those of digit images.
RAW_READERS = {
    "trending_lines": trending_files.read_trending_files,
    "category_docs": categories.read_category_files,
    "movies": movies.read_movies_csv,
    "ratings": movies.read_ratings_csv,
}


def run_import(spark, table: str, files: str, data_dir: str) -> None:
    """Make the table ``<data_dir>/<table>.parquet`` from raw files; an existing one is not replaced.

    Lines that are no whole digit image go to ``<data_dir>/quarantine/<table>``.
    """
    if table.startswith("digit_"):
        digit_files.import_digit_files(spark, files, table_path(data_dir, table),
                                       f"{data_dir.rstrip('/')}/quarantine/{table}")
    else:
        RAW_READERS[table](spark, files).write.parquet(table_path(data_dir, table))


def run_knn(spark, data_dir: str, out_dir: str, k: int, d: int) -> float:
    """Classify test images, write predictions keyed by image_id and print metrics.

    Returns the seconds from loading the images to the finished metrics.
    """
    t0 = time.perf_counter()
    predictions = digits.knn_classify(spark, data_dir, k=k, d=d)
    predictions.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    written = spark.read.parquet(f"{out_dir}/predictions")
    table = metrics.label_metrics(written)
    for row in metrics.metric_lines(table).orderBy("label").collect():
        print(row.line)
    elapsed = time.perf_counter() - t0
    print(f"elapsed seconds: {elapsed:.2f}")
    return elapsed


def run_knn_grid(spark, data_dir: str, ds=(50, 100), ks=(5, 10)) -> list[tuple]:
    """Accuracy and elapsed seconds for every (d, k) setting, each run end to end."""
    results = []
    for d in ds:
        for k in ks:
            t0 = time.perf_counter()
            preds = digits.knn_classify(spark, data_dir, k=k, d=d)
            acc = metrics.accuracy_value(preds, "prediction")
            seconds = time.perf_counter() - t0
            print(f"d={d} k={k} accuracy={acc:.4f} seconds={seconds:.2f}")
            results.append((d, k, acc, seconds))
    return results


def run_forest(spark, data_dir: str, model_out: str | None) -> None:
    scored, model, train = digits.forest_scored(spark, data_dir)
    row = metrics.evaluate(train, scored, "predicted_label").first()
    print(f"Test Error = {row.test_error}")
    print(f"Accuracy = {row.accuracy}")
    forest = model.stages[2]
    print(f"Trees = {forest.getNumTrees}, classes = {forest.numClasses}")
    if model_out:
        model.write().overwrite().save(model_out)


def run_mlp(spark, data_dir: str, model_out: str | None) -> None:
    scored, model, train = digits.mlp_scored(spark, data_dir)
    row = metrics.evaluate(train, scored, "prediction").first()
    print(f"Test Error = {row.test_error}")
    print(f"Layers = {list(model.getLayers())}")
    print(f"Accuracy = {row.accuracy}")
    if model_out:
        model.write().overwrite().save(model_out)


def run_reports(spark, data_dir: str, out_dir: str) -> None:
    summary = reports.run_trending_reports(
        trending.lines_of(spark, data_dir), trending.dictionary_of(spark, data_dir), out_dir)
    for row in summary.orderBy(F.col("report")).collect():
        print(f"{row.report}: {row.n_rows} rows, written={row.written}")


def run_validation(spark, data_dir: str, out_dir: str) -> None:
    """Validate ratings and digit images, writing clean tables and quarantines."""
    ratings.write_validated_ratings(spark, data_dir, f"{out_dir}/ratings")
    ratings.write_genre_averages(ratings.genre_average_rating(spark, data_dir), out_dir)
    for row in digits.write_validated_digits(spark, data_dir, f"{out_dir}/digits").collect():
        print(f"{row.split}: read {row.n_read}, kept {row.n_kept}, dropped {row.n_dropped}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sparkfold.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    raw = sub.add_parser("import")
    raw.add_argument("--table", required=True, choices=sorted([*RAW_READERS, "digit_train", "digit_test"]))
    raw.add_argument("--files", required=True)
    raw.add_argument("--data", required=True)
    knn = sub.add_parser("knn")
    knn.add_argument("--data", required=True)
    knn.add_argument("--out", required=True)
    knn.add_argument("--k", type=int, default=10)
    knn.add_argument("--d", type=int, default=50)
    grid = sub.add_parser("knn-grid")
    grid.add_argument("--data", required=True)
    for name in ("forest", "mlp"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True)
        p.add_argument("--model-out")
    val = sub.add_parser("validate")
    val.add_argument("--data", required=True)
    val.add_argument("--out", required=True)
    rep = sub.add_parser("trending-reports")
    rep.add_argument("--data", required=True)
    rep.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"sparkfold-{args.job}")
    if args.job == "import":
        run_import(spark, args.table, args.files, args.data)
    elif args.job == "knn":
        run_knn(spark, args.data, args.out, args.k, args.d)
    elif args.job == "knn-grid":
        run_knn_grid(spark, args.data)
    elif args.job == "forest":
        run_forest(spark, args.data, args.model_out)
    elif args.job == "mlp":
        run_mlp(spark, args.data, args.model_out)
    elif args.job == "validate":
        run_validation(spark, args.data, args.out)
    else:
        run_reports(spark, args.data, args.out)


if __name__ == "__main__":
    main()
