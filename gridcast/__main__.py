"""Command line: ``python -m gridcast <job> [options]`` runs one production job.

Examples::

    python -m gridcast history --deliveries in/incidents --history out/history --quarantine out/bad
    python -m gridcast train --history out/history --registry out/registry --model-id mdl-2000 --version 2.0.0
    python -m gridcast points --model-id mdl-2000 --as-of 2025-07-01T00:00:00 \\
        --requests in/requests --registry out/registry --output out/points --rejects out/point_rejects
"""

from __future__ import annotations

import argparse

from gridcast.plans import jobs
from gridcast.session import local_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="gridcast")
    p.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    sub = p.add_subparsers(dest="job", required=True)

    h = sub.add_parser("history", help="merge incident deliveries into the current history table")
    h.add_argument("--deliveries", required=True)
    h.add_argument("--history", required=True)
    h.add_argument("--quarantine", required=True)
    h.add_argument("--format", default="parquet")

    for name, text in (("points", "forecast single requests"), ("batches", "forecast batches"),
                       ("payloads", "answer raw request bodies")):
        s = sub.add_parser(name, help=text)
        s.add_argument("--model-id", required=True)
        s.add_argument("--as-of", required=True)
        s.add_argument("--requests", required=True)
        s.add_argument("--registry", required=True)
        s.add_argument("--output", required=True)
        s.add_argument("--rejects", required=True)

    g = sub.add_parser("grids", help="forecast whole grids")
    g.add_argument("--model-id", required=True)
    g.add_argument("--requests", required=True)
    g.add_argument("--registry", required=True)
    g.add_argument("--cells", required=True)
    g.add_argument("--matrices", required=True)
    g.add_argument("--rejects", required=True)

    t = sub.add_parser("train", help="fit and register a model")
    t.add_argument("--history", required=True)
    t.add_argument("--registry", required=True)
    t.add_argument("--model-id", required=True)
    t.add_argument("--version", required=True)
    t.add_argument("--alpha", type=float, default=1.0)

    r = sub.add_parser("raster", help="write the 50 x 50 offence raster")
    r.add_argument("--history", required=True)
    r.add_argument("--output", required=True)

    b = sub.add_parser("backtest", help="fit before a cut date and measure error after it")
    b.add_argument("--history", required=True)
    b.add_argument("--output", required=True)
    b.add_argument("--version", required=True)
    b.add_argument("--cut-date", default="2025-01-01")
    b.add_argument("--alpha", type=float, default=1.0)

    f = sub.add_parser("features", help="write the one-hot feature table and its vocabularies")
    f.add_argument("--history", required=True)
    f.add_argument("--output", required=True)
    f.add_argument("--vocabularies", required=True)
    return p


def main(argv=None) -> None:
    a = _parser().parse_args(argv)
    if a.master:
        spark = local_session(cores=a.master.removeprefix("local[").rstrip("]"))
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.getOrCreate()
    if a.job == "history":
        jobs.incident_history_run(spark, a.deliveries, a.history, a.quarantine, a.format)
    elif a.job == "points":
        jobs.point_forecast_run(spark, a.model_id, a.as_of, a.requests, a.registry, a.output, a.rejects)
    elif a.job == "batches":
        jobs.batch_forecast_run(spark, a.model_id, a.as_of, a.requests, a.registry, a.output, a.rejects)
    elif a.job == "payloads":
        jobs.payload_forecast_run(spark, a.model_id, a.as_of, a.requests, a.registry, a.output, a.rejects)
    elif a.job == "grids":
        jobs.grid_forecast_run(spark, a.model_id, a.requests, a.registry, a.cells, a.matrices, a.rejects)
    elif a.job == "train":
        print(jobs.training_run(spark, a.history, a.registry, a.model_id, a.version, a.alpha))
    elif a.job == "raster":
        jobs.raster_run(spark, a.history, a.output)
    elif a.job == "backtest":
        jobs.backtest_run(spark, a.history, a.output, a.version, a.cut_date, a.alpha)
    elif a.job == "features":
        jobs.feature_table_run(spark, a.history, a.output, a.vocabularies)


if __name__ == "__main__":
    main()
