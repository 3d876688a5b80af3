"""Command line: ``python -m georange.plans <job> [arguments]``."""

from __future__ import annotations

import argparse
import json

from georange.plans import jobs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m georange.plans", description=__doc__)
    p.add_argument("--master", default=None, help="Spark master (default: from the launcher)")
    p.add_argument("--split-csv", action="store_true", help="no quoted CSV field holds a line break, so large files are read in pieces")
    sub = p.add_subparsers(dest="job", required=True)
    defaults = {"n": 50_000, "seed": 42, "blocks": 64, "buckets": 64}

    def job(name, help_text, *args):
        sp = sub.add_parser(name, help=help_text)
        for a in args:
            kind = float if a in ("cx", "cy", "radius") else int if a in defaults else str
            sp.add_argument(f"--{a.replace('_', '-')}", dest=a, type=kind, required=a not in defaults, default=defaults.get(a))
        return sp

    job("answer-points", "exact count/avg per points_ query", "points", "lines", "out", "quarantine")
    job("answer-cells", "cell count/average per cells_ query", "activity", "grid", "lines", "out", "quarantine")
    job("answer-vectors", "closed-ball counts per vectors_d8_ query", "vectors", "lines", "out", "quarantine")
    job("answer-incidents", "incidents -> points -> count/avg per points_ query", "incidents", "lines", "points_out", "out", "quarantine")
    job("answer-cells-daily", "cells_ answers for each day of activity", "activity", "grid", "lines", "out", "quarantine")
    job("refresh-answers", "past queries answered anew as a new version of a table", "points", "answered", "table")
    job("store-points", "points in spatially compact blocks", "points", "store", "blocks")
    job("store-vectors", "vectors in the leaves of a k-d tree, for answer-vectors", "vectors", "store", "blocks")
    job("bound-points", "sure limits and an estimate per points_ query, from a small summary", "points", "lines", "summary", "out")
    job("disc-count", "points (or a store of them) strictly inside one disc", "points", "cx", "cy", "radius")
    job("sql", "one SQL statement over the tables of a folder", "tables", "statement", "out")
    job("export-lags", "incidents -> one (x,y,days) text file", "incidents", "out")
    job("prepare-points", "incidents -> scaled points header CSV", "incidents", "out")
    job("ingest-incidents", "typed incidents + quarantine", "incidents", "out", "quarantine")
    job("upsert-incidents", "merge a delivery into the current-state table", "delivery", "table", "delivery_id", "buckets")
    job("ingest-activity", "typed distinct activity + quarantine", "activity", "grid", "out", "quarantine")
    job("normalize-vectors", "min-max scaled vectors + rejected rows", "vectors", "out", "rejected")
    job("estimate-vectors", "vectors -> scaled -> vectors_d8_ answers -> estimates", "vectors", "lines", "scaled", "out", "estimates", "quarantine")
    job("generate-workloads", "the four standard workloads", "grid", "out", "n", "seed")
    job("cluster-answers", "k-means report over answer lines", "answers", "out", "quarantine")
    job("fit-clustered", "fit and save the clustered regression", "answered", "model")
    return p


def main(argv=None) -> None:
    from georange.session import build_session

    args = _parser().parse_args(argv)
    spark = build_session(f"georange-{args.job}", args.master)
    if args.split_csv:
        spark.conf.set("georange.csv.multiLine", "false")
    a = vars(args)
    run = {
        "answer-points": lambda: jobs.answer_point_workloads(spark, a["points"], a["lines"], a["out"], a["quarantine"]),
        "answer-cells": lambda: jobs.answer_cell_workloads(spark, a["activity"], a["grid"], a["lines"], a["out"], a["quarantine"]),
        "answer-vectors": lambda: jobs.answer_vector_workloads(spark, a["vectors"], a["lines"], a["out"], a["quarantine"]),
        "answer-incidents": lambda: jobs.answer_incidents(spark, a["incidents"], a["lines"], a["points_out"], a["out"], a["quarantine"]),
        "answer-cells-daily": lambda: jobs.answer_daily_cells(spark, a["activity"], a["grid"], a["lines"], a["out"], a["quarantine"]),
        "refresh-answers": lambda: jobs.refresh_answers(spark, a["points"], a["answered"], a["table"]),
        "store-points": lambda: jobs.store_points(spark, a["points"], a["store"], a["blocks"]),
        "store-vectors": lambda: jobs.store_vectors(spark, a["vectors"], a["store"], a["blocks"]),
        "bound-points": lambda: jobs.bound_point_workloads(spark, a["points"], a["lines"], a["summary"], a["out"]),
        "disc-count": lambda: jobs.disc_count(spark, a["points"], a["cx"], a["cy"], a["radius"]),
        "sql": lambda: jobs.run_sql(spark, a["tables"], a["statement"], a["out"]),
        "export-lags": lambda: jobs.export_update_lags(spark, a["incidents"], a["out"]),
        "prepare-points": lambda: jobs.prepare_incident_points(spark, a["incidents"], a["out"]),
        "ingest-incidents": lambda: jobs.ingest_incidents(spark, a["incidents"], a["out"], a["quarantine"]),
        "upsert-incidents": lambda: jobs.upsert_incidents(spark, a["delivery"], a["table"], a["delivery_id"], a["buckets"]),
        "ingest-activity": lambda: jobs.ingest_activity(spark, a["activity"], a["grid"], a["out"], a["quarantine"]),
        "normalize-vectors": lambda: jobs.normalize_vectors(spark, a["vectors"], a["out"], a["rejected"]),
        "estimate-vectors": lambda: jobs.estimate_vector_workloads(spark, a["vectors"], a["lines"], a["scaled"], a["out"], a["estimates"], a["quarantine"]),
        "generate-workloads": lambda: jobs.generate_workloads(spark, a["grid"], a["out"], a["n"], a["seed"]),
        "cluster-answers": lambda: jobs.cluster_answer_lines(spark, a["answers"], a["out"], a["quarantine"]),
        "fit-clustered": lambda: jobs.fit_clustered_model(spark, a["answered"], a["model"]),
    }[args.job]
    result = run()
    print(json.dumps({"job": args.job, "result": result}, default=str))


if __name__ == "__main__":
    main()
