"""The lake's jobs from the command line, for ``spark-submit`` or ``python -m estatelake.jobs``.

Every setting is a flag.  Flags that are left out are taken from the environment variable that their help
names, then from their default.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from estatelake import schemas
from estatelake.plans.gold import run_gold
from estatelake.plans.layout import Lake
from estatelake.plans.scoring import run_scoring
from estatelake.plans.silver import run_silver
from estatelake.plans.training import run_training
from estatelake.plans.valuation import value_requests
from estatelake.session import build_session, object_store_conf
from estatelake.sources.lake import fold_runs, read_table
from estatelake.sources.messages import read_message_stream
from estatelake.sources.warehouse import Warehouse, warehouse_marks
from estatelake.streaming.archive import archive_bronze
from estatelake.streaming.speed import fold_speed_table, run_speed_layer


def _setting(parser: argparse.ArgumentParser, flag: str, variable: str, help: str, default=None, **more) -> None:
    value = os.environ.get(variable, default)
    parser.add_argument(flag, default=value, required=more.pop("required", False) and value is None,
                        help=f"{help} (environment: {variable})", **more)


def arguments() -> argparse.ArgumentParser:
    """The parser of all jobs and their settings."""
    shared = argparse.ArgumentParser(add_help=False)
    _setting(shared, "--lake", "LAKE_ROOT", "root folder of the lake", required=True)
    _setting(shared, "--work-dir", "LAKE_WORK_DIR", "shared folder for intermediate tables; spark.checkpoint.dir if left out")
    _setting(shared, "--s3-endpoint", "S3_ENDPOINT", "S3-compatible store; keys come from S3_ACCESS_KEY and S3_SECRET_KEY")
    _setting(shared, "--warehouse-url", "WAREHOUSE_URL", "JDBC address; user and password come from WAREHOUSE_USER and WAREHOUSE_PASSWORD")
    _setting(shared, "--warehouse-driver", "WAREHOUSE_DRIVER", "class of the JDBC driver")

    parser = argparse.ArgumentParser(prog="estatelake.jobs", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    job = lambda name, help: jobs.add_parser(name, help=help, parents=[shared])
    silver = job("silver", "clean new bronze rows into the silver and fact tables")
    _setting(silver, "--input-format", "BRONZE_FORMAT", "format of the bronze archive", "parquet", choices=("parquet", "json"))
    silver.add_argument("--backfill", action="store_true", help="rebuild both tables from the whole archive")
    silver.add_argument("--marks-from-warehouse", action="store_true", help="also skip what the warehouse's fact table holds")
    job("gold", "recompute the four marts")
    train = job("train", "fit, evaluate and publish the price model")
    _setting(train, "--num-trees", "MODEL_NUM_TREES", "trees of the forest", 50, type=int)
    _setting(train, "--max-depth", "MODEL_MAX_DEPTH", "greatest depth of a tree", 10, type=int)
    score = job("score", "value every silver listing with the latest model")
    _setting(score, "--model-path", "MODEL_PATH", "version of the model, if not the latest")
    value = job("value", "value a table of requests; invalid ones go to their own table")
    value.add_argument("--requests", required=True, help="folder or file of the requests, in Parquet")
    job("compact", "fold small runs of the silver and fact tables and small speed batches")
    for name, help in (("archive", "archive the listing topic into bronze"), ("speed", "run the speed layer")):
        stream = job(name, help)
        _setting(stream, "--bootstrap-servers", "KAFKA_BOOTSTRAP_SERVERS", "addresses of the Kafka brokers")
        stream.add_argument("--messages", help="read message files from this folder instead of Kafka")
        stream.add_argument("--available-now", action="store_true", help="stop after the messages that are there")
    return parser


def _warehouse(args: argparse.Namespace) -> Warehouse | None:
    if not args.warehouse_url:
        return None
    return Warehouse(args.warehouse_url, os.environ.get("WAREHOUSE_USER"), os.environ.get("WAREHOUSE_PASSWORD"), args.warehouse_driver)


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job that the parsed arguments name."""
    lake, warehouse = Lake(args.lake), _warehouse(args)
    if args.job == "silver":
        marks = warehouse_marks(spark, warehouse) if args.marks_from_warehouse else None
        run_silver(spark, lake, input_format=args.input_format, warehouse=warehouse, marks=marks,
                   mode="overwrite" if args.backfill else "append")
    elif args.job == "gold":
        run_gold(spark, lake, warehouse=warehouse)
    elif args.job == "train":
        run_training(spark, lake, warehouse=warehouse, num_trees=args.num_trees, max_depth=args.max_depth)
    elif args.job == "score":
        run_scoring(spark, lake, warehouse=warehouse, model_path=args.model_path)
    elif args.job == "value":
        value_requests(spark, read_table(spark, args.requests, schemas.VALUATION_REQUEST), model_root=lake.models,
                       log_path=lake.valuations, rejects_path=lake.rejected_requests)
    elif args.job == "compact":
        fold_runs(spark, lake.silver, schemas.SILVER)
        fold_runs(spark, lake.fact, schemas.FACT)
        fold_speed_table(spark, lake.speed)
    else:
        stream = read_message_stream(spark, "files" if args.messages else "kafka", path=args.messages,
                                     bootstrap_servers=args.bootstrap_servers)
        if args.job == "archive":
            query = archive_bronze(stream, lake.bronze, lake.checkpoint("bronze"), available_now=args.available_now)
        else:
            query = run_speed_layer(stream, lake.speed, lake.checkpoint("speed"), available_now=args.available_now,
                                    warehouse=warehouse)
        query.awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, start a session and run one job; failures are raised."""
    args = arguments().parse_args(argv)
    if getattr(args, "marks_from_warehouse", False) and not args.warehouse_url:
        raise SystemExit("--marks-from-warehouse needs --warehouse-url")
    conf = {"spark.checkpoint.dir": args.work_dir} if args.work_dir else {}
    if args.s3_endpoint:
        conf |= object_store_conf(args.s3_endpoint, os.environ["S3_ACCESS_KEY"], os.environ["S3_SECRET_KEY"])
    run_job(build_session(f"estatelake-{args.job}", conf=conf), args)


if __name__ == "__main__":
    main()
