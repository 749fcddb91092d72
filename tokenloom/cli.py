"""Command-line interface. Run with ``python -m tokenloom <command>`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long
from tokenloom.functions.token_arrays import concatenate
from tokenloom.operators.placement import plan_runs, single_run
from tokenloom.operators.recovery import recover_documents
from tokenloom.operators.shuffle import Order
from tokenloom.operators.spans import clip_spans, slice_ids
from tokenloom.operators.stages import plan_stages, stage_ranges, with_progress
from tokenloom.operators.twister import flag_invalid_shuffle_keys
from tokenloom.plans.extracts import open_extract, write_extract
from tokenloom.plans.folders import open_folders
from tokenloom.plans.loading import write_batches, write_resumed_batches
from tokenloom.plans.monitoring import (
    check_folders_on_disk,
    compare_loader_stream_on_disk,
    run_status_on_disk,
    storage_usage_on_disk,
)
from tokenloom.plans.preparation import PreparationReport, extend_corpus, prepare_corpus
from tokenloom.plans.restarts import find_restart_on_disk
from tokenloom.plans.text_corpus import TextFiles, prepare_files
from tokenloom.plans.transfer import concatenate_datasets
from tokenloom.scratch import checkpoint
from tokenloom.session import build_session
from tokenloom.settings import (
    FULL_RUN,
    MANIFEST_NAME,
    SHARD_PREFIX,
    TEST_RUN,
    TRIAL_RUN,
    WIDE_RUN,
    ShardSettings,
)
from tokenloom.sources.block_table import (
    extend_block_table,
    open_block_table,
    write_block_table,
)
from tokenloom.sources.corpus import Corpus
from tokenloom.sources.filesystem import qualify_path, read_json
from tokenloom.sources.listing import create_folder_table
from tokenloom.sources.order_table import ORDER_FUNCTIONS, StoredOrders, write_orders
from tokenloom.sources.run_configs import read_run_configs
from tokenloom.sources.tables import SCHEMAS, create_literal_df, write_table
from tokenloom.sources.token_shards import scan_shards
from tokenloom.streaming.log_files import LogFollower
from tokenloom.streaming.text_files import FileShardStream
from tokenloom.tokenizing.pretrained import PretrainedTokenizer
from tokenloom.training.trainer import Trainer

PRESETS = {"trial": TRIAL_RUN, "test": TEST_RUN, "full": FULL_RUN, "wide": WIDE_RUN}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _batches and (args.progress or args.checkpoints) and not args.config:
        parser.error("a restart needs the stage names of a --config")
    logging.basicConfig()
    try:
        args.run(spark or build_session(), args)
    except (FileExistsError, FileNotFoundError, ValueError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    corpus = Corpus(args.corpus, args.subset, args.split, args.format)
    tokenizer = PretrainedTokenizer(spark, args.tokenizer, args.eos_token_id)
    settings = ShardSettings(
        args.tokens_per_shard,
        args.budget,
        args.prefix,
        args.keep_partial,
        args.document_batch,
    )
    if args.text_only:
        files = TextFiles(args.corpus, args.subset, args.split, args.format)
        report = prepare_files(
            spark, files, args.output, tokenizer, settings, args.if_exists
        )
    elif args.if_exists == "extend":
        report = extend_corpus(spark, corpus, args.output, tokenizer, settings)
    else:
        report = prepare_corpus(
            spark, corpus, args.output, tokenizer, settings, args.if_exists
        )
    _print_report(report)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    tokenizer = PretrainedTokenizer(spark, args.tokenizer, args.eos_token_id)
    settings = ShardSettings(args.tokens_per_shard, args.budget, args.prefix)
    job = FileShardStream(
        spark,
        args.output,
        TextFiles(args.corpus, format=args.format),
        tokenizer,
        settings,
    )
    job.watch(args.every).awaitTermination()
    _print_report(job.report())


def _print_report(report: PreparationReport) -> None:
    print(
        f"{report.num_shards} shards, {report.total_tokens:,} tokens, {report.null_texts_skipped} null texts skipped"
    )


def _batches(spark: SparkSession, args: argparse.Namespace) -> None:
    order = _resolve_order(spark, args)
    folders = create_folder_table(spark, [args.shards])
    streams = (
        open_extract(spark, args.shards, run_id=0)
        if args.from_extract
        else open_folders(folders, args.prefix)
    )
    if args.progress or args.checkpoints:
        result = write_resumed_batches(
            _load_saved_progress(spark, args),
            streams,
            args.output,
            args.skip_consumed,
            order,
        )
    elif args.preset:
        plans = plan_runs(single_run(spark, PRESETS[args.preset]), streams.lengths)
        result = write_batches(plans, streams, args.output, order)
    else:
        plans = plan_stages(
            stage_ranges(*read_run_configs(spark, [args.config])), streams.lengths
        )
        result = write_batches(plans, streams, args.output, order)
    key_cols = ["run_id"] if args.preset else ["stage_no", "stage"]
    _show_all(
        result.plans.select(
            *key_cols, "total_tokens", "available_samples", "used_samples", "error"
        ),
        key_cols[0],
    )


def _resolve_order(spark: SparkSession, args: argparse.Namespace) -> Order:
    return (
        StoredOrders(spark, args.stored_orders)
        if args.stored_orders
        else ORDER_FUNCTIONS[args.order]
    )


def _store_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    streams = open_folders(create_folder_table(spark, [args.shards]), args.prefix)
    plans = plan_stages(
        stage_ranges(*read_run_configs(spark, [args.config])), streams.lengths
    )
    plans = checkpoint(flag_invalid_shuffle_keys(plans, ORDER_FUNCTIONS[args.order]))
    write_orders(plans.where(F.isnull("error")), args.output, args.order)
    _show_all(
        plans.select("stage_no", "stage", "shuffle_key", "n_samples", "error"),
        "stage_no",
    )


def _load_saved_progress(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    runs, stages = read_run_configs(spark, [args.config])
    if args.progress:
        progress = spark.read.schema(SCHEMAS["stage_progress"]).parquet(args.progress)
        return with_progress(stage_ranges(runs, stages), progress)
    runs_with_path = runs.withColumn(
        "checkpoints_path", F.lit(qualify_path(spark, args.checkpoints))
    )
    restart = find_restart_on_disk(runs_with_path, stages, args.step)
    step = restart.checkpoints.first().checkpoint_step
    if step is None:
        raise FileNotFoundError(
            f"{args.checkpoints} has no complete checkpoint {args.step}"
        )
    print(
        f"Restarting from checkpoint {step}"
        if step
        else "No complete checkpoint; starting afresh"
    )
    return restart.stages


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    streams = open_folders(create_folder_table(spark, [args.shards]), args.prefix)
    extract = write_extract(
        *read_run_configs(spark, [args.config]),
        streams,
        args.output,
        _resolve_order(spark, args),
    )
    _show_all(extract.runs.drop("dataset_id"), "run_id")
    print(f"{streams.bytes_read.value:,} bytes of tokens read")


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    folders = create_folder_table(spark, args.folders)
    write_fn = extend_block_table if args.extend else write_block_table
    write_fn(open_folders(folders, args.prefix), args.output)
    _show_all(
        folders.join(open_block_table(spark, args.output).lengths, "dataset_id"),
        "dataset_id",
    )


def _concatenate(spark: SparkSession, args: argparse.Namespace) -> None:
    manifests = (
        read_json(f"{qualify_path(spark, folder)}/{MANIFEST_NAME}") or {}
        for folder in args.folders
    )
    tokenizer_config, *other_configs = (
        {key: m.get(key) for key in ("tokenizer", "vocab_size", "eos_token_id")}
        for m in manifests
    )
    if None in tokenizer_config.values() or any(
        config != tokenizer_config for config in other_configs
    ):
        raise ValueError("the folders need manifests that name the same tokenizer")
    folders = create_folder_table(spark, args.folders)
    metadata = tokenizer_config | {"source": ", ".join(args.folders)}
    streams = open_folders(folders, args.prefix)
    offsets = concatenate_datasets(
        streams,
        args.output,
        metadata,
        args.tokens_per_shard,
        args.prefix,
        args.overwrite,
    )
    _show_all(folders.join(offsets, "dataset_id"), "dataset_id")


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    streams = open_folders(create_folder_table(spark, [args.shards]), args.prefix)
    documents = recover_documents(
        streams, PretrainedTokenizer(spark, args.tokenizer, args.eos_token_id)
    )
    print(
        f"{write_table(documents.drop('dataset_id'), args.output).count():,} documents"
    )


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    start = as_long(args.start)
    end = as_long(args.start + args.tokens)
    blocks = scan_shards(
        spark,
        args.shards,
        (F.col("stop") > start) & (F.col("start") < end),
        args.prefix,
    )
    slices = slice_ids(
        clip_spans(blocks.withColumn("n_tokens", F.size("ids")), start, end)
    )
    tokenizer = PretrainedTokenizer(spark, args.tokenizer, args.eos_token_id)
    print(tokenizer.decode(slices.agg(concatenate("start").alias("ids"))).first().text)


def _run_trial_training(spark: SparkSession, args: argparse.Namespace) -> None:
    streams = open_folders(create_folder_table(spark, [args.shards]), args.prefix)
    trainer = Trainer(spark, args.checkpoints)
    trainer.launch(*read_run_configs(spark, [args.config]), streams)
    _show_all(trainer.history().drop("run_id"), "step")


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    datasets = create_folder_table(spark, args.folders)
    _show_all(
        datasets.join(check_folders_on_disk(datasets, args.prefix), "dataset_id").drop(
            "dataset_id"
        ),
        "folder",
    )
    comparison = compare_loader_stream_on_disk(datasets, args.prefix)
    _show_all(
        comparison.where(F.isnotnull("problem")).select("path", "problem"), "path"
    )


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    run = {
        "run_id": 0,
        "logs_path": qualify_path(spark, args.logs),
        "checkpoints_path": qualify_path(spark, args.checkpoints),
    }
    runs = create_literal_df(
        spark, [run], "run_id bigint, logs_path string, checkpoints_path string"
    )
    status = run_status_on_disk(runs).first()
    heading = (
        f"Newest of {status.n_logs} logs: {status.latest_log}"
        if status.n_logs
        else "No logs"
    )
    print(heading, *status.tail, sep="\n")
    print(f"{status.n_entries} checkpoint entries, {status.total_bytes:,} bytes")
    if status.n_entries:
        _show_all(storage_usage_on_disk(runs).drop("run_id"), "last_modified")


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    job = LogFollower(spark, args.output)
    job.follow(args.logs, args.every).awaitTermination()
    for log in job.tails().orderBy("path").toLocalIterator():
        print(f"{log.path}: {log.n_lines:,} lines", *log.tail, sep="\n")


def _show_all(df: DataFrame, sort_col: str) -> None:
    df = checkpoint(df)
    if n_rows := df.count():
        df.orderBy(sort_col).show(n_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tokenloom")
    subparsers = parser.add_subparsers(required=True)

    prepare_parser = subparsers.add_parser(
        "prepare", help="tokenize a corpus into shard files and a manifest"
    )
    prepare_parser.set_defaults(run=_prepare)
    prepare_parser.add_argument("--subset", default=Corpus.subset)
    prepare_parser.add_argument("--split", default=Corpus.split)
    prepare_parser.add_argument(
        "--text-only",
        action="store_true",
        help="take files below <corpus>/<subset>/<split> in order",
    )
    prepare_parser.add_argument(
        "--keep-partial",
        action="store_true",
        help="also write an incomplete last shard",
    )
    prepare_parser.add_argument(
        "--document-batch",
        type=int,
        help="use only whole batches of this many documents",
    )
    prepare_parser.add_argument(
        "--if-exists",
        choices=["error", "resume", "extend", "overwrite"],
        default="error",
    )

    watch_parser = subparsers.add_parser(
        "watch", help="tokenize text-only files into <output>/shards as they arrive"
    )
    watch_parser.set_defaults(run=_watch)
    for subparser in (prepare_parser, watch_parser):
        subparser.add_argument("corpus")
        subparser.add_argument("output")
        subparser.add_argument("--format", default=Corpus.format)
        subparser.add_argument("--budget", type=int, default=ShardSettings.budget)
        subparser.add_argument(
            "--no-budget", dest="budget", action="store_const", const=None
        )

    batches_parser = subparsers.add_parser(
        "batches", help="turn a shard folder into each rank's micro-batches"
    )
    batches_parser.set_defaults(run=_batches)
    batches_parser.add_argument("shards")
    batches_parser.add_argument("output")
    settings_group = batches_parser.add_mutually_exclusive_group(required=True)
    settings_group.add_argument("--preset", choices=PRESETS)
    settings_group.add_argument("--config", help="the trainer's YAML file")
    restart_group = batches_parser.add_mutually_exclusive_group()
    restart_group.add_argument(
        "--progress", help="a stage_progress table for run 0, to resume from"
    )
    restart_group.add_argument(
        "--checkpoints",
        help="the run's checkpoint folder, to resume from its newest complete one",
    )
    batches_parser.add_argument(
        "--step", type=int, help="the checkpoint in that folder to take instead"
    )
    batches_parser.add_argument(
        "--no-skip",
        dest="skip_consumed",
        action="store_false",
        help="restart at the first sample",
    )
    batches_parser.add_argument(
        "--from-extract", action="store_true", help="<shards> is the output of extract"
    )

    extract_parser = subparsers.add_parser(
        "extract", help="store only the tokens that a run will train on"
    )
    extract_parser.set_defaults(run=_extract)
    orders_parser = subparsers.add_parser(
        "orders", help="store the sample orders of a run's stages for its restarts"
    )
    orders_parser.set_defaults(run=_store_orders)
    orders_parser.add_argument("--order", choices=ORDER_FUNCTIONS, default="hash")
    for subparser in (extract_parser, orders_parser):
        subparser.add_argument("shards")
        subparser.add_argument("output")
        subparser.add_argument(
            "--config", required=True, help="the trainer's YAML file"
        )

    index_parser = subparsers.add_parser(
        "index", help="load shard folders into a Parquet table with an index"
    )
    index_parser.set_defaults(run=_index)
    index_parser.add_argument(
        "--extend",
        action="store_true",
        help="add the new shards; keep the folders in their order",
    )
    concat_parser = subparsers.add_parser(
        "concatenate", help="write several shard folders end to end as one"
    )
    concat_parser.set_defaults(run=_concatenate)
    concat_parser.add_argument("--overwrite", action="store_true")
    for subparser in (index_parser, concat_parser):
        subparser.add_argument("folders", nargs="+")
        subparser.add_argument("output")

    recover_parser = subparsers.add_parser(
        "recover", help="write a shard folder as a table of readable documents"
    )
    recover_parser.set_defaults(run=_recover)
    recover_parser.add_argument("shards")
    recover_parser.add_argument("output")

    show_parser = subparsers.add_parser(
        "show", help="print the text at a position of a shard folder"
    )
    show_parser.set_defaults(run=_show)
    show_parser.add_argument("shards")
    show_parser.add_argument("--start", type=int, default=0)
    show_parser.add_argument("--tokens", type=int, default=256)

    rehearse_parser = subparsers.add_parser(
        "rehearse", help="train a bigram model on a run's batches, or go on doing so"
    )
    rehearse_parser.set_defaults(run=_run_trial_training)
    rehearse_parser.add_argument("shards")
    rehearse_parser.add_argument("checkpoints")
    rehearse_parser.add_argument(
        "--config", required=True, help="the trainer's YAML file"
    )

    check_parser = subparsers.add_parser(
        "check",
        help="tell whether shard folders are present, and which files would mislead",
    )
    check_parser.set_defaults(run=_check)
    check_parser.add_argument("folders", nargs="+")

    monitor_parser = subparsers.add_parser(
        "monitor", help="show the end of the newest log and the checkpoint storage"
    )
    monitor_parser.set_defaults(run=_monitor)
    monitor_parser.add_argument("logs")
    monitor_parser.add_argument("checkpoints")

    follow_parser = subparsers.add_parser(
        "follow", help="collect the new lines of growing logs, and show each log's end"
    )
    follow_parser.set_defaults(run=_follow)
    follow_parser.add_argument("logs")
    follow_parser.add_argument("output")

    for subparser in (prepare_parser, watch_parser, recover_parser, show_parser):
        subparser.add_argument(
            "--tokenizer",
            required=True,
            help="a SentencePiece .model or tokenizers .json file",
        )
        subparser.add_argument("--eos-token-id", type=int)
    for subparser in (prepare_parser, watch_parser, concat_parser):
        subparser.add_argument(
            "--tokens-per-shard", type=int, default=ShardSettings.tokens_per_shard
        )
    for subparser in (batches_parser, extract_parser):
        order_group = subparser.add_mutually_exclusive_group()
        order_group.add_argument("--order", choices=ORDER_FUNCTIONS, default="hash")
        order_group.add_argument(
            "--stored-orders",
            help="the output of orders, to read instead of shuffling again",
        )
    for subparser in (watch_parser, follow_parser):
        subparser.add_argument(
            "--every", help="keep running, and look this often, such as '1 minute'"
        )
    for subparser in (
        prepare_parser,
        watch_parser,
        batches_parser,
        extract_parser,
        orders_parser,
        index_parser,
        concat_parser,
        recover_parser,
        show_parser,
        rehearse_parser,
        check_parser,
    ):
        subparser.add_argument(
            "--prefix", default=SHARD_PREFIX, help="start of the shard file names"
        )
    return parser
