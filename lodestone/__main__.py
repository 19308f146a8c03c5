"""Run one named job from the command line, or a job on plain text folders or on a message topic.

    python -m lodestone list
    python -m lodestone run word_count_tab --tables /data/tables --out /data/out/wc [--format parquet|tsv]

    python -m lodestone count-words --in /data/texts --out /data/out/wc [--sep ' ']
    python -m lodestone join-orders --in /data/shop --out /data/out/orders
    python -m lodestone follow-topic --servers host:9092 --topic wordlines --out /data/wc --checkpoint /data/ck

``--tables`` is a folder holding the input tables as ``<table>.parquet``. The result is written to
``--out`` (which must not exist yet) as Parquet, or as tab-separated text lines with ``--format tsv``.
Without ``--master`` the cluster's own settings are used.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from lodestone.plans import catalog, streams, words
from lodestone.session import build_session
from lodestone.sources.sinks import write_delimited
from lodestone.streaming.sources import stream_topic

MODULES = ("words", "flows", "scores", "catalog", "friends", "cells", "files", "streams")


def jobs() -> dict:
    """Every job of ``lodestone.plans``: functions of ``(spark, tables_dir)`` returning a DataFrame."""
    found = {}
    for name in MODULES:
        mod = importlib.import_module(f"lodestone.plans.{name}")
        for attr, fn in vars(mod).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"] and fn.__annotations__.get("return") == "DataFrame":
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and list or run a job."""
    parser = argparse.ArgumentParser(prog="lodestone")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="output folder (must not exist)")
    run.add_argument("--format", choices=("parquet", "tsv"), default="parquet")
    run.add_argument("--master", default=None)
    count = sub.add_parser("count-words", help="count the words of a folder of text files")
    count.add_argument("--sep", default="\t", help="separator of words (default: tab)")
    orders = sub.add_parser("join-orders", help="join orders to products, both in one folder of text files")
    for folder_job in (count, orders):
        folder_job.add_argument("--in", dest="source", required=True, help="input folder")
    topic = sub.add_parser("follow-topic", help="keep word counts of a message topic until stopped")
    topic.add_argument("--servers", required=True, help="addresses of the message brokers")
    topic.add_argument("--topic", required=True)
    topic.add_argument("--checkpoint", required=True, help="folder for the progress of the stream")
    for other in (count, orders, topic):
        other.add_argument("--out", required=True, help="output folder")
        other.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.command == "count-words":
        return words.count_words_in_folder(build_session(args.master), args.source, args.out, args.sep)
    if args.command == "join-orders":
        return catalog.join_folder(build_session(args.master), args.source, args.out)
    if args.command == "follow-topic":
        messages = stream_topic(build_session(args.master), args.servers, args.topic)
        streams.start_message_word_count(messages, args.topic, args.out, args.checkpoint).awaitTermination()
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.tables)
    if args.format == "tsv":
        write_delimited(result, args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
