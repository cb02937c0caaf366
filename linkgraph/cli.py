"""Run one job from the command line.

    python -m linkgraph rank_articles_top /data/tables --output /data/out/top --show 20

The job is looked up by name among the plan modules and the streaming jobs;
its result is shown and, with ``--output``, written as parquet to a new folder.
``--text`` first makes line tables from text files:

    python -m linkgraph rank_adjacency_converged /data/tables --text adjacency_lines=/data/links --run /data/runs/may

``--run`` names the folder for text output, quarantined lines and the state of
the job; called again with the same folder, a stopped job continues.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from linkgraph.plans import adjacency, dump, edges, graph, numeric, phrases, quality, ranks, structure
from linkgraph.plans.common import RUN_SETTING
from linkgraph.session import build_session
from linkgraph.sources.text_files import READERS, import_text
from linkgraph.streaming import jobs as streams

MODULES = (dump, graph, numeric, edges, adjacency, ranks, quality, structure, phrases, streams)


def find_job(name: str) -> Callable:
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linkgraph", description="Run one link-graph job.")
    parser.add_argument("job", help="job name, e.g. rank_articles_top")
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result as parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--checkpoint", help="shared folder for job state, when not set by the cluster")
    parser.add_argument("--run", help="folder for this run's text output, quarantined lines and state")
    parser.add_argument("--rounds", type=int, help="rounds of a fixed-round ranking")
    parser.add_argument("--text", action="append", default=[], metavar="TABLE=PATH",
                        help="make this line table from text files first; may be repeated")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    options = {} if args.rounds is None else {"rounds": args.rounds}
    if not options.keys() <= inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} has no fixed number of rounds")
    texts = [text.partition("=") for text in args.text]
    for name, _, path in texts:
        if name not in READERS or not path:
            parser.error(f"--text takes TABLE=PATH with a table of {', '.join(READERS)}")
    spark = build_session(args.master, checkpoint_dir=args.checkpoint)
    for name, _, path in texts:
        import_text(spark, name, path, args.tables)
    if args.run:
        spark.conf.set(RUN_SETTING, args.run)
    try:
        result = job(spark, args.tables, **options)
        if args.output:
            result.write.parquet(args.output)
        if args.show:
            result.show(args.show, truncate=80)
    finally:
        spark.conf.unset(RUN_SETTING)


if __name__ == "__main__":
    main()
