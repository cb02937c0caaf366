"""Jobs that start from text files: line tables, and ranking from files to files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators.articles import title_dictionary
from linkgraph.operators.pagerank import pagerank_converged
from linkgraph.plans.common import stored
from linkgraph.session import claim_folder, new_run_dir, path_exists, publish_folder, qualified_path, read_marker, write_marker
from linkgraph.sources.adjacency import classify_adjacency_lines
from linkgraph.sources.dump import dump_quarantine, load_article_dump
from linkgraph.sources.sinks import rank_line, titled_rank_line, write_lines
from linkgraph.sources.text_files import adjacency_lines_from_text, article_dump_from_text, read_text_lines


def text_line_ingest(spark: SparkSession, folders: dict[str, str], run: str | None = None) -> DataFrame:
    """Read folders of text files into one line table each and return all lines.

    ``folders`` gives the folder of each source.  Returns source, file (its path
    below the folder), line_no and line, unchanged but for the line feed that ended
    it.  The line tables are stored in the run folder under the source's name.
    """
    run = run or new_run_dir(spark, "text_line_ingest")
    claim_folder(spark, run, list(folders.values()))
    lines = None
    for source, folder in folders.items():
        table = stored(read_text_lines(spark, folder).select("file", "line_no", "line"), f"{run}/{source}").select(F.lit(source).alias("source"), "*")
        lines = table if lines is None else lines.union(table)
    if lines is None:
        raise ValueError("no folder to read")
    return lines


def rank_text_files(spark: SparkSession, adjacency: str, dump: str, output: str, run: str, most_rounds: int = 100) -> DataFrame:
    """Rank the pages of adjacency files until their ranks settle, and label them with the titles of dump files.

    Returns id, rank and title.  ``output`` must not exist; it appears when all is
    written and holds ``ranks`` with ``(id,rank)`` lines, ``titled_ranks`` with
    ``title<TAB>rank`` lines, and ``quarantine`` with the malformed lines of both
    inputs.  Called again with its ``run`` folder, a stopped run goes on.  Both
    folders must lie on one file system.
    """
    owner = f"{output.rstrip('/')}/_RUN"
    run_name = qualified_path(spark, run)
    published = path_exists(spark, output)
    if published and not (path_exists(spark, owner) and read_marker(spark, owner) == run_name):
        raise FileExistsError(f"output folder {output} exists")
    claim_folder(spark, run, [adjacency, dump], output=qualified_path(spark, output), most_rounds=most_rounds)
    lines = stored(classify_adjacency_lines(adjacency_lines_from_text(spark, adjacency)), f"{run}/adjacency_lines")
    articles = stored(article_dump_from_text(spark, dump), f"{run}/article_dump")
    ranks = pagerank_converged(lines.where("outcome = 'loaded'").select("src", "dsts"), f"{run}/ranking", max_iter=most_rounds).ranks
    titles = title_dictionary(load_article_dump(articles)).withColumnRenamed("page_id", "id")
    ranked = stored(ranks.join(titles, "id", "left").select("id", "rank", "title"), f"{run}/titled")
    if not published:
        draft = f"{run}/output-{uuid.uuid4().hex[:12]}"
        write_lines(ranked, rank_line(), f"{draft}/ranks")
        write_lines(ranked, titled_rank_line(), f"{draft}/titled_ranks")
        lines.where("outcome = 'malformed'").select("line_id", "line", "reason").write.parquet(f"{draft}/quarantine/adjacency_lines")
        dump_quarantine(articles).write.parquet(f"{draft}/quarantine/article_dump")
        write_marker(spark, f"{draft}/_RUN", run_name)
        publish_folder(spark, draft, output)
    return ranked
