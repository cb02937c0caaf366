"""Link-graph analytics on Spark.

Reads article dumps, title edge lists, numeric adjacency lists and rank lists
as raw text lines, validates and cleans them, extracts links, builds hashed and
numeric link graphs, ranks pages with fixed-round or converging PageRank and
reports the results with titles.  Every job is a DataFrame plan; iterative
ranking keeps each finished round durable so a stopped run can resume.
"""

__version__ = "0.1.0"
