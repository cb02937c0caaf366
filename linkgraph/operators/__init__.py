"""DataFrame-to-DataFrame operators of the link-graph jobs."""
