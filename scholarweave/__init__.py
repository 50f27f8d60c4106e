"""scholarweave: publication records and collaboration networks as Spark DataFrame jobs.

The package turns stored profile pages and publication lists into clean tables, resolves
author names, builds weighted co-authorship and keyword graphs, and computes degree,
PageRank, triangles, clustering, betweenness, label propagation and Louvain communities.
Every operator takes and returns DataFrames, so Catalyst plans the work and it scales with
the cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
