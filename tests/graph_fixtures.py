"""Small graphs built inside the tests, with values worked out by hand or brute force."""

from scholarweave.operators.graph import Graph

TOY_EDGES = [(0, 1, 4.0), (0, 2, 1.0), (1, 2, 1.5), (2, 3, 6.0), (3, 4, 1.0), (3, 5, 2.0),
             (4, 5, 3.0), (5, 6, 1.0)]
TOY_VERTICES = list(range(8))


def graph(spark, vertices, edges):
    v = spark.createDataFrame([(i,) for i in vertices], "id long")
    rows = [(s, d, w) for s, d, w in edges]
    e = spark.createDataFrame(rows, "src long, dst long, weight double")
    return Graph(v, e)


def toy(spark):
    return graph(spark, TOY_VERTICES, TOY_EDGES)
