"""Connected components against hand-made graphs."""

from portico.operators.graph import connected_components


def test_long_path_star_and_lone_vertex(spark):
    path = [(i, i + 1) for i in range(300)]
    star = [(1000, i) for i in range(1001, 1040)]
    nodes = [(i,) for i in range(301)] + [(i,) for i in range(1000, 1040)] + [(5000,)]
    out = connected_components(
        spark.createDataFrame(nodes, "v long"),
        spark.createDataFrame(path + star + [(7, 7)], "src long, dst long"),
    )
    got = {r["v"]: r["component"] for r in out.collect()}
    assert got == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1040)} | {5000: 5000}


def test_groups_stay_apart(spark):
    out = connected_components(
        spark.createDataFrame([(g, v) for g in "ab" for v in (1, 2, 3)], "g string, v long"),
        spark.createDataFrame([("a", 1, 2), ("b", 2, 3)], "g string, src long, dst long"),
        ["g"],
    )
    assert {tuple(r) for r in out.collect()} == {
        ("a", 1, 1), ("a", 2, 1), ("a", 3, 3), ("b", 1, 1), ("b", 2, 2), ("b", 3, 2)
    }
