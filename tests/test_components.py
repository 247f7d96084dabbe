"""Connected components on chains, stars and odd links."""

from tidemark.operators.components import connected_components


def components(spark, links, work):
    df = spark.createDataFrame(links, "x bigint, y bigint")
    return {r.node: r.component for r in connected_components(df, str(work)).collect()}


def test_chain_in_adverse_order_takes_few_rounds(spark, tmp_path):
    links = [(i, i + 1) for i in range(1, 64)]
    assert components(spark, links, tmp_path) == {i: 1 for i in range(1, 65)}
    assert len(list(tmp_path.glob("step-*"))) <= 12


def test_star_repeated_and_odd_links(spark, tmp_path):
    links = [(5, 9), (9, 5), (9, 9), (None, 3), (7, 9), (100, 101), (4, 4)] + [(5, 1000 + i) for i in range(300)]
    want = {5: 5, 7: 5, 9: 5, 100: 100, 101: 100} | {1000 + i: 5 for i in range(300)}
    assert components(spark, links, tmp_path) == want


def test_no_links(spark, tmp_path):
    assert components(spark, [], tmp_path) == {}
