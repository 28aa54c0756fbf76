"""Lines of customers without a named branch, for few and for very many such customers."""

from tillsight.operators.branches import unresolved_branch_lines


def test_many_unresolved_customers_are_never_broadcast(spark, scratch, capsys):
    rows = [(c, t, b) for c in (1, 2, 3, None) for t in (10, 11, None) for b in (5, 5, None)]
    clean = spark.createDataFrame(rows, "customer_id bigint, transaction_id bigint, branch int")
    spark.createDataFrame([(1,), (3,), (4,)], "customer_id bigint").write.parquet(f"{scratch}/unresolved")
    unresolved = spark.read.parquet(f"{scratch}/unresolved")
    order = lambda found: sorted(found, key=repr)
    expected = order(r for r in rows if r[0] in (1, 3))
    for most, broadcast in ((3, True), (2, False)):
        lines = unresolved_branch_lines(clean, unresolved, most)
        assert order(map(tuple, lines.collect())) == expected
        capsys.readouterr()
        lines.explain()
        assert ("Broadcast" in capsys.readouterr().out) == broadcast
