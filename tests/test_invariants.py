"""Invariants that hold for any input, and exact rounding against Decimal."""

from decimal import ROUND_HALF_UP, Decimal
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.functions import measures


@settings(max_examples=1, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 10**12), st.integers(1, 10**9)), min_size=50, max_size=50
    )
)
def test_half_up_matches_decimal(spark, pairs):
    # Random numerators and denominators, rounded in one Spark job.
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(
        "n", "d",
        measures.half_up_decimal(F.col("n"), F.col("d"), 2, "decimal(38,2)").alias("two"),
        measures.rate_pct("n", "d").alias("pct"),
    ).collect()
    for r in got:
        exact = Decimal(r.n) / Decimal(r.d)
        assert r.two == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.pct == (exact * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_half_up_on_ties(spark):
    # Values that sit exactly on a half: 14.375, 0.005, 2.5 and 1.025.
    pairs = [(14375, 1000, "14.38"), (1, 200, "0.01"), (5, 2, "2.50"), (41, 40, "1.03")]
    df = spark.createDataFrame([(n, d) for n, d, _ in pairs], "n long, d long")
    got = [r[0] for r in df.select(measures.half_up_decimal(F.col("n"), F.col("d"))).collect()]
    assert [str(v) for v in got] == [want for _, _, want in pairs]
