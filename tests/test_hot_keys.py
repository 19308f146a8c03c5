"""Work that is spread by what the data holds: hot join keys, contents that recur, hours in any time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lodestone.operators import files as FI
from lodestone.operators.flows import hourly_traffic
from lodestone.operators.joins import deal_hot_keys, hot_keys, spread_join
from tests.conftest import rows_of


def orders(spark):
    """A third of the orders name one product, a twentieth another; the rest are spread evenly."""
    key = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 20 = 1 THEN 'warm' WHEN id = 7 THEN NULL ELSE concat('p', id % 900) END"
    return spark.range(20_000).selectExpr(f"{key} AS pid", "id AS order_id")


def products(spark):
    return spark.range(900).selectExpr("concat('p', id) AS pid", "id AS price").union(
        spark.sql("VALUES ('hot', 1L), ('warm', 2L), ('unsold', 3L)")
    )


def test_sketch_finds_the_keys_beyond_a_fair_share(spark):
    found = {h.key: h.parts for h in hot_keys(orders(spark), "pid", tasks=40)}
    assert found == {"hot": 14, "warm": 2}
    assert hot_keys(orders(spark), "pid", tasks=2) == []
    assert hot_keys(orders(spark).limit(0), "pid") == []


def test_only_hot_keys_are_copied_and_spread(spark):
    hot = hot_keys(orders(spark), "pid", tasks=40)
    dealt, copied = deal_hot_keys(orders(spark), products(spark), "pid", hot, "order_id")
    copies = {r["pid"]: r["count"] for r in copied.groupBy("pid").count().collect()}
    assert {k: n for k, n in copies.items() if n > 1} == {"hot": 14, "warm": 2} and len(copies) == 903
    assert dealt.groupBy("pid", "_part").count().agg(F.max("count")).first()[0] < 2 * 20_000 / 40
    joined = spread_join(orders(spark), products(spark), "pid", hot, "order_id")
    assert rows_of(joined) == rows_of(orders(spark).join(products(spark), "pid"))


def test_contents_that_occur_once_are_not_shuffled(spark):
    rows = [(f"f{i:03}", f"text {i % 90}".encode()) for i in range(100)] + [("e1", b""), ("e2", b"")]
    files = spark.createDataFrame(rows, "path string, content binary")
    marked = FI.recurring(files)
    assert marked.where("recurs").count() == 22
    held = {}
    for path, content in rows:
        held.setdefault(content, []).append(path)
    want = sorted((c, len(p), min(p)) for c, p in held.items())
    groups = sorted((q, min(p), len(p)) for p in held.values() if len(p) > 1 for q in p)
    for limit in (1 << 20, 0):
        assert sorted((bytes(r[0]), r[1], r[2]) for r in FI.distinct_contents(files, limit).collect()) == want
        assert sorted(map(tuple, FI.duplicate_groups(files, limit).collect())) == groups
    plan = FI.distinct_contents(files)._jdf.queryExecution().optimizedPlan().toString()
    once = plan[plan.index("Union") :].split("Aggregate")[0]
    assert "1 AS n_files" in once and "Join LeftOuter" in once


def test_hours_are_utc_in_every_session_time_zone(spark):
    at = dt.datetime(2026, 3, 1, 10, 45, tzinfo=dt.timezone.utc)
    flows = spark.createDataFrame([("1", at, 1, 2), ("1", at.replace(minute=5), 3, 4)], "phone string, logged_at timestamp, up_flow long, down_flow long")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = hourly_traffic(flows).selectExpr("unix_seconds(hour)", "up_flow", "down_flow").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in rows] == [(int(at.replace(minute=0).timestamp()), 4, 6)]
