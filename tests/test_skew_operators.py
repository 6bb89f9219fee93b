"""Skew-tolerant operators agree with brute force, also when a large account is split.

The "reseller" account below, with hundreds of concurrent seats, is invented
for the test.
"""

import datetime as dt
import itertools
import os
import random

import duckdb
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from churnscope import schemas
from churnscope.functions import months as mo
from churnscope.operators import hierarchy, overlaps, ranking
from churnscope.sources.jdbc import range_predicates

AS_OF = "2026-09-30 12:00:00"


def _made_up_rows(seed=7, seats=300):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    sid = 1
    for account, n in [(42, seats), (7, 5), (8, 1)]:
        for _ in range(n):
            start = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 900))
            kind = rnd.random()
            if kind < 0.2:
                end = None
            elif kind < 0.25:
                end = start
            elif kind < 0.3:
                end = start - dt.timedelta(days=3)
            else:
                end = start + dt.timedelta(minutes=rnd.randrange(1, 60 * 24 * 200))
            rows.append((sid, account, 1, rnd.choice(["active", "cancelled", "paused"]), start, end, start, False))
            sid += 1
    # One row far from all others must not put these into one slice.
    rows.append((sid, 42, 1, "active", dt.datetime(1970, 1, 2), dt.datetime(1970, 1, 3), base, False))
    sid += 1
    # Shared start times and touching rows.
    rows.append((sid, 7, 1, "active", rows[-1][4], None, rows[-1][4], False))
    rows.append((sid + 1, 7, 1, "cancelled", base, base + dt.timedelta(days=1), base, False))
    rows.append((sid + 2, 7, 1, "active", base + dt.timedelta(days=1), None, base, False))
    return rows


def _brute_overlaps(rows, as_of):
    cap = mo.parse_as_of(as_of).replace(tzinfo=None)
    out = set()
    by_account = {}
    for r in rows:
        by_account.setdefault(r[1], []).append(r)
    for acc, rs in by_account.items():
        for a, b in itertools.combinations(rs, 2):
            if a[0] > b[0]:
                a, b = b, a
            ea = a[5] or cap
            eb = b[5] or cap
            s, e = max(a[4], b[4]), min(ea, eb)
            if s < e:
                out.add((acc, a[0], b[0], a[3], b[3], s, e, (e - s).total_seconds()))
    return out


def test_overlaps_match_brute_force_when_split(spark):
    rows = _made_up_rows()
    schema = StructType(list(schemas.SUBSCRIPTIONS.fields) + [StructField("is_plan_change_end", BooleanType())])
    clean = spark.createDataFrame(rows, schema)
    expected = _brute_overlaps(rows, AS_OF)
    for target in (overlaps.TARGET_ROWS_PER_BIN, 16, 3):
        got = overlaps.subscription_overlaps(clean, AS_OF, target_rows_per_bin=target).collect()
        assert len(got) == len(expected)
        assert {tuple(r) for r in got} == expected


def test_numbering_matches_window_when_split(spark):
    rnd = random.Random(3)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(2000):
        acc = 42 if i % 3 else i % 50
        ended = base + dt.timedelta(hours=rnd.randrange(0, 40000))
        if i % 17 == 0:
            ended = base  # many rows share one end time
        rows.append((acc, i, ended))
    df = spark.createDataFrame(rows, "account_id bigint, subscription_id bigint, ended_at timestamp")
    order = [F.col("ended_at").asc(), F.col("subscription_id").asc()]
    expected = df.withColumn("seq", F.row_number().over(Window.partitionBy("account_id").orderBy(*order)))
    for target in (100_000, 50, 7):
        got = ranking.number_within_groups(df, "account_id", "ended_at", order, target_rows_per_slice=target)
        assert sorted(got.select("subscription_id", "seq").collect()) == sorted(
            expected.select("subscription_id", "seq").collect()
        )


def test_outlier_leaves_slices_even(spark):
    # Made-up account with a row per hour and one row 50 years earlier.
    rows = [(42, dt.datetime(2024, 1, 1) + dt.timedelta(hours=k)) for k in range(1000)] + [(42, dt.datetime(1974, 1, 1))]
    sliced = ranking.add_slices(spark.createDataFrame(rows, "account_id bigint, at timestamp"), "account_id", "at", 100)
    sizes = [r["count"] for r in sliced.groupBy(ranking.SLICE).count().collect()]
    assert sum(sizes) == 1001 and max(sizes) <= 101 and len(sizes) == 11


def _brute_roots(links):
    out = {}
    for start in links:
        path = [start]
        cur = start
        while True:
            nxt = links.get(cur)
            if nxt is None or nxt not in links:
                out[start] = (cur, len(path) - 1, False)
                break
            if nxt in path:
                out[start] = (cur, len(path) - 1, True)
                break
            path.append(nxt)
            cur = nxt
    return out


def test_hierarchy_matches_walk(spark, data_dir):
    # Made-up chains, a self-parent, a two-account cycle, a dangling parent.
    made_up = {1: None, 2: 1, 3: 2, 4: 3, 5: 5, 6: 7, 7: 6, 8: 99, 9: 6, 10: 4}
    rows = [(k, f"Account {k}", None, v, None, None) for k, v in made_up.items()]
    df = spark.createDataFrame(rows, schemas.ACCOUNTS)
    got = {r.account_id: (r.root_account_id, r.depth, r.in_cycle) for r in hierarchy.account_hierarchy_roots(df).collect()}
    assert got == _brute_roots(made_up)
    accounts = spark.read.schema(schemas.ACCOUNTS).parquet(os.path.join(data_dir, "sf0.001", "accounts.parquet"))
    links = {r.account_id: r.parent_account_id for r in accounts.select("account_id", "parent_account_id").distinct().collect()}
    got = {r.account_id: (r.root_account_id, r.depth, r.in_cycle) for r in hierarchy.account_hierarchy_roots(accounts).collect()}
    assert got == _brute_roots(links)


def _made_up_forest(seed=11):
    """Made-up parent links: long chains, long and short cycles with tails, self-parents, dangling parents."""
    rnd = random.Random(seed)
    links = {}
    next_id = 1

    def take(n):
        nonlocal next_id
        ids = list(range(next_id, next_id + n))
        next_id += n
        return ids

    for length in (1, 2, 3, 7, 150):
        chain = take(length)
        links[chain[0]] = None if length % 2 else 10**9
        for child, parent in zip(chain[1:], chain):
            links[child] = parent
    for length in (1, 2, 5, 64):
        ring = take(length)
        for a, b in zip(ring, ring[1:] + ring[:1]):
            links[a] = b
    # Tails hanging off existing accounts, some of them on cycles.
    for _ in range(40):
        anchor = rnd.choice(sorted(links))
        tail = take(rnd.randrange(1, 30))
        links[tail[0]] = anchor
        for child, parent in zip(tail[1:], tail):
            links[child] = parent
    return links


def test_hierarchy_long_chains_and_cycles(spark):
    links = _made_up_forest()
    rows = [(k, f"Account {k}", None, v, None, None) for k, v in links.items()]
    df = spark.createDataFrame(rows, schemas.ACCOUNTS)
    result = hierarchy.account_hierarchy_roots(df)
    assert result.columns == hierarchy.ROOT_COLUMNS
    got = {r.account_id: (r.root_account_id, r.depth, r.in_cycle) for r in result.collect()}
    assert got == _brute_roots(links)
    assert max(depth for _, depth, _ in got.values()) > 150


def test_jdbc_ranges_cover_every_key_once():
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT * FROM (SELECT range AS k FROM range(-5, 1000)) UNION ALL SELECT NULL")
    for parts in (1, 2, 7, 64, 5000):
        preds = range_predicates("k", 0, 990, parts)
        hits = sum(con.execute(f"SELECT count(*) FROM t WHERE {p}").fetchone()[0] for p in preds)
        assert hits == 1006
