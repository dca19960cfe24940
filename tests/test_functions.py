"""Scalar functions and the jobs built on them, checked against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import re
import urllib.parse

import pytest
from pyspark.sql import functions as F
from eventkit.plans import actions, messages, payments
from oracle import duck


def _java_hash(s: str) -> int:
    units = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def _wrap32(v: int) -> int:
    v &= 0xFFFFFFFF
    return v - (1 << 32) if v >= 1 << 31 else v


def _java_split(s: str, pattern: str) -> list[str]:
    parts = re.split(pattern, s)
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_java_hash_job(spark, odd_dir):
    got = {r.name: (r.h, r.hash_x10, r.hash_x2_1)
           for r in payments.java_string_hash_names(spark, odd_dir).collect()}
    names = [r[0] for r in duck(odd_dir).execute(
        "SELECT DISTINCT name FROM shoppers WHERE name IS NOT NULL").fetchall()]
    assert sorted(got) == sorted(names)
    for n in names:
        h = _java_hash(n)
        assert got[n] == (h, _wrap32(h * 10), max(-(1 << 31), min((1 << 31) - 1, int(h * 2.1))))


def _decode(s: str, rounds: int):
    for _ in range(rounds):
        if re.search(r"%(?![0-9A-Fa-f]{2})", s):
            return None
        s = urllib.parse.unquote_to_bytes(s.replace("+", " ")).decode("utf-8", "replace")
    return s


def test_decode_page_urls_job(spark, odd_dir):
    got = {r.page: r.decoded for r in actions.decode_page_urls(spark, odd_dir).collect()}
    pages = [r[0] for r in duck(odd_dir).execute("SELECT DISTINCT page FROM action_log").fetchall()]
    assert sorted(got) == sorted(pages)
    for p in pages:
        assert got[p] == _decode(p, 2), p


def test_hll_and_window_estimates_within_bounds(spark, odd_dir):
    con = duck(odd_dir)
    exact = {(r[0], r[1]): r[2] for r in con.execute(
        "SELECT lower(trim(region)), CAST(action_ts AS DATE), COUNT(DISTINCT user_id) "
        "FROM (SELECT DISTINCT * FROM action_log) GROUP BY 1, 2").fetchall()}
    for r in actions.hll_distinct_users(spark, odd_dir).collect():
        u = exact[(r.region_key, r.day)]
        assert abs(r.users - u) <= max(2, 0.03 * u)
    exact_w = {(r[0], r[1]): (r[2], r[3]) for r in con.execute(
        "SELECT lower(trim(region)), epoch_us(action_ts) // 5000000, COUNT(*), "
        "COUNT(DISTINCT user_id) FROM (SELECT DISTINCT * FROM action_log) GROUP BY 1, 2").fetchall()}
    rows = actions.window_pv_uv_approx(spark, odd_dir).collect()
    assert len(rows) == len(exact_w)
    for r in rows:
        key = (r.region_key, (r.window_start - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=5))
        pv, u = exact_w[key]
        assert r.pv == pv and abs(r.uv - u) <= max(2, 0.05 * u)


def _messages(odd_dir, topic):
    return duck(odd_dir).execute(
        "SELECT DISTINCT kpartition, koffset, payload FROM raw_messages WHERE topic = ?",
        [topic]).fetchall()


def test_json_paths_against_python(spark, odd_dir):
    msgs = _messages(odd_dir, "app_start")

    def text(v):
        if isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)

    def walk(doc, steps):
        for s in steps:
            if isinstance(s, int):
                if not isinstance(doc, list) or s >= len(doc):
                    return None
                doc = doc[s]
            else:
                if not isinstance(doc, dict) or s not in doc:
                    return None
                doc = doc[s]
        return None if doc is None else text(doc)

    got = {(r.kpartition, r.koffset): r for r in messages.json_path_extract(spark, odd_dir).collect()}
    multi = {(r.kpartition, r.koffset): r.vals
             for r in messages.json_paths_multi(spark, odd_dir).collect()}
    assert len(got) == len(msgs) == len(multi)
    for kp, ko, payload in msgs:
        try:
            doc = json.loads(payload) if payload is not None else None
        except ValueError:
            doc = None
        r = got[(kp, ko)]
        if doc is None:
            assert (r.os, r.net_type, r.first_tag, r.tags) == (None, None, None, None)
            assert multi[(kp, ko)] == []
            continue
        assert r.os == walk(doc, ["devOs"])
        assert r.net_type == walk(doc, ["ext", "net", "type"])
        assert r.first_tag == walk(doc, ["ext", "tags", 0])
        assert r.tags == walk(doc, ["ext", "tags"])
        want = [walk(doc, p.split(".")) for p in messages.DEFAULT_PATHS]
        assert multi[(kp, ko)] == want


def test_user_style_functions(spark):
    from eventkit.operators import transforms, udfs
    # small made-up rows for the test, with a null and a negative total
    df = spark.createDataFrame([(1, 5), (1, -12), (2, None), (3, 7), (3, 8)], "k long, v long")
    scaled = udfs.scalar_udf(lambda s, factor: s * factor, "long", factor=3)
    assert [r.x for r in df.select(scaled("v").alias("x")).orderBy("k", "x").collect()] == \
        [-36, 15, None, 21, 24]
    avg = udfs.integer_avg_udf()
    got = {r.k: r.a for r in df.groupBy("k").agg(avg("v").alias("a")).collect()}
    assert got == {1: -3, 2: 0, 3: 7}
    routes = transforms.split_stream(df, {"small": F.col("v") < 6}, "other")
    assert routes["small"].count() == 2 and routes["other"].count() == 3
    out = transforms.compose_views(spark, {"t": df}, "WITH s AS (SELECT k, v FROM t) "
                                   "SELECT COUNT(*) n FROM s WHERE v IS NOT NULL")
    assert out.first().n == 4
    top = udfs.top2(df, ["k"], "v")
    assert sorted(tuple(r) for r in top.collect()) == [
        (1, 1, 5), (1, 2, -12), (3, 1, 8), (3, 2, 7)]


class _FailingLookup:
    """A lookup service that always fails, to check the job fails with it."""

    def __call__(self, keys):
        raise ConnectionError("lookup service unavailable")


class _SlowLookup:
    """A lookup service slower than the timeout."""

    def __call__(self, keys):
        import time
        time.sleep(3)
        return {}


@pytest.mark.parametrize("service", [_FailingLookup(), _SlowLookup()])
def test_enrichment_fails_the_job(spark, service):
    from eventkit.operators.enrich import async_enrich
    df = spark.createDataFrame([(1, 10), (2, 20)], "t_id long, t_customer_id long")
    with pytest.raises(Exception):
        async_enrich(df, "t_customer_id", service, "city", "string", 2, 0.5).collect()


def test_retracting_absent_row_fails(spark):
    from eventkit.operators.changelog import materialize
    # made-up changelog: the second message removes a row that was never added
    msgs = spark.createDataFrame([(1, 1, "+I", 1, "5.00"), (1, 2, "-U", 2, "9.00")],
                                 "customer_id long, seq long, op string, payments long, "
                                 "total_amount string")
    with pytest.raises(Exception):
        materialize(msgs, ["customer_id", "payments", "total_amount"],
                    [F.col("customer_id"), F.col("seq")]).collect()
    ok = spark.createDataFrame([(1, 1, "+I", 1, "5.00"), (1, 2, "-U", 1, "5.00"),
                                (1, 2, "+U", 2, "9.00")],
                               "customer_id long, seq long, op string, payments long, "
                               "total_amount string")
    rows = materialize(ok, ["customer_id", "payments", "total_amount"],
                       [F.col("customer_id"), F.col("seq")]).collect()
    assert [tuple(r) for r in rows] == [(1, 2, "9.00")]
