"""Message decoders, changelogs, cells, graphs and file jobs against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict, deque
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from eventkit.plans import calls, files, messages
from oracle import duck


def _java_split(s: str, pattern: str) -> list[str]:
    parts = re.split(pattern, s)
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _topic(base, topic, cols="kpartition, koffset, payload"):
    return duck(base).execute(
        f"SELECT DISTINCT {cols} FROM raw_messages WHERE topic = ?", [topic]).fetchall()


def _cells(payload):
    if payload is None or "|" not in payload:
        return None
    key, rest = payload.split("|", 1)
    out = []
    for i, cell in enumerate(_java_split(rest, ":")):
        p = _java_split(cell, ",")
        if len(p) == 2:
            out.append((i, key, p[0], "", p[1]))
        elif len(p) == 3:
            out.append((i, key, p[0], p[1], p[2]))
        else:
            return None
    return out


def test_parse_cells(spark, odd_dir):
    want = []
    for kp, ko, payload in _topic(odd_dir, "cell_puts"):
        for c in _cells(payload) or []:
            want.append((kp, ko, *c))
    got = [tuple(r) for r in messages.parse_cells(spark, odd_dir).collect()]
    assert sorted(got) == sorted(want)


def test_cells_snapshot_and_range(spark, odd_dir):
    puts = defaultdict(list)
    for kp, ko, ts, payload in _topic(odd_dir, "cell_puts", "kpartition, koffset, msg_ts, payload"):
        for i, key, fam, qual, val in _cells(payload) or []:
            puts[(key, fam, qual)].append((ts, kp, ko, i, val))
    want = []
    for cell, vs in puts.items():
        vs.sort(reverse=True)
        for n, v in enumerate(vs[:2], start=1):
            want.append((*cell, n, v[0].astimezone(dt.timezone.utc).replace(tzinfo=None), v[4]))
    got = [tuple(r) for r in messages.read_cells_range(spark, odd_dir, versions=2).collect()]
    assert sorted(got) == sorted(want)
    lo, hi = "rk000000050", "rk000000100"
    ranged = [tuple(r) for r in messages.read_cells_range(spark, odd_dir, lo, hi, 1).collect()]
    assert sorted(ranged) == sorted(w for w in want if lo <= w[0] < hi and w[3] == 1)


def test_parse_action_lines_and_name_age(spark, odd_dir):
    want = []
    for kp, ko, p in _topic(odd_dir, "action_lines"):
        f = _java_split(p, ",") if p is not None else []
        if len(f) == 2 and re.fullmatch(r"-?[0-9]+", f[0]) and -(1 << 63) <= int(f[0]) < 1 << 63:
            want.append((kp, ko, int(f[0]), f[1]))
    got = [tuple(r) for r in messages.parse_action_lines(spark, odd_dir).collect()]
    assert sorted(got) == sorted(want)
    want = []
    for kp, ko, p in _topic(odd_dir, "name_age"):
        f = _java_split(p, "#") if p is not None else []
        if len(f) >= 2 and re.fullmatch(r"[+-]?[0-9]+", f[1]) and -(1 << 31) <= int(f[1]) < 1 << 31:
            want.append((kp, ko, f[0], int(f[1])))
    got = [tuple(r) for r in messages.split_name_age(spark, odd_dir).collect()]
    assert sorted(got) == sorted(want)


def test_split_words_and_log_words(spark, odd_dir):
    want = []
    for kp, ko, p in _topic(odd_dir, "people_csv"):
        f = _java_split(p, ",") if p is not None else []
        if len(f) >= 2:
            for i, w in enumerate(_java_split(f[1], ":")):
                want.append((kp, ko, i, w, len(w.encode("utf-16-le")) // 2))
    got = [tuple(r) for r in messages.split_words_with_length(spark, odd_dir).collect()]
    assert sorted(got) == sorted(want)
    counts = defaultdict(int)
    for _, _, p in _topic(odd_dir, "app_logs"):
        if p is not None:
            for w in _java_split(p, "[ \t\n\x0b\f\r]"):
                counts[w] += 1
    got = {r.word: r.occurrences for r in messages.log_word_running_count(spark, odd_dir).collect()}
    assert got == dict(counts)


def test_error_lines_messages(spark, odd_dir):
    want = []
    for kp, ko, p in _topic(odd_dir, "app_logs"):
        if p is not None and "ERROR" in p:
            line = json.dumps(p, ensure_ascii=False)
            want.append('{"kpartition":%d,"koffset":%d,"line":%s}' % (kp, ko, line))
    got = [r.value for r in messages.error_lines_to_topic(spark, odd_dir).collect()]
    assert sorted(got) == sorted(want)


def _cdc_expected(base):
    rows = []
    for kp, ko, p in _topic(base, "products_binlog"):
        try:
            ev = json.loads(p)
        except (TypeError, ValueError):
            continue
        if not isinstance(ev, dict) or ev.get("data") is None or \
                ev.get("type") not in ("INSERT", "UPDATE", "DELETE"):
            continue
        old = ev.get("old") or []
        for pos, row in enumerate(ev["data"]):
            def typed(r):
                w = r.get("weight")
                return (int(r["id"]) if r.get("id") is not None else None, r.get("name"),
                        r.get("description"),
                        Decimal(w).quantize(Decimal("0.01")) if w is not None else None)
            if ev["type"] == "INSERT":
                rows.append((kp, ko, pos, "+I", *typed(row)))
            elif ev["type"] == "DELETE":
                rows.append((kp, ko, pos, "-D", *typed(row)))
            else:
                before = dict(row)
                if pos < len(old) and old[pos]:
                    before.update(old[pos])
                rows.append((kp, ko, pos, "-U", *typed(before)))
                rows.append((kp, ko, pos, "+U", *typed(row)))
    return rows


def test_cdc_changelog_and_mirror(spark, odd_dir):
    want = _cdc_expected(odd_dir)
    got = [tuple(r) for r in messages.products_cdc_changelog(spark, odd_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    state = {}
    order = {"-U": 0, "+U": 1, "+I": 1, "-D": 1}
    for kp, ko, pos, op, *row in sorted(want, key=lambda r: (r[0], r[1], r[2], order[r[3]])):
        if row[0] is None or op == "-U":
            continue
        if op == "-D":
            state.pop(row[0], None)
        else:
            state[row[0]] = tuple(row)
    mirror = {r.id: tuple(r) for r in messages.products_cdc_mirror(spark, odd_dir).collect()}
    assert mirror == state


def test_call_graph_components(spark, small_dir):
    adj = defaultdict(set)
    for a, b in duck(small_dir).execute("SELECT call_out, call_in FROM call_log").fetchall():
        adj[a].add(b)
        adj[b].add(a)
    want = {}
    for v in adj:
        seen, frontier = {v}, deque([(v, 0)])
        while frontier:
            u, d = frontier.popleft()
            if d == 10:
                continue
            for w in adj[u]:
                if w not in seen:
                    seen.add(w)
                    frontier.append((w, d + 1))
        want[v] = min(seen)
    got = {r.vertex: r.label for r in calls.call_graph_components(spark, small_dir).collect()}
    assert got == want


def test_parquet_file_stats(spark, odd_dir):
    meta = pq.ParquetFile(f"{odd_dir}/sensor_readings.parquet").metadata
    got = {r.column: r for r in files.parquet_file_stats(spark, odd_dir).collect()}
    con = duck(odd_dir)
    for c in ["device_id", "temperature", "src_partition", "src_offset"]:
        n, nulls, lo, hi = con.execute(
            f"SELECT COUNT(*), COUNT(*) - COUNT({c}), MIN({c}), MAX({c}) FROM sensor_readings"
        ).fetchall()[0]
        r = got[c]
        assert (r.num_values, r.null_count, r.min_value, r.max_value) == (n, nulls, str(lo), str(hi))
        assert r.row_groups == meta.num_row_groups
    lo = con.execute("SELECT strftime(MIN(reading_ts), '%Y-%m-%d %H:%M:%S.%f') "
                     "FROM sensor_readings").fetchall()[0][0]
    assert got["reading_ts"].min_value == lo


def test_index_documents(spark, small_dir):
    got = {r.doc_id: json.loads(r.source) for r in files.index_review_documents(spark, small_dir).collect()}
    rows = duck(small_dir).execute(
        "SELECT review_id, order_id, strftime(review_ts, '%Y-%m-%dT%H:%M:%S.%g') || 'Z', stars, "
        "review_text FROM order_reviews").fetchall()
    assert len(got) == len(rows)
    for rid, oid, ts, stars, text in rows:
        doc = got[str(rid)]
        assert list(doc) == ["review_id", "order_id", "review_ts", "stars", "review_text"]
        assert (doc["review_id"], doc["order_id"], doc["review_ts"], doc["stars"],
                doc["review_text"]) == (rid, oid, ts, stars, text)


@pytest.mark.parametrize("job", [messages.products_cdc_changelog, messages.parse_cells])
def test_jobs_run_on_small_tables(spark, small_dir, job):
    assert job(spark, small_dir).count() > 0
