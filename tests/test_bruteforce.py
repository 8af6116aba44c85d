"""Text, envelope and window queries against plain-Python models of their
definitions, row by row, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import model as M
from compare import spark_rows
from msglog.plans import events, jobs, log_health, traffic

DIRS = ["sf001", "odd"]


@pytest.fixture(scope="module", params=DIRS)
def case(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, M.load(data_dir)


def same(df, expected) -> None:
    got = Counter(spark_rows(df))
    exp = Counter(tuple(r) for r in expected)
    assert got == exp, f"extra {list((got - exp).items())[:2]} missing {list((exp - got).items())[:2]}"


def test_length_job(spark, case):
    data_dir, rows = case
    exp = []
    for r in rows:
        if r["queue"] == "spark_ingest":
            b = M.decode(r["value"])
            exp.append((r["log_offset"], r["msg_id"], b, M.u16(b), f"({b},{M.u16(b)})"))
    same(jobs.length_job(spark, data_dir), exp)


def test_decode_body(spark, case):
    data_dir, rows = case
    exp = [(r["log_offset"], M.decode(r["value"]), M.valid(r["value"]), len(r["value"])) for r in rows]
    same(jobs.decode_body(spark, data_dir), exp)


def test_format_pair(spark, case):
    data_dir, rows = case
    exp = [(r["log_offset"], f"({M.decode(r['value'])},{M.u16(M.decode(r['value']))})") for r in rows]
    same(jobs.format_pair(spark, data_dir), exp)


def test_body_lines(spark, case):
    data_dir, rows = case
    exp = []
    for r in rows:
        b = M.decode(r["value"])
        if b == "":
            continue
        pieces = (b[:-1] if b.endswith("\n") else b).split("\n")
        exp += [(r["log_offset"], i, p) for i, p in enumerate(pieces)]
    same(jobs.body_lines(spark, data_dir), exp)


def test_window_length_job(spark, case):
    data_dir, rows = case
    acc = Counter()
    for r in rows:
        if r["queue"] == "spark_ingest":
            b = M.decode(r["value"])
            acc[(M.floor_to(r["arrival_ts"], 10), b)] += M.u16(b)
    exp = [(w, w + 10_000_000, b, t, f"({b},{t})") for (w, b), t in acc.items()]
    same(jobs.window_length_job(spark, data_dir), exp)


def test_envelope_parse_and_quarantine(spark, case):
    data_dir, rows = case
    parsed, bad = [], []
    for r in rows:
        reason, v = M.envelope_reason(r["value"])
        if reason:
            bad.append((r["log_offset"], r["queue"], reason))
        else:
            parsed.append(
                (r["log_offset"], r["queue"], v["bucketName"], v["eventId"], v["eventName"], v["payload"], M.payload_user(v["payload"]))
            )
    same(events.envelope_parse(spark, data_dir), parsed)
    same(events.envelope_quarantine(spark, data_dir), bad)


def _envelopes(rows):
    for r in rows:
        reason, v = M.envelope_reason(r["value"])
        if not reason:
            yield r, v


def test_event_id_time(spark, case):
    data_dir, rows = case
    exp = []
    for r, v in _envelopes(rows):
        e = v["eventId"]
        us = M.uuid_micros(e)
        ok = us is not None
        exp.append((r["log_offset"], e, us, int(e[19:23], 16) & 16383 if ok else None, e[24:].lower() if ok else None))
    same(events.event_id_time(spark, data_dir), exp)


def test_envelope_canonical(spark, case):
    data_dir, rows = case
    exp = [(r["log_offset"], M.canonical(v), M.canonical(v) == M.decode(r["value"])) for r, v in _envelopes(rows)]
    same(events.envelope_canonical(spark, data_dir), exp)


def test_bucket_uuid_mismatch(spark, case):
    import datetime as dt

    data_dir, rows = case
    exp = []
    for r, v in _envelopes(rows):
        us = M.uuid_micros(v["eventId"])
        if us is None:
            continue
        day = (M.EPOCH + dt.timedelta(microseconds=us)).strftime("date_%Y_%m_%d")
        if v["bucketName"] != day:
            exp.append((r["log_offset"], v["bucketName"], day, us))
    same(events.bucket_uuid_mismatch(spark, data_dir), exp)


def test_event_counts(spark, case):
    data_dir, rows = case
    groups = defaultdict(lambda: [0, set(), set()])
    for r, v in _envelopes(rows):
        g = groups[(v["bucketName"], v["eventName"])]
        g[0] += 1
        if v["eventId"] is not None:
            g[1].add(v["eventId"])
        g[2].add(r["queue"])
    exp = [(b, n, g[0], len(g[1]), len(g[2])) for (b, n), g in groups.items()]
    same(events.event_name_bucket_counts(spark, data_dir), exp)


def test_exactly_once_event_counts(spark, case):
    data_dir, rows = case
    first = {}
    for r, v in _envelopes(rows):
        us = M.uuid_micros(v["eventId"])
        if us is None:
            continue
        key = v["eventId"].lower()
        if key not in first or r["log_offset"] < first[key][0]:
            first[key] = (r["log_offset"], v["eventName"], us)
    acc = Counter((M.floor_to(us, 60), name) for _, name, us in first.values())
    same(events.exactly_once_event_counts(spark, data_dir), [(m, n, c) for (m, n), c in acc.items()])


def test_duplicate_event_ids(spark, case):
    data_dir, rows = case
    g = defaultdict(lambda: [set(), set(), set(), set()])
    for r, v in _envelopes(rows):
        if v["eventId"] is None:
            continue
        x = g[v["eventId"].lower()]
        x[0].add(r["log_offset"])
        x[1].add(r["queue"])
        x[2].add(r["msg_id"])
        if r["redelivered"]:
            x[3].add(r["log_offset"])
    exp = [(k, len(a), len(b), len(c), len(d)) for k, (a, b, c, d) in g.items() if len(a) >= 2]
    same(events.duplicate_event_ids(spark, data_dir), exp)


def test_payload_user_activity_and_hours(spark, case):
    data_dir, rows = case
    users = defaultdict(lambda: [set(), 0, []])
    hours = defaultdict(lambda: [set(), 0])
    for r, v in _envelopes(rows):
        u = M.payload_user(v["payload"])
        if u is None:
            continue
        x = users[u]
        if v["eventId"] is not None:
            x[0].add(v["eventId"].lower())
        x[1] += 1
        us = M.uuid_micros(v["eventId"])
        if us is not None:
            x[2].append(us)
        h = hours[M.floor_to(r["arrival_ts"], 3600)]
        h[0].add(u)
        h[1] += 1
    exp = [(u, len(a), n, min(t) if t else None, max(t) if t else None) for u, (a, n, t) in users.items()]
    same(events.payload_user_activity(spark, data_dir), exp)
    same(events.hourly_active_users(spark, data_dir), [(h, len(a), n) for h, (a, n) in hours.items()])


def test_payload_amount_by_currency(spark, case):
    data_dir, rows = case
    first = {}
    for r, v in _envelopes(rows):
        if v["eventId"] is None or not isinstance(v["payload"], str):
            continue
        ok, p = M.strict_json(v["payload"])
        if not (ok and isinstance(p, dict)):
            continue
        amt, cur = p.get("amount"), p.get("currency")
        if isinstance(amt, bool) or not isinstance(amt, (int, float)) or not isinstance(cur, str):
            continue
        key = v["eventId"].lower()
        if key not in first or r["log_offset"] < first[key][0]:
            first[key] = (r["log_offset"], r["arrival_ts"], float(amt), cur)
    acc = defaultdict(lambda: [0, 0.0])
    for _, ts, amt, cur in first.values():
        a = acc[(M.floor_to(ts, 3600), cur)]
        a[0] += 1
        a[1] += amt
    got = {(h, c): (n, t) for h, c, n, t in spark_rows(events.payload_amount_by_currency(spark, data_dir))}
    assert set(got) == set(acc)
    for k, (n, t) in acc.items():
        assert got[k][0] == n and abs(got[k][1] - t) <= 1e-6 * max(1.0, abs(t))


def test_event_latency_by_name(spark, case):
    import math

    data_dir, rows = case
    seen = {}
    for r, v in _envelopes(rows):
        us = M.uuid_micros(v["eventId"])
        if us is None or r["redelivered"]:
            continue
        seen[r["log_offset"]] = (v["eventName"], M.floor_to(us, 3600), (r["arrival_ts"] - us) / 1000.0)
    g = defaultdict(list)
    for name, hour, d in seen.values():
        g[(name, hour)].append(d)
    exp = {}
    for k, vals in g.items():
        vals.sort()
        n = len(vals)
        exp[k] = (n, sum(vals) / n, vals[-1], vals[math.ceil(0.95 * n) - 1])
    got = {(a, b): (n, m, mx, p) for a, b, n, m, mx, p in spark_rows(events.event_latency_by_name(spark, data_dir))}
    assert set(got) == set(exp)
    for k, (n, mean, mx, p95) in exp.items():
        g_n, g_mean, g_mx, g_p = got[k]
        assert g_n == n and g_mx == mx and g_p == p95 and abs(g_mean - mean) <= 1e-9 * max(1.0, abs(mean))


def test_length_profiles(spark, case):
    data_dir, rows = case
    hist = defaultdict(lambda: [0, 0])
    stats = defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        b = M.decode(r["value"])
        n = M.u16(b)
        bucket = 0 if n == 0 else n.bit_length()
        h = hist[(r["queue"], bucket)]
        h[0] += 1
        h[1] += n
        s = stats[r["queue"]]
        gap = n - len(b)
        s[0] += 1
        s[1] += gap > 0
        s[2] = max(s[2], gap)
        s[3] += not M.valid(r["value"])
    same(traffic.body_length_histogram(spark, data_dir), [(q, b, c, t) for (q, b), (c, t) in hist.items()])
    same(traffic.supplementary_char_stats(spark, data_dir), [(q, *s) for q, s in stats.items()])


def _spark_ingest_text(rows):
    for r in rows:
        if r["queue"] == "spark_ingest":
            b = M.decode(r["value"])
            yield r, b, M.u16(b)


def test_window_variants(spark, case):
    data_dir, rows = case
    by_queue = defaultdict(lambda: [0, 0])
    multi = defaultdict(lambda: [0, 0])
    slide = defaultdict(lambda: [0, 0])
    card = defaultdict(Counter)
    card_len = Counter()
    minute = defaultdict(lambda: [0, 0])
    event_time = defaultdict(lambda: [0, 0])
    for r in rows:
        b = M.decode(r["value"])
        n = M.u16(b)
        x = by_queue[(r["queue"], M.floor_to(r["arrival_ts"], 10), b)]
        x[0] += 1
        x[1] += n
    for r, b, n in _spark_ingest_text(rows):
        for s in (1, 10, 60, 3600):
            x = multi[(s, M.floor_to(r["arrival_ts"], s), b)]
            x[0] += 1
            x[1] += n
        w10 = M.floor_to(r["arrival_ts"], 10)
        for j in range(3):
            x = slide[(w10 - j * 10_000_000, b)]
            x[0] += 1
            x[1] += n
        card[w10][b] += 1
        card_len[w10] += n
        x = minute[(M.floor_to(r["arrival_ts"], 60), b)]
        x[0] += n
        x[1] += 1
        if r["published_ts"] is not None:
            x = event_time[(M.floor_to(r["published_ts"], 10), b)]
            x[0] += 1
            x[1] += n
    same(traffic.window_length_by_queue(spark, data_dir), [(q, w, b, c, t) for (q, w, b), (c, t) in by_queue.items()])
    same(traffic.multi_window_length_sum(spark, data_dir), [(s, w, b, c, t) for (s, w, b), (c, t) in multi.items()])
    same(
        traffic.sliding_length_sum(spark, data_dir),
        [(w, w + 30_000_000, b, c, t) for (w, b), (c, t) in slide.items()],
    )
    same(traffic.event_time_length_sum(spark, data_dir), [(w, b, c, t) for (w, b), (c, t) in event_time.items()])
    got = {r[0]: r[1:] for r in spark_rows(traffic.window_body_cardinality(spark, data_dir))}
    assert set(got) == set(card)
    for w, c in card.items():
        rows_n = sum(c.values())
        g = got[w]
        assert g[:3] == (rows_n, len(c), card_len[w]) and abs(g[3] - max(c.values()) / rows_n) < 1e-12
    top = []
    per_window = defaultdict(list)
    for (w, b), (t, c) in minute.items():
        per_window[w].append((-t, -c, b.encode("utf-8"), b, t, c))
    for w, lst in per_window.items():
        for rank, (_, _, _, b, t, c) in enumerate(sorted(lst)[:3], start=1):
            top.append((w, rank, b, t, c))
    same(traffic.top_bodies_per_window(spark, data_dir), top)


def test_invalid_utf8_and_content_types(spark, case):
    data_dir, rows = case
    exp = []
    mix = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        v = r["value"]
        ok = M.valid(v)
        if not ok:
            try:
                v.decode("utf-8")
            except UnicodeDecodeError as e:
                exp.append((r["log_offset"], r["queue"], r["content_type"], e.start, v))
        m = mix[(r["queue"], r["content_type"])]
        m[0] += 1
        m[1] += len(v)
        m[2] += not ok
    same(log_health.invalid_utf8_quarantine(spark, data_dir), exp)
    same(log_health.content_type_mix(spark, data_dir), [(q, c, *m) for (q, c), m in mix.items()])


def test_read_queue_exact_name(spark, case):
    data_dir, rows = case
    exp = [
        (r["log_offset"], r["msg_id"], r["exchange"], r["routing_key"], r["content_type"], r["redelivered"],
         r["published_ts"], r["arrival_ts"], M.decode(r["value"]))
        for r in rows
        if r["queue"] == "spark_ingest"
    ]
    same(jobs.read_queue(spark, data_dir), exp)
    assert jobs.read_queue(spark, data_dir, "Spark_Ingest").count() == sum(r["queue"] == "Spark_Ingest" for r in rows)


def test_watermark_delay_report(spark, case):
    data_dir, rows = case
    by_offset = {}
    for r in rows:
        by_offset[r["log_offset"]] = (r["queue"], r["arrival_ts"])
    delays = (0, 1, 5, 10, 30, 60, 300)
    seen = {}
    late = Counter()
    total = Counter()
    for off in sorted(by_offset):
        q, a = by_offset[off]
        end = M.floor_to(a, 10) + 10_000_000
        wm = seen.get(q)
        total[q] += 1
        if wm is not None:
            for dl in delays:
                if end <= wm - dl * 1_000_000:
                    late[(q, dl)] += 1
        seen[q] = a if wm is None else max(wm, a)
    exp = [(q, dl, total[q], late[(q, dl)], late[(q, dl)] / total[q]) for q in total for dl in delays]
    got = spark_rows(log_health.watermark_delay_report(spark, data_dir))
    assert sorted(got) == sorted(exp)


@pytest.mark.parametrize("block", [7, 64, 1000])
def test_blocked_watermarks_with_small_blocks(spark, case, block):
    data_dir, rows = case
    by_offset = {r["log_offset"]: (r["queue"], r["arrival_ts"]) for r in rows}
    seen_all = None
    want_late = set()
    for off in sorted(by_offset):
        q, a = by_offset[off]
        end = M.floor_to(a, 10) + 10_000_000
        if seen_all is not None and end <= seen_all:
            want_late.add(off)
        seen_all = a if seen_all is None else max(seen_all, a)
    got = {r[0] for r in spark_rows(log_health.late_rows(spark, data_dir, block=block))}
    assert got == want_late
    full = sorted(spark_rows(log_health.watermark_delay_report(spark, data_dir)))
    small = sorted(spark_rows(log_health.watermark_delay_report(spark, data_dir, block=block)))
    assert small == full
