"""Per-project charts and hourly spikes against plain-Python brute force on
made-up lines with a bad line, a repeated line, a count at the threshold,
a non-article title and an hour gap."""

import datetime as dt
from collections import defaultdict

from viewtrends.operators import deliveries, traffic
from viewtrends.schemas import HOURLY_LINES

T = dt.datetime
# Deliveries made up for the test.
LINES = [
    ("pagecounts-20110201-000000", T(2011, 2, 1, 1, 5), "en Alpha 500 1"),
    ("pagecounts-20110201-000000", T(2011, 2, 1, 1, 5), "de Alpha 30 1"),
    ("pagecounts-20110201-000000", T(2011, 2, 1, 1, 5), "en Beta 40 1"),
    ("pagecounts-20110201-010000", T(2011, 2, 1, 2, 5), "en Alpha 20 1"),
    ("pagecounts-20110201-010000", T(2011, 2, 1, 2, 5), "en Beta 900 1"),
    ("pagecounts-20110201-010000", T(2011, 2, 1, 2, 5), "en Beta 900 1"),
    ("pagecounts-20110201-010000", T(2011, 2, 1, 2, 5), "en Broken"),
    ("pagecounts-20110201-010000", T(2011, 2, 1, 2, 5), "en Gamma 10 1"),
    ("pagecounts-20110201-010000", T(2011, 2, 1, 2, 5), "en Talk:Beta 5000 1"),
    ("pagecounts-20110201-040000", T(2011, 2, 1, 5, 5), "de Gamma 700 1"),
    ("pagecounts-20110201-040000", T(2011, 2, 1, 5, 5), "en Alpha 300 1"),
]


def _kept_rows():
    rows = []
    for file_name, _, line in LINES:
        f = line.split(" ")
        if len(f) >= 3 and f[2].lstrip("+-").isdigit() and int(f[2]) > 10:
            stamp = dt.datetime.strptime(file_name[11:26], "%Y%m%d-%H%M%S")
            rows.append((stamp, f[0], f[1], int(f[2])))
    return rows


def _kept(spark):
    return deliveries.kept_observations(deliveries.observations(spark.createDataFrame(LINES, HOURLY_LINES)))


def test_project_top_pages_brute_force(spark):
    sums = defaultdict(int)
    for stamp, project, name, n in _kept_rows():
        sums[(stamp.date(), project, name)] += n
    want = []
    for day, project in sorted({(d, p) for d, p, _ in sums}):
        ranked = sorted(((n, name) for (d, p, name), n in sums.items() if (d, p) == (day, project)), key=lambda r: (-r[0], r[1]))
        want += [(day, project, i + 1, name, n) for i, (n, name) in enumerate(ranked[:2])]
    got = sorted(tuple(r) for r in traffic.project_top_pages(_kept(spark), k=2).collect())
    assert got == sorted(want)
    assert (dt.date(2011, 2, 1), "en", 1, "Talk:Beta", 5000) in got


def test_hourly_view_spikes_brute_force(spark):
    sums = defaultdict(int)
    for stamp, _, name, n in _kept_rows():
        if ":" not in name and "wiki" not in name.lower() and len(name) > 3:
            sums[(stamp, name)] += n
    scored = []
    for (stamp, name), n in sums.items():
        prior = sum(v for (s, m), v in sums.items() if m == name and 0 < (stamp - s).total_seconds() / 3600 <= 2)
        avg = prior / 2
        if n >= 100:
            scored.append((stamp, name, n, avg, n / (avg + 1)))
    want = []
    for stamp in sorted({s for s, *_ in scored}):
        ranked = sorted((r for r in scored if r[0] == stamp), key=lambda r: (-r[4], r[1]))[:2]
        want += [(stamp, i + 1, r[1], r[2], round(r[3], 9), round(r[4], 9)) for i, r in enumerate(ranked)]
    got = sorted(
        (r["hour_start"], r["rank"], r["name"], r["n_view"], round(r["prior_avg"], 9), round(r["spike"], 9))
        for r in traffic.hourly_view_spikes(_kept(spark), k=2, min_views=100, prior_hours=2).collect()
    )
    assert got == sorted(want)
    # Gamma at 04:00 looks back over 02:00 and 03:00 only: no kept views there
    # (its 01:00 count is at the threshold), so its prior average is 0.
    assert (T(2011, 2, 1, 4), 1, "Gamma", 700, 0.0, 700.0) in got
