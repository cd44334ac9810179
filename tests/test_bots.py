"""Bot flags on hits built here: agent words, empty agents and machine-speed rates."""

from __future__ import annotations

from searchcredit.plans.bots import MAX_HITS_PER_MINUTE, flag_bot_hits
from searchcredit.schema import HIT_COLUMNS


def _hit(ip, agent, t, page="p"):
    values = dict.fromkeys(HIT_COLUMNS, "")
    values.update(ip=ip, user_agent=agent, hit_time_gmt=t, page_url=page)
    return tuple(values[c] for c in HIT_COLUMNS)


def test_agent_and_rate_flags(spark):
    rows = [
        _hit("1.1.1.1", "Mozilla/5.0 FakeKit", "100"),
        _hit("1.1.1.2", "ShopBot/2.1 (+https://crawler.example.org/bot)", "100"),
        _hit("1.1.1.3", "CURL/8.1", "100"),
        _hit("1.1.1.4", "", "100"),
    ]
    # One address and agent well above the per-minute limit inside one minute, and the same pair later at human speed.
    rows += [_hit("9.9.9.9", "Mozilla/5.0 FakeKit", str(600 + i % 60), page=str(i)) for i in range(MAX_HITS_PER_MINUTE + 1)]
    rows += [_hit("9.9.9.9", "Mozilla/5.0 FakeKit", "5000", page="later"), _hit("9.9.9.9", "Mozilla/5.0 FakeKit", "n/a")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in HIT_COLUMNS))
    got = {(r["ip"], r["page_url"], r["hit_time_gmt"]): (r["agent_bot"], r["rate_bot"]) for r in flag_bot_hits(df).collect()}
    assert got[("1.1.1.1", "p", "100")] == (False, False)
    assert got[("1.1.1.2", "p", "100")] == (True, False)
    assert got[("1.1.1.3", "p", "100")] == (True, False)
    assert got[("1.1.1.4", "p", "100")] == (True, False)
    assert got[("9.9.9.9", "0", "600")] == (False, True)
    assert got[("9.9.9.9", "later", "5000")] == (False, False)
    assert got[("9.9.9.9", "p", "n/a")] == (False, False)
