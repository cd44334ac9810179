"""File-arrival job helpers: archiving that only warns, layout paths, empty read-backs."""

from __future__ import annotations

import logging
import os
import tempfile
import threading

import pytest
from searchcredit.schema import HIT_COLUMNS
from searchcredit.session import run_together


def _sale(amount: int) -> str:
    """A made-up delivered file: one purchase that comes straight from a search."""
    hit = dict.fromkeys(HIT_COLUMNS, "") | {
        "hit_time_gmt": "1767225600",
        "ip": "198.51.100.7",
        "event_list": "1",
        "product_list": f"Camping;Stove;1;{amount};",
        "referrer": "http://www.bing.com/search?q=stove",
    }
    return "\t".join(HIT_COLUMNS) + "\n" + "\t".join(hit.values()) + "\n"


def test_small_jobs_run_at_the_same_time(spark):
    both = threading.Barrier(2, timeout=60)
    count = spark.range(3).count
    assert run_together(spark, lambda: (both.wait(), count())[1], lambda: (both.wait(), count() + 1)[1]) == [3, 4]
