"""Visitors' records leave the landed files, and nothing else does."""

from __future__ import annotations

import os

from searchcredit.plans.landed_files import erase_visitor_records
from searchcredit.schema import HIT_COLUMNS
from searchcredit.sources.erasure import erase_visitors
from searchcredit.sources.tables import HitTables
from test_landed_files import expected, made_up_files

# Addresses and files are made up for the tests.
HEADER = "\t".join(["ip", *(c for c in HIT_COLUMNS if c != "ip"), "extra"])


def erased(spark, files: dict[str, str | None], addresses, target) -> dict[str, tuple]:
    table = spark.createDataFrame(list(files.items()), "file_path string, content string").repartition(3)
    return {r["file_path"]: (r["content"], r["records_removed"]) for r in erase_visitors(table, addresses, str(target)).collect()}


def test_only_whole_records_of_the_address_go(spark, tmp_path):
    cases = {
        "raw/a b.tsv": (f"﻿{HEADER}\r\n\r\n1.1.1.1\tx\r\n2.2.2.2\ty\r\n", f"﻿{HEADER}\r\n\r\n2.2.2.2\ty\r\n", 1),
        "raw/quoted.tsv": (f'{HEADER}\n"1.1.1.1"\t"a\n1.1.1.1\tb"\n2\t"1.1.1.1\n"\n', f'{HEADER}\n2\t"1.1.1.1\n"\n', 1),
        "appended": (f'{HEADER}\r"1.1".1.1\tx\r 1.1.1.1\r1.1.1.11\r', f"{HEADER}\r 1.1.1.1\r1.1.1.11\r", 1),
        "last without end": (f"{HEADER}\n2\n1.1.1.1\té", f"{HEADER}\n2\n", 1),
        "ends in a letter": (f"{HEADER}\n1.1.1.1\n2\té", f"{HEADER}\n2\té", 1),
        "only header": (HEADER, HEADER, 0),
        "empty": ("", "", None),
        "none": (None, None, None),
        "open": (f'{HEADER}\n1.1.1.1\n"2', f'{HEADER}\n1.1.1.1\n"2', None),
        "no column": ("ip\n1.1.1.1\n", "ip\n1.1.1.1\n", None),
    }
    got = erased(spark, {name: case[0] for name, case in cases.items()}, ["1.1.1.1"], tmp_path / "out")
    assert got == {name: case[1:] for name, case in cases.items()}
    for name, case in cases.items():
        assert (tmp_path / "out" / "files" / name).read_bytes().decode() == (case[1] or "")
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected")).collect()
    assert {r["file_path"] for r in rejected} == {name for name, case in cases.items() if case[2] is None}


def test_random_files_hold_the_other_records(spark, tmp_path):
    files = made_up_files(600)
    before, faults = expected(files)
    at = 2 + HIT_COLUMNS.index("ip")
    gone = sorted({r[at] for r in before})[:3]  # the empty address is among them
    got = erased(spark, files, gone, tmp_path / "out")
    after, faults_after = expected({name: row[0] for name, row in got.items()})
    content = lambda rows: [(r[0], *r[2:]) for r in rows]
    order = lambda rows: sorted(rows, key=lambda r: (r[0], r[1]))
    assert content(order(after)) == content(order(r for r in before if r[at] not in gone))
    assert faults_after == faults
    assert {name for name, row in got.items() if row[1] is None} == set(faults)
    assert sum(row[1] or 0 for row in got.values()) == len(before) - len(after) > 0


def test_second_run_over_the_tables_removes_nothing(spark, sf_dir, tmp_path):
    for scale in ("sf0.01", "odd"):
        folder = os.path.join(os.path.dirname(sf_dir), scale)
        first = erase_visitor_records(spark, folder, target=str(tmp_path / scale))
        assert first.where("records_removed > 0").count() > 0
        assert first.count() == HitTables(spark, folder).table("landed_files").count()
        again = erase_visitors(first.select("file_path", "content"), ["198.51.100.23"], str(tmp_path / f"{scale}-again"))
        assert again.where("records_removed > 0").isEmpty()
