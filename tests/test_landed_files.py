"""Whole hit files parsed by Spark against a parser that reads them character by character."""

from __future__ import annotations

import os
import random

import pytest

from searchcredit.plans.landed_files import ingest_landed_files
from searchcredit.schema import HIT_COLUMNS
from searchcredit.sources.tables import HitTables


def parse(text: str) -> tuple[list[list[str]], bool]:
    """The records of ``text``, and whether a quote is open at its end."""
    records, record, field, state = [], [], None, "start"
    characters = iter(text.removeprefix("﻿").replace("\r\n", "\0") + "\n")
    for c in characters:
        if state == "quoted":
            if c == '"':
                state = "closed"
            else:
                field += c
        elif state == "closed" and c == '"':
            field, state = field + c, "quoted"
        elif state == "start" and c == '"':
            field, state = "", "quoted"
        elif c == "\t":
            record, field, state = [*record, field or ""], "", "start"
        elif c in "\r\n\0":
            if field is not None or record:
                records.append([*record, field or ""])
            record, field, state = [], None, "start"
        else:
            field, state = (field or "") + c, "open"
    restored = [[f.replace("\0", "\r\n") for f in r] for r in records]
    return restored, state == "quoted"


def expected(files: dict[str, str | None]) -> tuple[list[tuple], dict[str, str]]:
    hits, faults = [], {}
    for name, text in files.items():
        records, is_open = parse(text or "")
        missing = [c for c in HIT_COLUMNS if not records or c not in records[0]]
        if is_open:
            faults[name] = "the file ends inside quotes"
        elif not records:
            faults[name] = "the file is empty"
        elif missing:
            faults[name] = "missing required columns: " + ", ".join(missing)
        elif any(len(r) > len(records[0]) for r in records):
            faults[name] = "a record has more fields than the header"
        else:
            places = [records[0].index(c) for c in HIT_COLUMNS]
            hits += [(name, i, *(r[p] if p < len(r) else "" for p in places)) for i, r in enumerate(records[1:], 1)]
    return sorted(hits), faults


def made_up_files(count: int) -> dict[str, str | None]:
    """Headers followed by random pieces in which quotes, tabs and line ends meet in every way."""
    rng = random.Random(11)
    pieces = ['"', '""', "\t", "\n", "\r\n", "\r", "a", "é", ' "', '"x"', '\t"', '"\t', "﻿", "a\t" * 5]
    files: dict[str, str | None] = {"none": None, "empty": "", "lines": "\n\r\n", "mark": "﻿", "open header": '"hit_time_gmt'}
    for i in range(count):
        header = [*HIT_COLUMNS, "ip", "IP"]
        rng.shuffle(header)
        del header[: rng.choice([0, 0, 0, 1])]
        quoted = [f'"{c}"' if rng.random() < 0.3 else c for c in header]
        files[f"file {i}"] = rng.choice(["", "﻿", "\n"]) + "\t".join(quoted) + "\n" + "".join(rng.choices(pieces, k=rng.randint(0, 25)))
    return files


def results(hits, rejected) -> tuple[list[tuple], dict[str, str]]:
    return sorted(map(tuple, hits.collect())), dict(map(tuple, rejected.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_files_of_the_tables(spark, sf_dir, scale):
    folder = os.path.join(os.path.dirname(sf_dir), scale)
    files = {r["file_path"]: r["content"] for r in HitTables(spark, folder).table("landed_files").collect()}
    assert sorted(map(tuple, ingest_landed_files(spark, folder).collect())) == expected(files)[0]
