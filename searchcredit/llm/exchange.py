"""Questions between groups of texts and buckets of hashes.

Texts are dealt into groups of a few megabytes. A group asks about its hashes
by sending each bucket one packed row; a bucket answers each group with one
packed row. A hash that a group holds many times is sent once, so however often
a passage repeats, its bucket gets at most one entry from each group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

GROUP_BYTES = 4 << 20

_PACKED = "bucket long, grp long, a binary, b binary, c binary"
_NAMES = ["bucket", "grp", "a", "b", "c"]
_ARROW = pa.schema([("bucket", pa.int64()), ("grp", pa.int64()), *((n, pa.binary()) for n in "abc")])

#: One packed row: bucket, group and up to three byte strings.
Packet = tuple[int, int, bytes, bytes, bytes]


def text_groups(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` as (grp, doc_id, text, row) and the number of groups; null ids come after all others.

    ``row`` holds the columns other than ``text``.
    """
    whole = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(-(-whole // GROUP_BYTES), 1)
    return (
        docs.select(
            F.pmod(F.xxhash64("doc_id"), F.lit(count)).alias("grp"),
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce("text", F.lit("")).alias("text"),
            F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"),
        ),
        count,
    )


def _table(packets: Iterator[Packet]) -> pa.Table:
    columns = list(zip(*packets)) or [()] * 5
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def packets(table: pa.Table) -> list[Packet]:
    return list(zip(*(table.column(n).to_pylist() for n in _NAMES)))


def _in_order(texts: pa.Table) -> pa.Table:
    """A group's texts by id, as their places are told from one step to the next and shuffles keep no order."""
    return texts.combine_chunks().sort_by([("doc_id", "ascending"), ("text", "ascending")])


def ask(groups: DataFrame, question: Callable[[pa.Table], Iterator[Packet]]) -> DataFrame:
    return groups.groupBy("grp").applyInArrow(lambda table: _table(question(_in_order(table))), _PACKED)


def answer(asked: DataFrame, reply: Callable[[list[Packet]], Iterator[Packet]]) -> DataFrame:
    return asked.groupBy("bucket").applyInArrow(lambda table: _table(reply(packets(table))), _PACKED)


def ask_again(groups: DataFrame, answers: DataFrame, question: Callable[[pa.Table, list[Packet]], Iterator[Packet]]) -> DataFrame:
    run = lambda texts, told: _table(question(_in_order(texts), packets(told)) if texts.num_rows else iter(()))
    return groups.groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(run, _PACKED)


def conclude(groups: DataFrame, answers: DataFrame, result: Callable[[pa.Table, list[Packet]], list[pa.Array]], columns: str) -> DataFrame:
    """``row`` of each text beside the ``columns`` that ``result`` makes for its group."""
    schema = StructType([groups.schema["row"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(texts: pa.Table, told: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return arrow.empty_table()
        texts = _in_order(texts)
        row = texts.column("row").cast(arrow.field("row").type)  # times come in the session's zone
        return pa.Table.from_arrays([row, *result(texts, packets(told))], schema=arrow)

    return groups.groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(run, schema)


def planes(values: np.ndarray) -> bytes:
    """Integers with their first bytes together, then their second bytes and so on, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(values.size, values.dtype.itemsize).T.tobytes()


def from_planes(packed: bytes, kind: type = np.int64) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each bucket of a sorted array with the slice that holds it."""
    if buckets.size:
        heads = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        for start, stop in zip(heads.tolist(), np.append(heads[1:], buckets.size).tolist()):
            yield int(buckets[start]), slice(start, stop)


def document_numbers(table: pa.Table) -> np.ndarray:
    return table.column("doc_id").to_pandas().fillna(np.iinfo(np.int64).max).to_numpy(np.int64)


def run_heads(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if values.size else np.zeros(0, np.int64)


def held_earlier(packets: list[Packet]) -> Iterator[Packet]:
    """Answers each group with its hashes that a document of another group with a smaller id holds."""
    hashes = [np.frombuffer(p[2], np.uint64) for p in packets]
    whole, ids = np.concatenate(hashes), np.concatenate([from_planes(p[3]) for p in packets])
    order = np.argsort(whole, kind="stable")
    heads = run_heads(whole[order])
    least = np.empty(whole.size, np.int64)
    least[order] = np.repeat(np.minimum.reduceat(ids[order], heads), np.diff(np.append(heads, whole.size)))
    late, start = least < ids, 0
    for packet, own in zip(packets, hashes):
        hits = own[late[start : start + own.size]]
        start += own.size
        if hits.size:
            yield packet[0], packet[1], hits.tobytes(), b"", b""
