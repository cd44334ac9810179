"""Deleting visitors' records from landed hit files, with every other character left as it was."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.functions.records import BYTE_ORDER_MARK, field_text, fields_of, lines_of, without_line_end
from searchcredit.session import new_scratch_path
from searchcredit.sources import fs
from searchcredit.sources.landed import with_header_and_fault


def without_visitors(files: DataFrame, addresses: Sequence[str]) -> DataFrame:
    """``file_path``, ``content`` without the records of ``addresses``, ``records_removed`` and ``fault`` of each file.

    A record goes with its own line end if its ``ip`` field equals an address
    exactly; other fields are not searched. The header always stays. A file that
    can't be read reliably keeps its content: it has a ``fault`` and null ``records_removed``.
    """
    none = F.array().cast("array<string>")
    split = files.select("file_path", "content", F.coalesce(lines_of(F.col("content")), none).alias("lines"))
    split = split.withColumn("texts", F.transform("lines", without_line_end))
    judged = with_header_and_fault(split.withColumn("records", F.filter("texts", lambda text: text != "")))

    place = (F.array_position("header", "ip") - 1).cast("int")
    address = lambda text: F.coalesce(field_text(F.get(fields_of(text), F.col("place"))), F.lit(""))
    header_at = F.array_position("texts", F.get("records", F.lit(0))) - 1
    stays = lambda line, i: (i <= F.col("header_at")) | (F.get("texts", i) == "") | ~address(F.get("texts", i)).isin(*addresses)
    good = F.col("fault").isNull()
    kept = judged.withColumns({"place": place, "header_at": header_at}).withColumn("kept", F.when(good, F.filter("lines", stays)))
    mark = F.when(F.col("content").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK).otherwise("")
    return kept.select(
        "file_path",
        F.when(good, F.concat(mark, F.array_join("kept", ""))).otherwise(F.col("content")).alias("content"),
        F.when(good, F.size("lines") - F.size("kept")).cast("long").alias("records_removed"),
        "fault",
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Writes each ``content`` as a UTF-8 file at its ``file_path`` (unique) below the new ``folder``.

    Tasks write the texts, and finished files are only moved into place. Spark's
    text writer ends each row with a separator, so the files are written in turns by
    their last character, which serves as the separator.
    """
    spark = files.sparkSession
    staging = new_scratch_path(spark, "files")
    last = F.when(F.col("content") != "", F.right("content", F.lit(1)))
    rows = files.select(F.sha2("file_path", 256).alias("name"), "content", last.alias("last"))
    for (end,) in rows.where("last is not null").select("last").distinct().collect():
        rest = F.expr("left(content, length(content) - 1)").alias("value")
        ending = rows.where(F.col("last") == end).select("name", rest)
        ending.write.mode("append").partitionBy("name").option("lineSep", end).option("compression", "none").text(staging)

    def publish(path: str) -> None:
        target = f"{folder.rstrip('/')}/{path}"
        part = fs.only_file_in(spark, f"{staging}/name={hashlib.sha256(path.encode()).hexdigest()}")
        if part and not fs.move(spark, part, target):
            raise OSError(f"could not move {part} to {target}")
        if not part:
            fs.write_text(spark, target, "")

    fs.in_parallel(publish, [row[0] for row in files.select("file_path").collect()])


def erase_visitors(files: DataFrame, addresses: Sequence[str], target: str) -> DataFrame:
    """Writes ``files`` without the records of ``addresses`` below the new folder ``target``.

    ``target/files`` holds each file under its ``file_path``, and
    ``target/rejected`` a table of the files that need checking by hand
    (``file_path``, ``fault``). Returns a row for each file as :func:`without_visitors` does.
    """
    erased = without_visitors(files, addresses)
    erased.write.parquet(f"{target}/erased")
    erased = files.sparkSession.read.schema(erased.schema).parquet(f"{target}/erased")
    erased.where("fault is not null").select("file_path", "fault").write.parquet(f"{target}/rejected")
    write_files(erased, f"{target}/files")
    return erased
