"""Landed files (path, modified_at, length, content) as lines and header-mapped fields.

A landed file is one row whose ``content`` holds the whole file. Its lines are
exploded within the task that read the row, with the file's parsed header
carried on every line, so mapping fields by header name needs no shuffle and no
join. Zipped files are unpacked on the executors as a stream of blocks of lines;
everything after that is built-in column expressions.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: How much of an archived file is unpacked at a time.
BLOCK_BYTES = 1 << 20

# A comma outside double quotes: followed by an even number of quote characters.
_FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_QUOTED = r'^"(.*)"$'


def member_lines(blob: bytes | None, suffix: str) -> Iterator[list[str]]:
    """The lines of an archive's first member whose name ends in ``suffix``, in lists of about ``BLOCK_BYTES``.

    The member is decompressed as it is read, first once to its end: an archive that is damaged,
    cut off or encrypted gives no lines at all, as does one without such a member.
    """
    if blob is None:
        return
    try:
        with zipfile.ZipFile(io.BytesIO(blob)) as archive:
            names = [n for n in archive.namelist() if not n.endswith("/") and n.lower().endswith(suffix)]
            if not names:
                return
            with archive.open(names[0]) as member:
                while member.read(BLOCK_BYTES):
                    pass
            with archive.open(names[0]) as member:
                rest = b""
                while block := member.read(BLOCK_BYTES):
                    *lines, rest = (rest + block).split(b"\n")
                    if lines:
                        yield [line.removesuffix(b"\r").decode("utf-8", errors="replace") for line in lines]
                yield [rest.decode("utf-8", errors="replace")]
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError):
        return


def has_member(content: Column, suffix: str = "") -> Column:
    """Whether a zip archive can be read and has a member whose name ends in ``suffix``."""

    @F.pandas_udf("boolean")
    def found(archives: pd.Series) -> pd.Series:
        return archives.map(lambda blob: next(member_lines(blob, suffix), None) is not None).astype(bool)

    return found(content)


def _unquote(value: Column) -> Column:
    """A double-quoted field's inner text with doubled quotes undone; others as they are."""
    t = F.trim(value)
    return F.when(t.rlike(_QUOTED),
                  F.regexp_replace(F.regexp_extract(t, _QUOTED, 1), '""', '"')).otherwise(value)


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its raw string fields; commas inside quotes do not split."""
    return F.transform(F.split(line, _FIELD_SEPARATOR, -1), _unquote)


def file_lines(files: DataFrame, text: Column, keep: list[str],
               header_key: callable) -> DataFrame:
    """One row per non-empty data line: the kept file columns, ``line_no`` (the header
    is line 1), ``fields`` (raw strings) and ``header`` (normalised header names).
    """
    per_file = files.select(*keep, F.split(text, "\r?\n").alias("_lines"))
    body = F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0)))
    return _line_fields(per_file.select(*keep, F.col("_lines")[0].alias("_head"), F.lit(2).alias("_first"),
                                        body.alias("_body")), keep, header_key)


def archive_lines(files: DataFrame, suffix: str, keep: list[str], header_key: callable) -> DataFrame:
    """``file_lines`` of the first member of each zip archive in ``content`` whose name ends in ``suffix``.

    A member leaves its archive in blocks of lines, so no row or worker ever holds the whole text.
    """
    kept = files.select(*keep, "content")
    schema = StructType([*kept.schema.fields[:-1], StructField("_head", StringType()), StructField("_first", IntegerType()),
                         StructField("_body", ArrayType(StringType()))])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row, head, first = batch.slice(i, 1), None, 2
                for lines in member_lines(row.column("content")[0].as_py(), suffix):
                    if head is None:
                        head, *lines = lines
                    yield pa.RecordBatch.from_arrays(
                        [*(row.column(c) for c in keep), pa.array([head]), pa.array([first], pa.int32()),
                         pa.array([lines], pa.list_(pa.string()))], [*keep, "_head", "_first", "_body"])
                    first += len(lines)

    return _line_fields(kept.mapInArrow(unpack, schema), keep, header_key)


def _line_fields(blocks: DataFrame, keep: list[str], header_key: callable) -> DataFrame:
    """The fields of the lines in ``_body``, of which the first has number ``_first``, under the header line ``_head``.

    A block's lines are exploded in the task that read it, then spread over the
    shuffle partitions by line number before they are split into fields, so
    one very large file is parsed by many tasks rather than one. The split runs
    inside a generator: a later filter on a field refers to the generator's
    output and cannot be pushed below it, which would repeat the split for
    every field it reads. The outer explode keeps the optimizer from inferring
    a filter on the line array that would evaluate the file text twice.
    """
    headed = blocks.select(*keep, "_first", F.transform(csv_fields(F.col("_head")), header_key).alias("header"), "_body")
    exploded = headed.select(*keep, "header", "_first", F.posexplode_outer("_body").alias("_at", "_line"))
    spread = (exploded.select(*keep, "header", (F.col("_first") + F.col("_at")).alias("line_no"), "_line")
              .where(F.length(F.regexp_replace("_line", "\r", "")) > 0).repartition("line_no"))
    return (spread.select(*keep, "header", "line_no", F.explode(F.array(csv_fields(F.col("_line")))).alias("fields"))
            .select(*keep, "line_no", "header", "fields"))


def field(name: str) -> Column:
    """Raw value of the column whose normalised header is ``name`` (NULL if absent)."""
    idx = F.array_position(F.col("header"), F.lit(name))
    return F.when(idx > 0, F.get(F.col("fields"), (idx - 1).cast("int")))


def blank_to_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def date_in_name(path: Column, pattern: str, fmt: str) -> Column:
    """Date written in a file name, e.g. pattern ``(\\d{8})`` with format ``yyyyMMdd``."""
    base = F.regexp_extract(path, r"([^/]+)$", 1)
    return F.try_to_date(F.regexp_extract(base, pattern, 1), fmt)
