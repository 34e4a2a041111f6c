"""Monthly ZIP archives of on-time CSV extracts, unpacked on the executors.

The archives arrive as rows of ``path, modification_time, length, content``,
the layout of Spark's ``binaryFile`` source. Each task opens its own archives
with ``mapInArrow`` and yields Arrow batches of lines, so archives are
unpacked in parallel and no archive passes through the driver. CSV fields are
then split JVM-side by ``from_csv`` (quote-aware, doubled quotes), so Python
only does the unzip and the line split.

An archive is unpacked whole inside one task, so parallelism comes from the
number of archives; keep ``spark.sql.execution.arrow.maxRecordsPerBatch`` low
for large archives so that one Arrow batch holds only a few of them.
"""

from __future__ import annotations

import functools
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.schema import RAW_FIELDS

# Ship this module's functions to the executors by value, so the Python
# workers can run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_BATCH_ROWS = 65_536

# A row holds a line of a member, or with a null line_number what was found out about a member or an archive.
CONTENT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("member", T.StringType(), True),
        T.StructField("line_number", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("readable", T.BooleanType(), True),
        T.StructField("is_csv", T.BooleanType(), True),
        T.StructField("data_lines", T.LongType(), True),
        T.StructField("bytes", T.LongType(), True),
        T.StructField("damaged", T.BooleanType(), True),
    ]
)
MEMBER_FIELDS = ("path", "member", "readable", "is_csv", "data_lines", "bytes", "damaged")

_CONTENT_ARROW = pa.schema(
    [
        ("path", pa.string()), ("member", pa.string()), ("line_number", pa.int64()), ("line", pa.string()), ("readable", pa.bool_()),
        ("is_csv", pa.bool_()), ("data_lines", pa.int64()), ("bytes", pa.int64()), ("damaged", pa.bool_()),
    ]
)


def read_archive_files(spark: SparkSession, location: str, glob: str = "*.zip") -> DataFrame:
    """List a landing folder of ZIP archives with Spark's ``binaryFile`` source."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(location)


def _is_csv(name: str) -> bool:
    return name.lower().endswith(".csv")


def _open(content: bytes) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, OSError, ValueError):
        return None


# What reading a member raises when it is damaged, encrypted or packed in an unknown way.
_DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, NotImplementedError, RuntimeError)


def _member_lines(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[str]:
    """The lines of one member, decompressed as they are read, without line ends.

    Lines end at LF; a CR before it is dropped. UTF-8 never puts a LF byte
    inside a character, so decoding line by line equals decoding the whole
    member, and undecodable bytes become U+FFFD either way.
    """
    with archive.open(info) as member:
        for raw in member:
            line = raw.decode("utf-8", errors="replace")
            if line.endswith("\n"):
                line = line[:-1]
            if line.endswith("\r"):
                line = line[:-1]
            yield line


def _content_rows(batches: Iterator[pa.RecordBatch], with_lines: bool) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []

    def flush() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(_CONTENT_ARROW)
        batch = pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, _CONTENT_ARROW)], schema=_CONTENT_ARROW)
        rows.clear()
        return batch

    for batch in batches:
        contents = batch.column("content")
        for i, (path, size) in enumerate(zip(batch.column("path").to_pylist(), batch.column("length").to_pylist())):
            archive = _open(contents[i].as_py())
            if archive is None:
                rows.append((path, None, None, None, False, None, None, size, None))
                continue
            with archive:
                for info in archive.infolist():
                    if info.is_dir():
                        continue
                    if not _is_csv(info.filename):
                        rows.append((path, info.filename, None, None, True, False, None, size, False))
                        continue
                    data_lines, damaged = 0, False
                    try:
                        for number, line in enumerate(_member_lines(archive, info), start=1):
                            if not line.strip():
                                continue
                            data_lines += number > 1
                            if with_lines:
                                rows.append((path, info.filename, number, line, None, None, None, None, None))
                            if len(rows) >= LINE_BATCH_ROWS:
                                yield flush()
                    except _DAMAGE:
                        damaged = True
                    rows.append((path, info.filename, None, None, True, True, None if damaged else data_lines, size, damaged))
    yield flush()


def read_archives(archives: DataFrame, with_lines: bool = True) -> DataFrame:
    """Everything in the archives in one pass: the non-blank lines of CSV members, and a row on every member.

    A member's own row has a null ``line_number`` and comes after its lines, when it is known whether the
    member unpacked whole. An archive that does not open has one row with a null member. Archives are
    dealt out by path, because many may lie in one row group, which one task would unpack alone.
    """
    read = functools.partial(_content_rows, with_lines=with_lines)
    return archives.select("path", "length", "content").repartition("path").mapInArrow(read, CONTENT_SCHEMA)


def members_of(contents: DataFrame) -> DataFrame:
    """One row per member of every archive that opens, one row with a null member per archive that does not.

    ``data_lines`` counts the non-blank lines after the header of a CSV member. It is null for a CSV member
    that does not unpack whole, which is marked as ``damaged``.
    """
    return contents.where("line_number IS NULL").select(*MEMBER_FIELDS)


def lines_of(contents: DataFrame, members: DataFrame) -> DataFrame:
    """The lines of all members that unpacked whole; ``members`` is from the same archives."""
    damaged = members.where("damaged").select("path", "member")
    return contents.where("line_number IS NOT NULL").join(damaged, ["path", "member"], "left_anti")


def archive_member_inventory(archives: DataFrame) -> DataFrame:
    """The members of all archives, see ``members_of``; lines are counted where they are unpacked."""
    return members_of(read_archives(archives, with_lines=False))


def read_archive_lines(archives: DataFrame) -> DataFrame:
    """Every non-blank line of every whole CSV member: ``path, member, line_number, line``.

    To also use the inventory, store ``read_archives`` once and take both from there.
    """
    return lines_of(read_archives(archives), archive_member_inventory(archives)).select("path", "member", "line_number", "line")


# One extra column absorbs the trailing comma every extract line ends with.
_CSV_FIELDS = ", ".join(f"`{name}` STRING" for name in [*RAW_FIELDS, "_trailing"])


def raw_fields() -> Column:
    """The 73 raw text fields of the column ``line``, as a struct."""
    return F.from_csv(F.col("line"), _CSV_FIELDS, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})


def read_archive_members(archives: DataFrame) -> DataFrame:
    """Lines of all CSV members split into the 73 raw text fields, keyed by ``path, member, line_number``."""
    parsed = read_archive_lines(archives).select("path", "member", "line_number", raw_fields().alias("r"))
    return parsed.select("path", "member", "line_number", *[F.col(f"r.`{name}`").alias(name) for name in RAW_FIELDS])
