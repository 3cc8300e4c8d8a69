"""Expanding stored ZIP archives on the executors.

Archives come as rows with their bytes, each opened by one task, or as paths in
storage, whose members are read by a task each.  The expanders run in
``mapInPandas`` with the standard ``zipfile`` module, filter member names before
inflating anything, and yield members in batches capped by inflated bytes, so
memory stays bounded however large the archive's contents are.
Unreadable archives give one row with ``error`` set instead of members, so
failures are reported by path rather than stopping the job.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame

UNREADABLE = "unreadable"
NO_MATCH = "no_match"

# Damaged data, unknown compression methods and encrypted members.
READ_ERRORS = (zipfile.BadZipFile, zlib.error, NotImplementedError, RuntimeError, ValueError,
               OSError, EOFError)

MEMBER_SCHEMA = "archive string, member string, length bigint, content binary, error string"

# Output batches are flushed at this many inflated bytes or rows, whichever
# comes first, so a task holds at most about one batch beside its archive.
FLUSH_BYTES = 32 << 20
FLUSH_ROWS = 1024


def _entries(blob, pattern: re.Pattern | None, lowest_only: bool = False) -> tuple[zipfile.ZipFile, list]:
    """An opened ZIP and its wanted members; raises one of READ_ERRORS."""
    opened = zipfile.ZipFile(io.BytesIO(bytes(blob)))
    infos = [i for i in opened.infolist() if not i.is_dir() and (pattern is None or pattern.match(i.filename))]
    return opened, [min(infos, key=lambda i: i.filename)] if lowest_only and infos else infos


def _content(opened: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[bytes | None, str | None]:
    """A member's bytes, or what is wrong with it."""
    try:
        return opened.read(info), None
    except READ_ERRORS:
        return None, UNREADABLE


def _in_batches(expand, columns: list[str]):
    """``expand`` over every archive row, its output flushed in bounded batches."""
    def run(batches):
        buffer, held = [], 0
        for pdf in batches:
            for archive, blob in zip(pdf["archive"], pdf["content"]):
                for row in expand(archive, blob):
                    buffer.append(row)
                    held += len(row[columns.index("content")] or b"")
                    if held >= FLUSH_BYTES or len(buffer) >= FLUSH_ROWS:
                        yield pd.DataFrame(buffer, columns=columns)
                        buffer, held = [], 0
        if buffer:
            yield pd.DataFrame(buffer, columns=columns)

    return run


def expand_archives(archives: DataFrame, member_pattern: str | None = None) -> DataFrame:
    """One row per member of each ZIP of (path, content): archive, member,
    uncompressed length, bytes and error.

    ``member_pattern`` keeps members whose name matches at the start (Python
    ``re.match``) before any is inflated.  An unreadable archive gives one row
    without a member and with error 'unreadable', as does each damaged member.
    """
    wanted = re.compile(member_pattern) if member_pattern else None

    def expand(archive, blob):
        try:
            opened, infos = _entries(blob, wanted)
        except READ_ERRORS:
            yield archive, None, None, None, UNREADABLE
            return
        for info in infos:
            yield archive, info.filename, info.file_size, *_content(opened, info)

    return archives.selectExpr("path AS archive", "content").mapInPandas(
        _in_batches(expand, ["archive", "member", "length", "content", "error"]), MEMBER_SCHEMA)


def expand_packages(archives: DataFrame, package_pattern: str, member_pattern: str,
                    keep_content: bool = True) -> DataFrame:
    """The wanted members of each archive's package, the lowest-named member that
    matches ``package_pattern``: archive, package, member, length, content, error.

    Each archive is opened once, and every archive has at least one row: without a
    member and with error 'unreadable' if it or its package is no ZIP, with error
    'no_match' if it has no package, and without an error if its package holds no
    wanted member.  A damaged member has error 'unreadable' and no content.  With
    ``keep_content=False`` members are read and checked, but their bytes stay behind.
    """
    package_name, wanted = re.compile(package_pattern), re.compile(member_pattern)

    def expand(archive, blob):
        package = None
        try:
            outer, found = _entries(blob, package_name, lowest_only=True)
            if not found:
                yield archive, None, None, None, None, NO_MATCH
                return
            package = found[0].filename
            opened, infos = _entries(outer.read(found[0]), wanted)
        except READ_ERRORS:
            yield archive, package, None, None, None, UNREADABLE
            return
        for info in infos:
            content, error = _content(opened, info)
            yield archive, package, info.filename, info.file_size, content if keep_content else None, error
        if not infos:
            yield archive, package, None, None, None, None

    return archives.selectExpr("path AS archive", "content").mapInPandas(
        _in_batches(expand, ["archive", "package", "member", "length", "content", "error"]),
        "archive string, package string, member string, length bigint, content binary, error string")


def _stored_file(path: str):
    """A stored file opened for ranged reads, by its path as Spark lists it."""
    from urllib.parse import quote

    from pyarrow import fs

    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem().open_input_file(re.sub("^file:/*", "/", path))
    system, place = fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
    return system.open_input_file(place)


def expand_stored_packages(files: DataFrame, package_pattern: str, member_pattern: str) -> DataFrame:
    """``expand_packages`` for archives of any size, given by their ``path`` in storage.

    One task per archive reads its directory and its package's; then every data file
    is read by a task of its own, straight from storage.  No archive is held in
    memory, only single data files (up to 2 GiB each).
    """
    package_name, wanted = re.compile(package_pattern), re.compile(member_pattern)
    found = "archive string, package string, member string, length bigint, error string"

    def directory(batches):
        for pdf in batches:
            rows = []
            for archive in pdf["path"]:
                package = None
                try:
                    with _stored_file(archive) as stored, zipfile.ZipFile(stored) as outer:
                        names = [n for n in outer.namelist() if package_name.match(n)]
                        if not names:
                            rows.append((archive, None, None, None, NO_MATCH))
                            continue
                        package = min(names)
                        with outer.open(package) as inner, zipfile.ZipFile(inner) as opened:
                            infos = [i for i in opened.infolist() if not i.is_dir() and wanted.match(i.filename)]
                    rows += [(archive, package, i.filename, i.file_size, None) for i in infos] or [(archive, package, None, None, None)]
                except READ_ERRORS:
                    rows.append((archive, package, None, None, UNREADABLE))
            yield pd.DataFrame(rows, columns=["archive", "package", "member", "length", "error"])

    def read(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                content, error = None, row.error
                if row.member is not None:
                    try:
                        with (_stored_file(row.archive) as stored, zipfile.ZipFile(stored) as outer,
                              outer.open(row.package) as inner, zipfile.ZipFile(inner) as opened):
                            content = opened.read(row.member)
                    except READ_ERRORS:
                        error = UNREADABLE
                yield pd.DataFrame([(row.archive, row.package, row.member, row.length, content, error)],
                                   columns=["archive", "package", "member", "length", "content", "error"])

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = files.select("path").repartition(parts, "path").mapInPandas(directory, found)
    return listed.repartition(parts, "archive", "member").mapInPandas(
        read, "archive string, package string, member string, length bigint, content binary, error string")


def members(expanded: DataFrame) -> DataFrame:
    """Readable members only."""
    return expanded.where("error IS NULL AND member IS NOT NULL")


def failures(expanded: DataFrame) -> DataFrame:
    """What could not be read or found: archive, member (if it is one) and error."""
    return expanded.where("error IS NOT NULL").select("archive", "member", "error")
