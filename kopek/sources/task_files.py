"""Files that Python code opens inside tasks, at any location that pyarrow knows."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow import fs


def task_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it.

    Names are taken as Spark reports them, without URI escapes.  Raises
    ``ValueError`` or ``OSError`` if pyarrow can't open such locations here.
    """
    scheme, colon, path = location.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), location
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@=,')}")


def tasks_can_open(location: str) -> bool:
    """Whether pyarrow can open ``location``, judged by the driver's own installation."""
    try:
        task_file_system(location)
    except (OSError, ValueError):
        return False
    return True
