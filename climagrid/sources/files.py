"""Opening the files Spark lists, from Python running on the executors."""

from __future__ import annotations

from urllib.parse import urlparse

# Hadoop connector schemes and the scheme pyarrow knows the same store by.
SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def filesystem(path: str):
    """``(pyarrow filesystem, path within it)`` for a Hadoop-style path or URI.

    Spark lists local files as ``file:/a/b``; pyarrow wants ``/a/b``.
    """
    from pyarrow import fs as pafs

    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), parsed.path if parsed.scheme else path
    scheme = SCHEME_ALIASES.get(parsed.scheme, parsed.scheme)
    return pafs.FileSystem.from_uri(f"{scheme}://{parsed.netloc}{parsed.path}")
