"""Binary files that tasks write to, and read from, storage shared by the cluster.

Spark's own writers cover tables.  For other formats a task writes a file
under a name of its own and returns that name; only names returned by tasks
that succeeded are used, so repeated and lost tasks do no harm.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` (``file:``, ``hdfs:``, ``s3:``, ... or a plain path) and the path in it."""
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> tuple[str, fs.FileSystem, str]:
    """A name in ``folder`` that no other attempt of any task uses: its URI, file system and path."""
    uri = f"{folder}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}{suffix}"
    files, path = open_filesystem(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, files, path
