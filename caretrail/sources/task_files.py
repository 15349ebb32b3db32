"""Streaming access to shared files from inside tasks, for formats that Spark has no reader or writer for.

Files are opened through PyArrow, which supports mounted file systems, HDFS, S3, Google Cloud Storage and Azure. The
module is pickled by value and shipped with the tasks, so it doesn't need to be installed on executors.
"""

from __future__ import annotations

import re
import sys
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFER_BYTES = 1 << 20


class TaskFolder:
    """A directory addressed by a fully qualified path, such as :attr:`caretrail.sources.folders.Folder.path`."""

    def __init__(self, path: str):
        self._files, self._path = FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for sequential or random-access reads."""
        return self._files.open_input_file(f"{self._path}/{name}")

    def create(self, name: str) -> pa.NativeFile:
        """Create a file for writing. No compression is applied, regardless of the file extension."""
        return self._files.open_output_stream(
            f"{self._path}/{name}", compression=None, buffer_size=BUFFER_BYTES
        )
