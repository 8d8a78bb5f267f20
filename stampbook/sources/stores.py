"""List and open the objects in a directory or bucket from inside Spark tasks.

Spark's file sources skip names that start with `_` or `.`, return no row for empty files, and fail
on names with a colon. Partner files can hit any of these cases, so tasks use Arrow file systems
instead, which read their credentials from the executor environment.
"""

import re
import sys
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

ENTRY_ARROW_SCHEMA = pa.schema(
    {"key": pa.string(), "size_bytes": pa.int64(), "modified_at": pa.timestamp("us")}
)

# A task lists up to this many folders beyond its input, and returns the rest to be repartitioned.
FOLDERS_PER_TASK = 200

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_STAGING_FOLDER_PATTERN = re.compile(
    r"_staging-[0-9a-f]{32}|\.spark-staging-[0-9a-f-]{36}"
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileSystemCache(dict):
    """A per-task cache of Arrow file systems, keyed by scheme and host."""

    def resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        """Return the file system and path for a fully qualified Hadoop location."""
        scheme, host, path = re.fullmatch(
            r"(?s)([^:]+):(?://([^/]*))?(.*)", location
        ).groups("")
        if (scheme, host) not in self:
            uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
            self[scheme, host] = fs.FileSystem.from_uri(uri)
        filesystem, base_path = self[scheme, host]
        return filesystem, base_path.rstrip("/") + path

    def open(self, content: pa.Scalar) -> pa.NativeFile:
        """Open an object from either its bytes or its location."""
        if not isinstance(content, pa.StringScalar):
            return pa.BufferReader(content.as_buffer())
        filesystem, path = self.resolve(content.as_py())
        return filesystem.open_input_file(path)


def walk_folders(
    batches: Iterator[pa.RecordBatch], root: str, prefix: str
) -> Iterator[pa.RecordBatch]:
    """Yield the entries under the input folders as `ENTRY_ARROW_SCHEMA` batches.

    Folder keys end in `/`. An entry with a null size is a folder that has yet to be listed.
    """
    filesystem, base_path = FileSystemCache().resolve(f"{root}/")
    folders = deque(key for batch in batches for key in batch["key"].to_pylist())
    for _ in range(len(folders) + FOLDERS_PER_TASK):
        if not folders:
            break
        folder, objects = folders.popleft(), []
        entries = filesystem.get_file_info(
            fs.FileSelector(base_path + folder, allow_not_found=True)
        )
        # Skip the `.crc` sidecar files that Hadoop writes on local file systems.
        checksum_files = {
            f".{entry.base_name}.crc"
            for entry in entries
            if filesystem.type_name == "local"
        }
        for entry in entries:
            key = folder + entry.base_name
            if not key.startswith(prefix) or entry.base_name in checksum_files:
                continue
            if entry.is_file:
                mtime_micros = entry.mtime_ns // 1000
                objects.append(
                    {"key": key, "size_bytes": entry.size, "modified_at": mtime_micros}
                )
            elif not _STAGING_FOLDER_PATTERN.fullmatch(entry.base_name):
                folders.append(f"{key}/")
        yield pa.RecordBatch.from_pylist(objects, ENTRY_ARROW_SCHEMA)
    yield pa.RecordBatch.from_pylist(
        [{"key": key} for key in folders], ENTRY_ARROW_SCHEMA
    )
