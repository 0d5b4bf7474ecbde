"""List, read and write whole files on executors. Each file is identified by a `root` URI and a relative path."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

ENTRY_SCHEMA = pa.schema(
    {
        "root": pa.string(),
        "file": pa.string(),
        "source_path": pa.string(),
        "n_bytes": pa.int64(),
    }
)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    ascii_uri = quote(uri, safe="%/:@")
    return fs.FileSystem.from_uri(
        "s3" + ascii_uri[3:] if uri.startswith("s3a:") else ascii_uri
    )


@contextmanager
def open_atomic_output(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file that is renamed to `path` on success, so a failed task leaves no partial file at `path`."""
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    system.create_dir(posixpath.dirname(path))
    with system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    system.move(temp_path, path)


def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand (root, file, source_path) rows into `ENTRY_SCHEMA` rows.

    A file yields itself and a directory yields its direct children. Subdirectories have a null size.
    """
    for filesystem, path, root, file, source_path in _iter_resolved_paths(batches):
        if (info := filesystem.get_file_info(path)).is_file:
            entries = [(root, file, source_path, info.size)]
        else:
            entries = [
                (
                    root,
                    posixpath.join(file, child.base_name),
                    posixpath.join(source_path, child.base_name),
                    child.size,
                )
                for child in filesystem.get_file_info(fs.FileSelector(path))
            ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(entries, pa.struct(ENTRY_SCHEMA))
        )


def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the file for each (root, file, source_path) row and yield (source_path, body)."""
    for filesystem, path, _, _, source_path in _iter_resolved_paths(batches):
        with filesystem.open_input_stream(path, compression=None) as stream:
            yield pa.record_batch(
                {"source_path": [source_path], "body": [stream.read()]}
            )


def write_file_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each (root, file, body) row to storage and yield the `file` that was written."""
    for filesystem, path, _, file, body in _iter_resolved_paths(batches):
        with open_atomic_output(filesystem, path) as stream:
            stream.write(body)
        yield pa.record_batch({"file": [file]})


def _iter_resolved_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    resolve_cached = cache(resolve_filesystem)
    for batch in batches:
        for root, file, *rest in zip(*batch.to_pydict().values(), strict=True):
            filesystem, root_path = resolve_cached(root)
            yield filesystem, (
                posixpath.join(root_path, file) if file else root_path
            ), root, file, *rest
