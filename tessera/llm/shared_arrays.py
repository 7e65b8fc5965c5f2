"""Typed arrays in files of the shared checkpoint folder, memory-mapped by the tasks that read them.

A file is written under a name of its own and then renamed, so a task that is
run again after a lost executor leaves the same complete file.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    if "://" in uri or uri.startswith("file:"):
        return pafs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri[5:])
    return pafs.LocalFileSystem(), uri


def write_arrays(uri: str, **arrays: np.ndarray) -> None:
    """Write the arrays as one Arrow file."""
    store, path = _open(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    columns = {k: pa.LargeListArray.from_arrays(pa.array([0, len(v)], pa.int64()), pa.array(v)) for k, v in arrays.items()}
    batch, made = pa.record_batch(columns), f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(made) as sink, pa.ipc.new_file(sink, batch.schema) as out:
        out.write(batch)
    store.move(made, path)


def read_arrays(uri: str) -> dict[str, np.ndarray]:
    """The arrays of a file: mapped into memory where the folder is mounted, else read from its store."""
    store, path = _open(uri)
    source = pa.memory_map(path) if isinstance(store, pafs.LocalFileSystem) else store.open_input_file(path)
    batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch.column(k).flatten().to_numpy(zero_copy_only=True) for k, name in enumerate(batch.schema.names)}
