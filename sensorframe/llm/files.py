"""Files that tasks write to and read from the shared folder, whatever store holds it."""

from __future__ import annotations

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path or URI, and the path in it."""
    if ":" in path.split("/")[0]:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def create(path: str):
    """Opens a new file for writing; its folder is made if need be."""
    store, inner = locate(path)
    store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return store.open_output_stream(inner, compression=None)


def read(path: str):
    """Opens a file for reading from its start."""
    store, inner = locate(path)
    return store.open_input_stream(inner, compression=None)


def publish(temporary: str, final: str) -> None:
    """Gives a finished file its final name. Doing it again after a lost task changes nothing."""
    store, source = locate(temporary)
    if store.get_file_info(source).type == fs.FileType.File:
        store.move(source, locate(final)[1])
