"""Access to shared file systems from Spark tasks."""

from urllib.parse import urlsplit

from pyarrow import fs

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI (not URL-encoded) to an Arrow file system and a path within it.

    The path must have a scheme, since a task cannot know Spark's default file system.
    """
    scheme, authority = urlsplit(path)[:2]
    if not scheme:
        raise ValueError(f"{path} does not name its file system")
    fs_path = path.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    if scheme == "file":
        return fs.LocalFileSystem(), fs_path
    file_system, root = fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority}/"
    )
    return file_system, root.rstrip("/") + fs_path
