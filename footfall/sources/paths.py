"""Path checks through the cluster's file system (HDFS, object stores, local).

Used before a job deletes or overwrites anything: the input has to exist
and the input and output must not contain one another, otherwise an
overwrite could delete the very data it is about to read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


class PathCheckError(ValueError):
    """Raised when a job's input or output path makes the run unsafe."""


@dataclass(frozen=True)
class FileSystemView:
    spark: SparkSession

    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, jpath):
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        jpath = self._path(path)
        return str(self._fs(jpath).makeQualified(jpath).toString())

    def glob(self, path: str) -> list[tuple[str, bool]]:
        """Existing paths matching ``path`` (a glob allowed) with an is-directory flag."""
        jpath = self._path(path)
        statuses = self._fs(jpath).globStatus(jpath)
        if statuses is None:
            return []
        return [(str(s.getPath().toString()), bool(s.isDirectory())) for s in statuses]

    def children(self, path: str) -> list[tuple[str, bool]]:
        jpath = self._path(path)
        return [(str(s.getPath().toString()), bool(s.isDirectory())) for s in self._fs(jpath).listStatus(jpath)]

    def exists(self, path: str) -> bool:
        jpath = self._path(path)
        return bool(self._fs(jpath).exists(jpath))

    def move(self, source: str, target: str) -> None:
        """Move a folder to a path that does not exist yet, making the folders above it."""
        jsource, jtarget = self._path(source), self._path(target)
        fs = self._fs(jtarget)
        fs.mkdirs(jtarget.getParent())
        if not fs.rename(jsource, jtarget):
            raise OSError(f"could not move {source} to {target}")

    def remove_own(self, path: str) -> None:
        """Remove a folder that the calling function made itself in the same run."""
        jpath = self._path(path)
        self._fs(jpath).delete(jpath, True)


def _contains(outer: str, inner: str) -> bool:
    outer = outer.rstrip("/")
    inner = inner.rstrip("/")
    return inner == outer or inner.startswith(outer + "/")


def _hidden(path: str) -> bool:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name.startswith("_") or name.startswith(".")


def check_job_paths(spark: SparkSession, input_path: str, output_path: str, flat: bool = True) -> list[str]:
    """Check a run's paths before anything is deleted; return the matched inputs.

    Raises ``PathCheckError`` when the input matches nothing, when a matched
    input folder holds files in sub-folders (text inputs are read ``flat``,
    one level deep; partitioned tables are not),
    or when the output equals, lies inside or contains the input or any of
    its matches.
    """
    fs = FileSystemView(spark)
    if not input_path or not output_path:
        raise PathCheckError("both an input and an output path are required")
    out_q = fs.qualified(output_path)
    in_q = fs.qualified(input_path)
    if _contains(in_q, out_q) or _contains(out_q, in_q):
        raise PathCheckError(f"input {input_path} and output {output_path} overlap")
    matches = fs.glob(input_path)
    if not matches:
        raise PathCheckError(f"input {input_path} does not exist")
    for match, _ in matches:
        if _contains(match, out_q) or _contains(out_q, match):
            raise PathCheckError(f"output {output_path} overlaps input {match}")
    if flat and any(matched_dir for _, matched_dir in matches):
        # The file system answers this without naming the flat files, of which there can be millions.
        nested = {p.rsplit("/", 1)[0] for p, _ in fs.glob(input_path.rstrip("/") + "/*/*")}
        nested = sorted(p for p in nested if not _hidden(p))
        if nested:
            raise PathCheckError(f"input {nested[0]} is a sub-folder; inputs are read one level deep")
    return [m for m, _ in matches]
