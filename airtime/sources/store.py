"""A folder of tables sliced by client, where each client's slice is replaced as a whole.

Layout of one table::

    <root>/<table>/data/gen=<token>/client_id=<id>/part-*.parquet   written by one Spark job
    <root>/<table>/manifest/<number>.json                           {client id: generation}

A write stores the new slices in a fresh generation folder; once Spark has committed
it, its slices are merged into the newest manifest and published under the next number.
A number is given out once: of two writers, the second merges again onto the first. Readers use the newest
manifest only, so they never see a half-written slice, an interrupted write leaves
nothing visible, and nothing is ever deleted. An empty new slice removes the client
from the manifest, which clears it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from airtime.session import new_token


class SliceConflict(Exception):
    """Slices that a replacement was computed from have changed since they were read."""


class _FS:
    """Small file operations through Hadoop's FileSystem, so any cluster file system works."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark._jvm
        self.conf = spark._jsc.hadoopConfiguration()

    def _p(self, path: str):
        p = self.jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._p(path)
        return fs.exists(p)

    def list_names(self, path: str, dirs_only: bool = False) -> list[str]:
        fs, p = self._p(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() or not dirs_only)

    def make_folder(self, path: str) -> None:
        fs, p = self._p(path)
        fs.mkdirs(p)

    def move(self, path: str, to: str) -> None:
        fs, p = self._p(path)
        if not fs.rename(p, self.jvm.org.apache.hadoop.fs.Path(to)):
            raise OSError(f"could not move {path} to {to}")

    def read_text(self, path: str) -> str:
        fs, p = self._p(path)
        stream = fs.open(p)
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a small file under a temporary name, then rename it into place."""
        fs, p = self._p(path)
        tmp = self.jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_tmp-{new_token()}")
        out = fs.create(tmp, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not fs.rename(tmp, p):
            raise OSError(f"could not publish {path}")

    def publish_new(self, path: str, text: str) -> bool:
        """Like :meth:`publish_text`, but leaves an existing file as it is and returns False."""
        from py4j.protocol import Py4JJavaError

        hadoop = self.jvm.org.apache.hadoop.fs
        tmp = f"{path}.tmp-{new_token()}"
        self.publish_text(tmp, text)
        no_overwrite = self.jvm.java.lang.reflect.Array.newInstance(hadoop.Options.Rename.NONE.getClass(), 1)
        no_overwrite[0] = hadoop.Options.Rename.NONE
        files = hadoop.FileContext.getFileContext(hadoop.Path(path).getFileSystem(self.conf).getUri(), self.conf)
        try:
            files.rename(hadoop.Path(tmp), hadoop.Path(path), no_overwrite)
        except Py4JJavaError as error:
            if self.exists(path):
                return False
            raise error
        return True


class ClientStore:
    """Tables of per-client slices under one root folder."""

    def __init__(self, spark: SparkSession, root: str, partition: str = "client_id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition = partition
        self.fs = _FS(spark)

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _newest(self, name: str) -> tuple[int, dict]:
        names = [n for n in self.fs.list_names(f"{self._table(name)}/manifest") if n.endswith(".json")]
        if not names:
            return 0, {"slices": {}, "schema": None}
        return int(names[-1][:-5]), json.loads(self.fs.read_text(f"{self._table(name)}/manifest/{names[-1]}"))

    def manifest(self, name: str) -> dict:
        """The newest published manifest: ``{"slices": {key: generation}, "schema": json}``."""
        return self._newest(name)[1]

    def read(self, name: str, manifest: dict | None = None, keys: list[int] | None = None) -> DataFrame:
        """The table as of the newest manifest (or a given one), with the slice key as a column.

        With ``keys`` only those slices are read.
        """
        doc = self.manifest(name) if manifest is None else manifest
        if doc.get("schema") is None:
            raise LookupError(f"table {name} has never been written")
        schema = StructType.fromJson(json.loads(doc["schema"]))
        slices = doc["slices"]
        if keys is not None:
            wanted = {str(k) for k in keys}
            slices = {k: g for k, g in slices.items() if k in wanted}
        part = StructType([f for f in schema.fields if f.name != self.partition]
                          + [StructField(self.partition, LongType(), True)])
        if not slices:
            return self.spark.createDataFrame([], schema)
        base = f"{self._table(name)}/data"
        paths = [f"{base}/gen={g}/{self.partition}={k}" for k, g in sorted(slices.items())]
        return (self.spark.read.schema(part).option("basePath", base).parquet(*paths)
                .select(*schema.fieldNames()))

    def write(self, name: str, rows: DataFrame) -> dict:
        """Store slices that no reader sees until :meth:`replace` publishes them; returns a manifest of these alone."""
        token = new_token()
        out = f"{self._table(name)}/data/gen={token}"
        rows.write.partitionBy(self.partition).parquet(out)
        written = [n.split("=", 1)[1] for n in self.fs.list_names(out, dirs_only=True)
                   if n.startswith(f"{self.partition}=")]
        return {"slices": dict.fromkeys(written, token), "schema": rows.schema.json()}

    def replace(self, name: str, rows: DataFrame, keys: list[int] | None, read: dict | None = None,
                written: dict | None = None) -> dict:
        """Replace the slices ``keys`` (every slice when None) by ``rows``; returns the new manifest.

        Slices of ``rows`` outside ``keys`` are written too; a key without rows is cleared. All other
        slices stay as they are at the moment of publication. If ``rows`` were computed from stored slices,
        pass the manifest they were ``read`` with: should one of ``keys`` have changed since, nothing is
        published and :class:`SliceConflict` is raised. Rows that :meth:`write` has stored already are
        only published: pass what it returned as ``written``.
        """
        if written is None:
            # Files then follow the size of the slices, not the number of tasks; large slices are split.
            written = self.write(name, rows.hint("rebalance", F.col(self.partition)))
        replaced = None if keys is None else {str(x) for x in keys}
        while True:
            number, newest = self._newest(name)
            prior = newest["slices"]
            if read is not None:
                watched = set(prior) | set(read["slices"]) if replaced is None else replaced
                if any(prior.get(k) != read["slices"].get(k) for k in watched):
                    raise SliceConflict(f"{name} has changed since it was read")
            slices = {} if replaced is None else {k: g for k, g in prior.items() if k not in replaced}
            slices.update(written["slices"])
            doc = {"slices": slices, "schema": written["schema"]}
            if self.fs.publish_new(f"{self._table(name)}/manifest/{number + 1:012d}.json",
                                   json.dumps(doc, sort_keys=True)):
                return doc
