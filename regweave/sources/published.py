"""Tables that change from one complete version to the next.

A new version is written to a fresh folder, which no reader looks at. A small file then names the folders that make
up the version; from then on readers get it. A run that stops halfway leaves the last complete version in place, and
running it again publishes a version of its own. Nothing is overwritten or deleted, so older versions stay readable.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LIST = "_versions"


class PublishedTable:
    """The versions of one table in the folder ``root``, which all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, name: str) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def versions(self) -> list[dict[str, Any]]:
        """All complete versions, oldest first: ``number``, ``folders``, ``schema`` and what was noted."""
        fs, path = self._path(_LIST)
        if not fs.exists(path):
            return []
        found = []
        for status in sorted(fs.listStatus(path), key=lambda s: s.getPath().getName()):
            stream = fs.open(status.getPath())
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            if text.endswith("}\n"):  # otherwise its writer was stopped
                found.append(json.loads(text))
        return found

    def write(self, df: DataFrame) -> str:
        """Write rows for a later version to a new folder, and return its name."""
        folder = f"rows-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def publish(self, folders: list[str], schema: T.StructType, **notes: Any) -> dict[str, Any]:
        """Make the rows in ``folders`` the table's new version. Fails if another run has published meanwhile."""
        fs, path = self._path(_LIST)
        number = 1 + (max(int(s.getPath().getName()) for s in fs.listStatus(path)) if fs.exists(path) and fs.listStatus(path) else 0)
        version = {**notes, "number": number, "folders": folders, "schema": schema.json()}
        stream = fs.create(self._path(f"{_LIST}/{number:08}")[1], False)
        stream.write(bytearray((json.dumps(version) + "\n").encode()))
        stream.close()
        return version

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Write ``df``, publish it as the whole table, and return it as stored."""
        return self.read(self.publish([self.write(df)], df.schema, **notes))

    def read(self, version: dict[str, Any] | None = None) -> DataFrame:
        """Read a version, the last one unless another is given."""
        if version is None:
            versions = self.versions()
            if not versions:
                raise FileNotFoundError(f"no version of {self.root} is complete")
            version = versions[-1]
        schema = T.StructType.fromJson(json.loads(version["schema"]))
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{folder}" for folder in version["folders"]])
