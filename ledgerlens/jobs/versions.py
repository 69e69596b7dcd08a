"""Stored datasets that change together.

Each version is a small text file that names the folders of every dataset, and is
written last. Readers take the newest version, so they see all datasets of one run,
never a part of one or a mixture. Folders are never changed once they are named; a
new version keeps naming those that stay as they are. A run that stopped leaves
folders that no version names. Old folders stay for readers that still use them, and
may be removed by age once newer versions have replaced them.

One job at a time may add versions to a folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from ledgerlens.plans.transactions import utc_date
from ledgerlens.sources.paths import child_names


class Version:
    """The datasets below ``root``, as named by its newest version; ``facts`` are the job's own notes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.number, self.facts, self.parts, self.schemas = 0, {}, {}, {}
        for name in sorted(child_names(spark, f"{root}/versions"), reverse=True):
            line = spark.read.text(f"{root}/versions/{name}").first()
            if line:  # otherwise its run stopped before it was complete
                self.number = int(name.split("-")[0])
                self.facts, self.parts, self.schemas = json.loads(line.value)
                break

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """A dataset, or only some of its ``parts``."""
        schema = StructType.fromJson(self.schemas[name])
        paths = [f"{self.root}/{path}" for part, path in self.parts[name].items()
                 if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(self, name: str, df: DataFrame) -> None:
        """Store ``df`` as the whole dataset."""
        self.parts[name] = {"all": self._write(name, df)}

    def merge_by_month(self, name: str, changes: DataFrame, key: str,
                       combine: Callable[[str], Column] = F.sum, within: tuple[str, ...] = ()) -> None:
        """Add the figures of ``changes`` to those with the same ``key``, a date or timestamp.

        Columns named by ``within`` are part of the key.
        ``combine`` is the aggregate that puts two figures together. Only months with changes are read and stored again.
        """
        day = utc_date(key) if isinstance(changes.schema[key].dataType, TimestampType) else F.col(key)
        month = F.date_format(day, "yyyy-MM")
        months = [r.month for r in changes.select(month.alias("month")).distinct().collect()]
        figures = [c for c in changes.columns if c not in (key, *within)]
        if name in self.parts:
            changes = self.read(name, months).unionByName(changes)
        else:
            self.parts[name] = {}
        merged = changes.groupBy(key, *within).agg(*(combine(c).alias(c) for c in figures))
        path = self._write(name, merged, month)
        self.parts[name] |= {m: f"{path}/month={m}" for m in months}

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a dataset that many small runs extend.

        Parts are joined like the digits of a binary counter that carries, so that n runs
        leave about log2(n) parts and store each row as many times.
        """
        parts, level = self.parts.setdefault(name, {}), 0
        while str(level) in parts:
            df = df.unionByName(self.read(name, [str(level)]))
            level += 1
        path = self._write(name, df)
        self.parts[name] = {str(level): path} | {p: v for p, v in parts.items() if int(p) > level}

    def _write(self, name: str, df: DataFrame, month=None) -> str:
        path = f"{name}/{uuid.uuid4().hex}"
        if month is None:
            df.write.parquet(f"{self.root}/{path}")
        else:
            df.withColumn("month", month).hint("rebalance", "month").write.partitionBy("month").parquet(
                f"{self.root}/{path}")
        self.schemas[name] = df.schema.jsonValue()
        return path

    def publish(self) -> None:
        """Make all changes visible at once."""
        self.number += 1
        line = json.dumps([self.facts, self.parts, self.schemas])
        self.spark.range(0, 1, 1, 1).select(F.lit(line).alias("value")).write.text(
            f"{self.root}/versions/{self.number:09d}-{uuid.uuid4().hex}")
