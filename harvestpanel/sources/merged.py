"""A keyed table that grows by numbered batches, at a steady cost for each.

Each batch is stored as a part of its own, split into folders by the
partition columns, so a reader that names partitions opens only their files.
Whenever the newest few parts are of one size, they are merged into one part
that covers all their batches. So there are few live parts, and a row is
rewritten only a few times however many batches come.

A part takes the place of all parts whose batches it covers, but only once its
write has committed. A merge or a batch that stops half-way is ignored, and
done again later. Nothing is deleted: the covered parts can be removed by
whoever looks after the store.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestpanel.sources.storage import TableStore, is_complete, list_children

_PART = re.compile(r"^batches=(\d+)-(\d+)\.\w+$")


class MergedTable:
    """Table ``name`` of ``store``; ``newest`` keeps one row for each key.

    ``schema`` is a DDL string that includes ``partition_by``. ``fan`` parts
    of one size are merged at a time.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: str,
        newest: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        fan: int = 8,
    ):
        self.spark, self.path = store.spark, store.table_path(name)
        self.schema, self.newest, self.partition_by, self.fan = schema, newest, list(partition_by), fan

    def live_parts(self) -> list[tuple[int, int, str]]:
        """First batch, last batch and path of the parts that make up the table, oldest first."""
        found = [(int(m[1]), int(m[2]), m[0]) for m in map(_PART.match, list_children(self.spark, self.path)) if m]
        live: list[tuple[int, int, str]] = []
        for first, last, name in sorted(found, key=lambda p: (p[0] - p[1], p)):
            covered = any(a <= first and last <= b for a, b, _ in live)
            if not covered and is_complete(self.spark, f"{self.path}/{name}"):
                live.append((first, last, f"{self.path}/{name}"))
        return sorted(live)

    def has(self, batch: int) -> bool:
        return any(first <= batch <= last for first, last, _ in self.live_parts())

    def append(self, batch: int, rows: DataFrame) -> bool:
        """Store ``rows`` as part ``batch``, unless that is stored already.

        Batches come with rising numbers; some may be left out.
        """
        if not self.add(batch, rows):
            return False
        self.merge()
        return True

    def add(self, batch: int, rows: DataFrame) -> bool:
        """Like ``append``, but leave merging to a later ``merge``, so that ``batch`` can be read back by itself."""
        if self.has(batch):
            return False
        self._write(batch, batch, rows)
        return True

    def merge(self) -> None:
        """Merge the newest parts as long as enough of them are of one size."""
        while self._merge_newest():
            pass

    def read(self, partitions: DataFrame | None = None, only: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """The newest row of each key, from the given ``partitions`` only if there are any given.

        ``only`` may drop all rows of some keys before the newest ones are looked for.
        """
        rows = self._read([path for *_, path in self.live_parts()])
        if partitions is not None:
            *outer, inner = self.partition_by
            named = partitions.select(*self.partition_by).distinct().groupBy(*outer).agg(F.collect_set(inner).alias("values"))
            wanted = F.lit(False)
            for row in named.collect():  # one row for each value of the outer partition columns
                chosen = F.col(inner).isin(row["values"])
                for column in outer:
                    chosen &= F.col(column) == F.lit(row[column])
                wanted |= chosen
            rows = rows.where(wanted)
        return self.newest(only(rows) if only else rows)

    def batch(self, number: int) -> DataFrame:
        """What batch ``number`` brought, as long as its own part is there; all it was merged with otherwise."""
        return self._read([path for first, last, path in self.live_parts() if first <= number <= last])

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        # Each part has its own folders, so Spark reads them one by one.
        return reduce(DataFrame.union, [self.spark.read.schema(self.schema).parquet(path) for path in paths])

    def _write(self, first: int, last: int, rows: DataFrame) -> None:
        if self.partition_by:
            # Gives each folder few files, and splits a folder that holds much of the rows.
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.mode("errorifexists").partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/batches={first:06d}-{last:06d}.{uuid.uuid4().hex[:12]}")

    def _size(self, first: int, last: int) -> int:
        """How often parts of ``fan`` were merged into one to get here."""
        size, width = 0, last - first + 1
        while width >= self.fan:
            size, width = size + 1, width // self.fan
        return size

    def _merge_newest(self) -> bool:
        newest = self.live_parts()[-self.fan :]
        if len(newest) < self.fan or len({self._size(first, last) for first, last, _ in newest}) > 1:
            return False
        rows = self.newest(self._read([path for *_, path in newest]))
        self._write(newest[0][0], newest[-1][1], rows)
        return True
