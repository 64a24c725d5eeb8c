"""Parquet tables in the Spark catalog. Each table expects one writer at a time."""

from __future__ import annotations

import hashlib
import json
import logging
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airtally import balance
from airtally.scratch import (
    Scratch,
    checkpoint,
    move,
    qualify_path,
    glob_relative_paths,
)
from airtally.session import jointly_overridden
from airtally.sources.partitions import (
    Buckets,
    Folders,
    Period,
    Partitioner,
    get_default_num_buckets,
)

log = logging.getLogger(__name__)

_PENDING_PROPERTY = "airtally.pending_rewrite"
_LABEL_PROPERTY = "airtally.last_rewrite"
_BUCKETS_PROPERTY = "airtally.buckets"

# An upsert gathers the rows of smaller files anew, so that frequent changes do not pile such files up.
SMALL_FILE_BYTES = 1 << 20

# A task sorts the rows that it copies by partition, and in memory they take some twenty times their bytes in a file.
_COPY_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


@dataclass(frozen=True)
class Layout:
    """A table's columns as DDL text, the key by which its rows are matched, and how it is split.

    A table that is ``bucketed_by`` a column gets its number of buckets when it is created; one is no split.
    """

    columns: str
    key: tuple[str, ...] = ()
    splits: tuple[Period | Folders, ...] = ()
    bucketed_by: str | None = None


@dataclass(frozen=True)
class Footprint:
    """Where some rows fall in a table, how many have a whole key and how many do not, and the stored rows ``near``.

    Those are the rows that might share a key with them. Only their partitions are read, and of each period only
    their sensors get past the scan, so one sensor's late history does not send years of the table into a shuffle.
    """

    partitions: list[str]
    n_keyed: int
    n_keyless: int
    near: DataFrame


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database unless it exists."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
    if location:
        spark.sql(
            f"{statement} LOCATION :location",
            {"name": name, "location": qualify_path(spark, location)},
        )
    else:
        spark.sql(statement, {"name": name})


def truncate_table(spark: SparkSession, name: str) -> None:
    """Empty a table and keep its schema. An interrupted rewrite is given up, or it would bring rows back."""
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) UNSET TBLPROPERTIES IF EXISTS ('{_PENDING_PROPERTY}')",
        {"name": name},
    )
    spark.sql("TRUNCATE TABLE IDENTIFIER(:name)", {"name": name})


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table. A missing table is no error."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})


@dataclass(frozen=True)
class Table:
    """A table named ``[catalog.][database.]table``. Rows written to it are matched by column name.

    A partition is named by its labels, joined by slashes. A table that exists without some split of its layout
    stays so; one without any is a single partition whose name is empty.
    """

    spark: SparkSession
    name: str
    layout: Layout

    def ensure(self) -> Table:
        """Make the table ready for writing, and return it.

        The table and its database are created unless they exist; an existing table keeps its rows and
        its schema. A rewrite that was stopped halfway is finished.
        """
        if not self.spark.catalog.tableExists(self.name):
            self._create()
        elif pending := self._property(_PENDING_PROPERTY):
            log.warning("finishing an interrupted rewrite of %s", self.name)
            if self._splits():
                self._sql("ALTER TABLE IDENTIFIER(:table) RECOVER PARTITIONS")
            self._finish_rewrite(**json.loads(pending))
        return self

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """The rows as they are now: all of them, or those of some partitions."""
        self.spark.catalog.refreshTable(self.name)
        rows = self.spark.table(self.name)
        if partitions is None:
            return rows
        names = [split.name for split in self._splits()]
        if not partitions or not names:
            return rows.filter(F.lit(bool(partitions)))
        tests = [
            _build_in_predicate(name, labels)
            for name, *labels in zip(names, *(part.split("/") for part in partitions))
        ]
        exact = (
            [_build_in_predicate(f"concat_ws('/', {', '.join(names)})", partitions)]
            if len(names) > 1
            else []
        )
        return rows.filter(" AND ".join(tests + exact))

    def partitions(self) -> list[str]:
        """The partitions that a split table has."""
        listed = (
            self._sql("SHOW PARTITIONS IDENTIFIER(:table)").collect()
            if self._splits()
            else []
        )
        return [_parse_partition_path(folder.split("/")) for (folder,) in listed]

    def partition_name(self) -> Column:
        """The partition of each row that is read from the table."""
        return F.concat_ws("/", *(split.name for split in self._splits()))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """The partitions that ``rows`` fall in. The calendar and the buckets bound their number."""
        if not (splits := self._splits()):
            return [""]
        values = rows.select(
            *(split.value(rows).alias(split.name) for split in splits)
        ).distinct()
        names = values.select(
            F.concat_ws("/", *(split.label(F.col(split.name)) for split in splits))
        )
        return sorted({name for (name,) in names.collect()})

    def versions(self) -> dict[str, str]:
        """For each partition that has files a digest of their names, which changes with every write to it."""
        depth = len(self._splits())
        digests = defaultdict(hashlib.sha256)
        for path in sorted(self.read().inputFiles()):
            digests[
                _parse_partition_path(unquote(path).split("/")[-1 - depth : -1])
            ].update(path.encode())
        return {partition: digest.hexdigest() for partition, digest in digests.items()}

    def footprint(self, rows: DataFrame) -> Footprint:
        """Size ``rows`` up in a single pass."""
        splits, key = self._splits(), self.layout.key
        values = {
            f"_{split.name}": split.value(rows)
            for split in (*self.layout.splits, *splits)
        }
        keyed = F.expr(" AND ".join(f"{column} IS NOT NULL" for column in key))
        counts = F.count_if(keyed).alias("n_keyed"), F.count_if(~keyed).alias(
            "n_keyless"
        )
        cells = checkpoint(
            rows.withColumns(values).groupBy(key[0], *values).agg(*counts)
        )

        name = F.concat_ws(
            "/", *(split.label(F.col(f"_{split.name}")) for split in splits)
        )
        found = (
            cells.groupBy(name)
            .agg(F.count("*"), F.sum("n_keyed"), F.sum("n_keyless"))
            .collect()
        )
        n_cells, n_keyed, n_keyless = (
            sum(row[place] for row in found) for place in (1, 2, 3)
        )
        partitions = sorted(
            partition for partition, _, keyed_rows, _ in found if keyed_rows
        )

        near = self.read(partitions)
        if n_cells <= balance.BROADCAST_ROWS:
            near = (
                near.withColumns(values)
                .join(F.broadcast(cells), [key[0], *values], "left_semi")
                .drop(*values)
            )
        return Footprint(partitions, n_keyed, n_keyless, near)

    def near_and_far(
        self, stored: DataFrame, rows: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Part ``stored`` into the rows that might share a key with ``rows`` and all others, without shuffling it.

        For readings, the first are those between their sensor's first and last hour in ``rows`` for that month.
        If such spans are too many to broadcast, every row counts as near.
        """
        first, *others = key = self.layout.key
        splits = [split for split in self.layout.splits if split.source in key]

        def cell(side: DataFrame) -> dict[str, Column]:
            return {f"_{first}": F.col(first)} | {
                f"_{split.name}": split.value(side) for split in splits
            }

        ends = [
            end(name).alias(f"_{end.__name__}_{name}")
            for name in others
            for end in (F.min, F.max)
        ]
        cells = rows.select(
            *(value.alias(name) for name, value in cell(rows).items()), *others
        )
        spans = checkpoint(
            cells.groupBy(*cell(rows)).agg(*ends) if ends else cells.distinct()
        )
        if spans.count() > balance.BROADCAST_ROWS:
            return stored, stored.limit(0)
        tests = [value == F.col(name) for name, value in cell(stored).items()]
        tests += [
            F.col(name).between(F.col(f"_min_{name}"), F.col(f"_max_{name}"))
            for name in others
        ]
        return stored.join(F.broadcast(spans), tests, "left_semi"), stored.join(
            F.broadcast(spans), tests, "left_anti"
        )

    def append(self, rows: DataFrame, *measures: Column) -> dict[str, object]:
        """Add ``rows``, and return the named aggregates of them, which are taken while they are written."""
        rows = self._arranged(rows)
        observation = Observation()
        (rows.observe(observation, *measures) if measures else rows).write.insertInto(
            self.name
        )
        return observation.get if measures else {}

    def append_new(
        self, rows: DataFrame, stored: DataFrame | None = None, *measures: Column
    ) -> dict[str, object]:
        """Append those of ``rows``, one per key, whose key the table lacks, so that a repeated call adds nothing.

        ``stored`` is the part of the table in which to look for the keys; by default, all of it.
        """
        key = list(self.layout.key)
        stored = self.read() if stored is None else stored
        return self.append(
            rows.join(stored.select(*key).distinct(), key, "left_anti"), *measures
        )

    def top_up(self, rows: DataFrame) -> None:
        """Append as many copies of each row as the table lacks. This is for rows that have no key."""
        stored = self.read()
        self.append(rows.select(*stored.columns).exceptAll(stored))

    def replace(self, rows: DataFrame, gathered: bool = False) -> None:
        """Replace the table's content with ``rows``, which must not be computed from it.

        A split table keeps its old rows until all the new ones are written. Rows that are already ``gathered``,
        with few periods in each task, are not shuffled again.
        """
        before = self.partitions()
        emptied = set(before).difference(self.partitions_of(rows)) if before else ()
        self._overwrite(rows, gathered)
        self._alter_partitions("DROP IF EXISTS", ", ", emptied)

    def rewrite(
        self,
        rows: DataFrame,
        scope: Iterable[str] = (),
        label: str = "",
        copied: DataFrame | None = None,
    ) -> None:
        """Replace the partitions that ``rows`` fall in; ``rows`` may be computed from the table itself.

        The rows are first saved in full and noted on the table, so a stop at any point loses none: either the
        table is untouched, or the next ``ensure`` finishes the rewrite. The new partitions are written once, and
        moved into place; only an unsplit or external table has to copy them. Partitions in ``scope`` that get no
        rows are emptied. ``label`` is what ``last_rewrite`` returns afterwards. ``copied`` are further rows, straight
        from the table's files, which the tasks that read them write without a shuffle.
        """
        names = [split.name for split in self._splits()]
        details = {
            name: value
            for name, value, _ in self._sql(
                "DESCRIBE EXTENDED IDENTIFIER(:table)"
            ).collect()
        }
        home = details["Location"] if names and details["Type"] == "MANAGED" else None
        schema = self.spark.table(self.name).schema
        typed = self._arranged(rows).to(schema)
        if copied is not None:
            typed = typed.unionByName(self._arranged(copied, gathered=True).to(schema))
        with Scratch(self.spark, home) as scratch:
            with jointly_overridden(
                self.spark, {} if copied is None else _COPY_SETTINGS
            ):
                path = scratch.write(typed, *names)
            emptied = (
                set(scope).difference(self._saved_partitions(path)) if names else ()
            )
            pending = {"path": path, "scope": sorted(emptied), "home": home}
            self._sql(
                f"ALTER TABLE IDENTIFIER(:table) SET TBLPROPERTIES "
                f"('{_PENDING_PROPERTY}' = :pending, '{_LABEL_PROPERTY}' = :label)",
                pending=json.dumps(pending),
                label=label,
            )
            self._finish_rewrite(**pending)

    def upsert(
        self, rows: DataFrame, label: str = "", removed: DataFrame | None = None
    ) -> None:
        """Put ``rows`` in place of the stored rows with their keys, add the others, and drop the ``removed`` keys.

        Both are read several times, so pass snapshots if they are costly to compute. Of the stored rows, only those
        near a change or in small files are shuffled.
        """
        key = list(self.layout.key)
        touched = rows if removed is None else rows.unionByName(removed)
        partitions = self.partitions_of(touched)
        stored, far = self.read(partitions), None
        in_small_file = F.col("_metadata.file_size") < SMALL_FILE_BYTES
        if not stored.filter(~in_small_file).isEmpty():
            near, far = self.near_and_far(stored.filter(~in_small_file), touched)
            stored = stored.filter(in_small_file).unionByName(near)
        kept = stored.join(touched.select(*key), key, "left_anti")
        self.rewrite(
            kept.select(*rows.columns).unionByName(rows), partitions, label, far
        )

    def last_rewrite(self) -> str | None:
        """The label of the latest rewrite, by which a retried step can tell that it is done."""
        return self._property(_LABEL_PROPERTY)

    def _create(self) -> None:
        if database := self.name.rpartition(".")[0]:
            create_database(self.spark, database)
        buckets = get_default_num_buckets(self.spark) if self.layout.bucketed_by else 1
        names = [split.name for split in self.layout.splits] + [Buckets.name] * (
            buckets > 1
        )
        split = (
            f"PARTITIONED BY ({', '.join(f'{name} string' for name in names)})"
            if names
            else ""
        )
        self._sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({self.layout.columns}) USING parquet {split} "
            f"TBLPROPERTIES ('{_BUCKETS_PROPERTY}' = '{buckets}')"
        )

    def _splits(self) -> list[Partitioner]:
        """The splits that the table really has."""
        columns = (
            self.spark.table(self.name).columns
            if self.layout.splits or self.layout.bucketed_by
            else ()
        )
        splits: list[Partitioner] = [
            split for split in self.layout.splits if split.name in columns
        ]
        if self.layout.bucketed_by and Buckets.name in columns:
            splits.append(
                Buckets(self.layout.bucketed_by, int(self._property(_BUCKETS_PROPERTY)))
            )
        return splits

    def _saved_partitions(self, path: str) -> dict[str, str]:
        """The relative folder of each partition that lies below ``path``."""
        folders = glob_relative_paths(
            self.spark, path, "/".join(f"{split.name}=*" for split in self._splits())
        )
        return {_parse_partition_path(folder.split("/")): folder for folder in folders}

    def _finish_rewrite(
        self, path: str, scope: list[str], home: str | None = None
    ) -> None:
        if home:
            waiting = self._saved_partitions(path)
            self._alter_partitions("DROP IF EXISTS", ", ", [*scope, *waiting])
            move(self.spark, waiting.values(), path, home)
            self._alter_partitions("ADD IF NOT EXISTS", " ", waiting)
        else:
            self._alter_partitions("DROP IF EXISTS", ", ", scope)
            self._overwrite(
                self.spark.read.schema(self.spark.table(self.name).schema).parquet(path)
            )
        self._sql(
            f"ALTER TABLE IDENTIFIER(:table) UNSET TBLPROPERTIES ('{_PENDING_PROPERTY}')"
        )

    def _overwrite(self, rows: DataFrame, gathered: bool = False) -> None:
        """Write over the partitions that ``rows`` fall in."""
        statement = "INSERT OVERWRITE IDENTIFIER(:table) WITH (partitionOverwriteMode = 'dynamic') TABLE {rows}"
        self.spark.sql(
            statement, {"table": self.name}, rows=self._arranged(rows, gathered)
        )

    def _alter_partitions(
        self, action: str, separator: str, partitions: Collection[str]
    ) -> None:
        if partitions:
            pattern = (
                "PARTITION ("
                + ", ".join(f"{split.name} = '{{}}'" for split in self._splits())
                + ")"
            )
            clauses = separator.join(
                pattern.format(*partition.split("/")) for partition in partitions
            )
            self._sql(f"ALTER TABLE IDENTIFIER(:table) {action} {clauses}")

    def _arranged(self, rows: DataFrame, gathered: bool = False) -> DataFrame:
        """Put columns in table order, and gather the rows of each period and bucket into few files, unless they are.

        Unlike a plain repartition, a rebalance splits a crowded partition over many tasks.
        """
        splits = self._splits()
        labelled = rows.withColumns(
            {split.name: split.label(split.value(rows)) for split in splits}
        )
        ordered = labelled.select(*self.spark.table(self.name).columns)
        names = [split.name for split in splits if not isinstance(split, Folders)]
        return ordered.hint("rebalance", *names) if names and not gathered else ordered

    def _property(self, name: str) -> str | None:
        return dict(self._sql("SHOW TBLPROPERTIES IDENTIFIER(:table)").collect()).get(
            name
        )

    def _sql(self, statement: str, **arguments: str) -> DataFrame:
        return self.spark.sql(statement, {"table": self.name, **arguments})


def _parse_partition_path(folders: Iterable[str]) -> str:
    """The partition in nested folders such as ``utc_month=2025-07`` and ``bucket=3``."""
    return "/".join(unquote(folder.partition("=")[2]) for folder in folders)


def _build_in_predicate(expression: str, labels: Iterable[str]) -> str:
    """A test as SQL text. ``Column.isin`` would make a call to the JVM for each label."""
    return f"{expression} IN ({', '.join(map(repr, sorted(set(labels))))})"
