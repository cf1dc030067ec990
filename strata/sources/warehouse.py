"""The layered warehouse: bronze, silver and gold tables with atomic commits.

All state lives on shared storage below ``root``, so every session that opens
the same root sees the same tables:

* ``<layer>/<table>/run_id=<run>``: the rows that one run wrote. A run never
  touches another run's files, and nothing here deletes files.
* ``<layer>/_commits/<number>``: for each replaced table, the run that readers
  see. A commit adds the next file, which fails if another commit was faster;
  then it is built anew on that one, so both take effect.
* ``<layer>/_batches/<table>/<batch>``: the run that holds a batch of an appended
  table. A batch that has such a file is loaded; adding one costs the same
  however many there are.

The catalog has a view for each table. Views find their run in ``current_runs``, a
view of one row per layer that a commit alters in place: all tables of a commit
change together, readers never find a view missing, and a scan is pruned to the
current run.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from strata.session import new_run_id, shared_root
from strata.sources.schemas import BRONZE_DDL, SILVER_DDL

LAYERS = ("bronze", "silver", "gold")
#: Tables that exist, empty, before the first load.
TYPED_TABLES = {"bronze": BRONZE_DDL, "silver": SILVER_DDL, "gold": {}}
#: Tables of one commit that are written at a time.
WRITERS = 4


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class SharedFiles:
    """Small files on the storage that the tables live on."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(root).getFileSystem(conf)
        self._context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), conf)

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(name)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def names(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        found = (status.getPath().getName() for status in self._fs.listStatus(self._path(folder)))
        return sorted(name for name in found if not name.startswith((".", "_")))

    def read(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def put_new(self, name: str, text: str) -> bool:
        """Write a file whole, unless there is one of that name: then False."""
        folder, base = name.rsplit("/", 1)
        draft = f"{folder}/.{base}.{new_run_id()}"
        stream = self._fs.create(self._path(draft), False)
        stream.write(bytearray(text.encode()))
        stream.close()
        keep = self._gateway.new_array(getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            self._context.rename(self._path(draft), self._path(name), keep)
            return True
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in str(error.java_exception):
                raise
            self._fs.delete(self._path(draft), False)
            return False


class Warehouse:
    """Bronze, silver and gold tables stored below ``root``.

    The catalog namespaces are named ``<prefix><layer>``; the shared warehouse uses
    no prefix. A namespace is bound to one root: opening it with another is refused.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.files = SharedFiles(spark, self.root)

    @classmethod
    def shared(cls, spark: SparkSession) -> Warehouse:
        """The session's warehouse: where its namespaces already live, else in the
        cluster's shared folder (``spark.checkpoint.dir``)."""
        first = LAYERS[0]
        if spark.catalog.databaseExists(first):
            return cls(spark, spark.catalog.getDatabase(first).locationUri.rstrip("/").rsplit("/", 1)[0])
        return cls(spark, f"{shared_root(spark).rstrip('/')}/strata/warehouse")

    @classmethod
    def isolated(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """A new, empty warehouse in a fresh folder with its own namespaces."""
        run = new_run_id()
        tag = re.sub(r"[^a-z0-9]", "_", purpose.lower())
        return cls(spark, f"{shared_root(spark).rstrip('/')}/strata/{tag}/{run}", prefix=f"{tag}_{run}_")

    def ns(self, layer: str) -> str:
        """The catalog namespace of a layer."""
        return f"{self.prefix}{layer}"

    # ------------------------------------------------------------ namespaces

    def create_layers(self) -> None:
        """Make the namespaces, and the typed tables that no commit has written yet."""
        for layer in LAYERS:
            location = f"{self.root}/{layer}"
            if self.spark.catalog.databaseExists(self.ns(layer)):
                bound = self.spark.catalog.getDatabase(self.ns(layer)).locationUri.rstrip("/")
                if not bound.endswith(location.split(":", 1)[-1]):
                    raise ValueError(f"namespace {self.ns(layer)} belongs to {bound}, not {location}")
                continue
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.ns(layer)} LOCATION {_quote(location)}")
            missing = [table for table in TYPED_TABLES[layer] if table not in self._state(layer)[1]]
            if missing:
                self._commit(layer, {table: self.empty_table(layer, table) for table in missing}, only_missing=True)
            self._publish(layer)
            for table in self.files.names(f"{location}/_batches"):
                self._publish_appended(layer, table)

    def empty_table(self, layer: str, table: str) -> DataFrame:
        return self.spark.createDataFrame([], TYPED_TABLES[layer][table])

    def _state(self, layer: str) -> tuple[int, dict[str, dict]]:
        """Number of the last commit, and run and columns of every replaced table."""
        commits = self.files.names(f"{self.root}/{layer}/_commits")
        return (int(commits[-1]), json.loads(self.files.read(f"{self.root}/{layer}/_commits/{commits[-1]}"))) if commits else (0, {})

    def _set_view(self, layer: str, name: str, query: str) -> None:
        """Make the view, or alter it in place, so that it never goes missing."""
        view = f"{self.ns(layer)}.{name}"
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {query}")
        self.spark.sql(f"ALTER VIEW {view} AS {query}")

    def _publish(self, layer: str) -> None:
        """Point the layer's views at the last commit."""
        number = -1
        while number != (latest := self._state(layer))[0]:
            number, state = latest
            runs = ", ".join(f"{_quote(entry['run'])} AS `{table}`" for table, entry in state.items())
            self._set_view(layer, "current_runs", f"SELECT {runs or 'NULL AS none'}")
        for table, entry in state.items():
            view = f"{self.ns(layer)}.{table}"
            if self.spark.catalog.tableExists(view) and self.spark.table(view).columns == entry["columns"]:
                continue
            columns = ", ".join(f"`{name}`" for name in entry["columns"])
            run = f"(SELECT `{table}` FROM {self.ns(layer)}.current_runs)"
            self._set_view(layer, table, f"SELECT {columns} FROM parquet.`{self.root}/{layer}/{table}` WHERE run_id = {run}")

    def _publish_appended(self, layer: str, table: str) -> None:
        columns = ", ".join(f"`{name}`" for name in self.table(layer, table).columns)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.ns(layer)}.{table} AS SELECT {columns} FROM parquet.`{self.root}/{layer}/{table}` "
            f"WHERE run_id IN (SELECT value FROM text.`{self.root}/{layer}/_batches/{table}`)"
        )

    # ------------------------------------------------------------ writing

    def _commit(
        self, layer: str, tables: Mapping[str, DataFrame], only_missing: bool = False, seen: Mapping | None = None
    ) -> str | None:
        """The new run, or None if a table's run is no longer the one in ``seen``."""
        run_id = new_run_id()
        with ThreadPoolExecutor(WRITERS) as pool:
            folders = [f"{self.root}/{layer}/{table}/run_id={run_id}" for table in tables]
            list(pool.map(lambda df, folder: df.write.parquet(folder), tables.values(), folders))
        written = {table: {"run": run_id, "columns": df.columns} for table, df in tables.items()}
        while True:
            number, state = self._state(layer)
            if seen is not None and any(state.get(table) != seen.get(table) for table in tables):
                return None
            merged = written | state if only_missing else state | written
            if self.files.put_new(f"{self.root}/{layer}/_commits/{number + 1:012d}", json.dumps(merged)):
                return run_id

    def commit(self, layer: str, tables: Mapping[str, DataFrame]) -> str:
        """Write ``tables`` as one run of ``layer`` and publish them together.

        Each table's previous rows are replaced. If any write fails, readers keep
        seeing the previous run of every table.
        """
        self.create_layers()
        run_id = self._commit(layer, tables)
        self._publish(layer)
        return run_id

    def update(self, layer: str, build: Callable[[Mapping[str, DataFrame]], Mapping[str, DataFrame]]) -> None:
        """Commit the tables that ``build`` makes from the layer's current ones.

        If another commit replaces one of them meanwhile, they are built again from
        what it left, so no update is lost.
        """
        self.create_layers()
        run_id = None
        while run_id is None:
            seen = self._state(layer)[1]
            run_id = self._commit(layer, build(self.tables(layer, seen, seen)), seen=seen)
        self._publish(layer)

    def _batch_file(self, layer: str, table: str, batch_id: str) -> str:
        return f"{self.root}/{layer}/_batches/{table}/b-{quote(batch_id, safe='')}"

    def append_batch(self, layer: str, table: str, df: DataFrame, batch_id: str) -> bool:
        """Add ``df`` to ``table`` as batch ``batch_id``, once.

        Returns False when the batch is already loaded. The batch becomes visible
        only after its rows are fully written.
        """
        self.create_layers()
        if self.files.exists(self._batch_file(layer, table, batch_id)):
            return False
        run_id = new_run_id()
        df.write.parquet(f"{self.root}/{layer}/{table}/run_id={run_id}")
        if not self.files.put_new(self._batch_file(layer, table, batch_id), run_id):
            return False
        if not self.spark.catalog.tableExists(f"{self.ns(layer)}.{table}"):
            self._publish_appended(layer, table)
        return True

    # ------------------------------------------------------------ reading

    def has(self, layer: str, table: str) -> bool:
        """Whether a commit or a batch has written the table."""
        return table in self._state(layer)[1] or self.files.exists(f"{self.root}/{layer}/_batches/{table}")

    def loaded_batches(self, layer: str, table: str) -> set[str]:
        return {unquote(name[2:]) for name in self.files.names(f"{self.root}/{layer}/_batches/{table}")}

    def table(self, layer: str, table: str) -> DataFrame:
        """The current rows of a table."""
        return self.tables(layer, [table])[table]

    def tables(self, layer: str, names: Iterable[str], state: Mapping | None = None) -> dict[str, DataFrame]:
        """The current rows of several tables, all as of the same commit."""
        state, found = self._state(layer)[1] if state is None else state, {}
        for name in names:
            folder = f"{self.root}/{layer}/{name}"
            if name in state:
                found[name] = self.spark.read.parquet(f"{folder}/run_id={state[name]['run']}")
            else:
                loaded = self.spark.read.text(f"{self.root}/{layer}/_batches/{name}").withColumnRenamed("value", "run_id")
                found[name] = self.spark.read.parquet(folder).join(loaded, "run_id", "left_semi").drop("run_id")
        return found
