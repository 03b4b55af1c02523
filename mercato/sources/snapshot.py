"""Writing store snapshots and side tables.

A snapshot is a folder with one Parquet dataset per changed table and a
``_MANIFEST`` naming where every table of the snapshot lives. Tables a job did
not change are listed by their existing path instead of being copied, so a
job that touches one table writes one table. The manifest is written last: a
folder without it is an unfinished snapshot, which readers refuse. Writes
never overwrite; each job run writes into a new folder (``run_folder``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import exprs as X
from mercato.functions import ids
from mercato.functions.json import JSON_TIMES
from mercato.sources.store import Store, table_path

MANIFEST = "_MANIFEST"


def write_table(df: DataFrame, folder: str, name: str) -> str:
    path = table_path(folder, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def run_concurrently(tasks: Mapping[str, Callable[[], object]], workers: int = 8) -> dict[str, object]:
    """Run independent Spark actions as concurrent jobs from driver threads; results by name.

    Each task is one job (a table write, say); running them together lets the
    scheduler fill the cluster instead of waiting for each small job in turn.
    """
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def write_snapshot(spark: SparkSession, folder: str, changed: Mapping[str, DataFrame],
                   unchanged: Mapping[str, str] | None = None) -> dict[str, str]:
    """Write the changed tables (concurrently), then the manifest; returns table name -> path."""
    paths = run_concurrently({name: (lambda df=df, name=name: write_table(df, folder, name))
                              for name, df in changed.items()})
    paths.update(unchanged or {})
    rows = sorted(paths.items())
    spark.createDataFrame(rows, "table_name string, path string").coalesce(1).write.mode(
        "errorifexists").json(f"{folder.rstrip('/')}/{MANIFEST}")
    return paths


def snapshot_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Table name -> path of a completed snapshot; raises if the manifest is missing."""
    try:
        rows = spark.read.schema("table_name string, path string").json(
            f"{folder.rstrip('/')}/{MANIFEST}").collect()
    except Exception as exc:
        raise RuntimeError(f"snapshot {folder} is not complete") from exc
    return {r.table_name: r.path for r in rows}


def read_snapshot(spark: SparkSession, folder: str) -> Store:
    """Every table of a completed snapshot, with the schema it was written with."""
    return Store({name: spark.read.parquet(path) for name, path in snapshot_paths(spark, folder).items()})


def append_rows(table: DataFrame, rows: DataFrame, key: str, defaults: Mapping[str, object] | None = None,
                as_of=None, time_column: str = "created_at") -> tuple[DataFrame, DataFrame]:
    """(table with the new rows, the new rows) for an insert.

    Each new row's id derives from its request ``key`` (so a retried insert
    creates the same ids); columns the rows lack take ``defaults`` (else null);
    a missing creation time takes ``as_of``. The input table is not changed.
    """
    defaults = dict(defaults or {})
    cols = []
    for field in table.schema.fields:
        if field.name == "id":
            cols.append(ids.request_id(F.col(key)).alias("id"))
        elif field.name in rows.columns:
            value = F.col(field.name)
            if field.name in defaults:
                value = F.coalesce(value, F.lit(defaults[field.name]).cast(field.dataType))
            if field.name == time_column and as_of is not None:
                value = F.coalesce(value.cast(field.dataType), X.ts_lit(as_of))
            cols.append(value.cast(field.dataType).alias(field.name))
        elif field.name == time_column and as_of is not None:
            cols.append(X.ts_lit(as_of).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    new = rows.select(*cols)
    return table.unionByName(new), new


def export_documents(documents: DataFrame, path: str) -> str:
    """Write nested rows as JSON lines, keeping null fields and empty arrays; returns ``path``."""
    documents.write.mode("errorifexists").options(ignoreNullFields="false", **JSON_TIMES).json(path)
    return path
