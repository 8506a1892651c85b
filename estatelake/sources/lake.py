"""Lake tables stored as a sequence of committed runs.

A table is a folder of run folders, each one Spark write.  ``<stamp>.replace`` starts a new
generation and ``<stamp>.append`` adds rows to the current one.  A reader takes the newest
committed replace run and every committed append run after it.  ``<stamp>.fold`` holds the rows of
many small runs in few files: a reader takes it instead of them as long as all of them are current.
Nothing is ever deleted: a job that dies half-way leaves an uncommitted run that readers skip, and an
older generation stays readable by path.  A plain Parquet file or folder is read as a one-run table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake.session import run_stamp, scratch_path

APPEND = "append"
REPLACE = "replace"
FOLD = "fold"
_COMMITTED = "_SUCCESS"
#: Table beside the runs that says which runs each fold stands for; readers of the folder skip the name.
_FOLDS = "_folds"
#: Runs below this size are folded; a fold's files have about this many bytes.
SMALL_RUN, FILE_BYTES = 1 << 30, 256 << 20


class TableNotFound(FileNotFoundError):
    """The table has no committed run yet."""


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def is_committed(spark: SparkSession, run_path: str) -> bool:
    """Whether Spark has committed the write of a run folder."""
    return path_exists(spark, f"{run_path}/{_COMMITTED}")


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the folders below a path; none if it does not exist."""
    fs, jpath = _jvm_fs(spark, path)
    if not fs.exists(jpath) or not fs.getFileStatus(jpath).isDirectory():
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def committed_folds(spark: SparkSession, path: str) -> dict[str, set[str]]:
    """The committed folds of a table, each with the runs it stands for."""
    folds: dict[str, set[str]] = {}
    if path_exists(spark, f"{path}/{_FOLDS}/{_COMMITTED}"):
        for fold, run in spark.read.schema("fold STRING, run STRING").parquet(f"{path}/{_FOLDS}").collect():
            folds.setdefault(fold, set()).add(run)
    return {fold: runs for fold, runs in folds.items() if is_committed(spark, f"{path}/{fold}")}


def with_folds(runs: list[str], folds: dict[str, set[str]]) -> list[str]:
    """``runs`` with folds in place of those they stand for; newer folds go first, and each needs all its runs."""
    left, chosen = set(runs), []
    for fold in sorted(folds, reverse=True):
        if folds[fold] <= left:
            left -= folds[fold]
            chosen.append(fold)
    return [*sorted(chosen), *[r for r in runs if r in left]]


def write_fold(rows: DataFrame, path: str, runs: set[str], size: int) -> str:
    """Write ``rows``, which are those of ``runs``, as one fold of about ``size`` bytes in few files.

    The list of runs is stored first and the fold counts once Spark commits its rows, so a job that fails in
    between leaves the table as it was.
    """
    spark, name = rows.sparkSession, f"{run_stamp()}.{FOLD}"
    spark.createDataFrame([(name, run) for run in sorted(runs)], "fold STRING, run STRING") \
        .coalesce(1).write.mode("append").parquet(f"{path}/{_FOLDS}")
    rows.coalesce(int(size // FILE_BYTES + 1)).write.mode("errorifexists").parquet(f"{path}/{name}")
    return name


def run_bytes(spark: SparkSession, run_path: str) -> int:
    fs, jpath = _jvm_fs(spark, run_path)
    return fs.getContentSummary(jpath).getLength()


def committed_runs(spark: SparkSession, path: str, known: set[str] = frozenset()) -> list[str]:
    """Names of the committed run folders of a table, oldest first; ``known`` ones are not looked into again."""
    return [name for name in folder_names(spark, path) if name.endswith((f".{APPEND}", f".{REPLACE}"))
            and (name in known or is_committed(spark, f"{path}/{name}"))]


def current_runs(spark: SparkSession, path: str, folds: dict[str, set[str]] | None = None) -> list[str]:
    """The runs that make up the table now: the newest replace and the appends after it."""
    runs = committed_runs(spark, path, set().union(*(folds or {}).values()))
    start = max((i for i, name in enumerate(runs) if name.endswith(f".{REPLACE}")), default=0)
    return runs[start:]


def current_paths(spark: SparkSession, path: str) -> list[str]:
    """Folders to read for the table's current rows: its runs, or folds in their place."""
    path = path.rstrip("/")
    folds = committed_folds(spark, path)
    return [f"{path}/{name}" for name in with_folds(current_runs(spark, path, folds), folds)]


def fold_runs(spark: SparkSession, path: str, schema: str | None = None, small: int = SMALL_RUN) -> str | None:
    """Fold the table's runs and folds below ``small`` bytes into few files; return the fold's name.

    Readers see the same rows before, during and after.  Runs committed meanwhile, and a new generation begun
    meanwhile, are kept apart from the fold.  With fewer than two small runs there is nothing to do.
    """
    path = path.rstrip("/")
    folds = committed_folds(spark, path)
    sizes = {name: run_bytes(spark, f"{path}/{name}") for name in with_folds(current_runs(spark, path, folds), folds)}
    chosen = [name for name, size in sizes.items() if size < small]
    if len(chosen) < 2:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    rows = reader.parquet(*[f"{path}/{name}" for name in chosen])
    runs = set().union(*[folds.get(name, {name}) for name in chosen])
    return write_fold(rows, path, runs, sum(sizes[name] for name in chosen))


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a lake table, or a plain Parquet file or folder.

    Raises :class:`TableNotFound` when there is nothing to read.
    """
    paths = current_paths(spark, path)
    reader = spark.read.schema(schema) if schema else spark.read
    if paths:
        return reader.parquet(*paths)
    if path_exists(spark, path):
        return reader.parquet(path)
    raise TableNotFound(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table, treating one that does not exist yet as empty.  Other errors propagate."""
    try:
        return read_table(spark, path, schema)
    except TableNotFound:
        return spark.createDataFrame([], schema)


def write_run(df: DataFrame, path: str, kind: str = APPEND, stamp: str | None = None,
              partition_by: tuple[str, ...] = ()) -> str:
    """Write one run of a table and return its folder; the run counts once Spark commits it."""
    if kind not in (APPEND, REPLACE):
        raise ValueError(f"kind must be {APPEND!r} or {REPLACE!r}")
    run_path = f"{path.rstrip('/')}/{stamp or run_stamp()}.{kind}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(run_path)
    return run_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a small table once to the shared work folder and read it back.

    Spark then knows its size and can broadcast it without shuffling the other side first.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str, stamp: str | None = None) -> str:
    """Append rows to a table as a new run."""
    return write_run(df, path, APPEND, stamp)


def replace_table(df: DataFrame, path: str, stamp: str | None = None) -> str:
    """Replace a table's contents with a new generation; earlier runs stay on disk."""
    return write_run(df, path, REPLACE, stamp)
