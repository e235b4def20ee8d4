"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from freightmart.session import is_local
from freightmart.sources.filesystem import FileSystem, escape_glob

# Dictionary encoding nearly doubles the write cost, which is not worth it for temporary data.
# Small row groups let the next step read evenly sized partitions, even if the write tasks were skewed.
STAGING_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 * 1024 * 1024,
}


class ScratchScope:
    """Tracks the scratch directories created within a ``scratch_scope`` block."""

    def __init__(self, parent: "ScratchScope | None"):
        self._outer = parent
        self.folders: set[str] = set()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Defer cleanup of the directories a DataFrame reads to the parent scope, or to Spark shutdown if none."""
        path_segments = {
            segment
            for root_path in _get_scan_root_paths(rows)
            for segment in root_path.split("/")
        }
        referenced_dirs = {
            directory
            for directory in self.folders
            if directory.rpartition("/")[2] in path_segments
        }
        self.folders -= referenced_dirs
        if self._outer:
            self._outer.folders |= referenced_dirs
        else:
            for directory in referenced_dirs:
                FileSystem(rows.sparkSession, directory).remove_on_exit(directory)
        return rows


_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "current_scope", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root and register it with the current scope, if any."""
    path = (
        f"{_get_scratch_root(spark).rstrip('/')}/freightmart-{label}-{uuid.uuid4().hex}"
    )
    if scope := _current_scope.get():
        scope.folders.add(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[ScratchScope]:
    """Delete the block's scratch directories on exit, invalidating any DataFrames that read them."""
    scope = ScratchScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for directory in scope.folders:
            FileSystem(spark, directory).remove_folder(directory)


def with_scratch_scope[**Arguments, Result](
    job: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Decorate a job to run in its own scratch scope, retaining only the directories its result reads.

    The job's first argument must be a SparkSession or a DataFrame.
    """

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        first_arg = [*args, *kwargs.values()][0]
        with scratch_scope(
            first_arg if isinstance(first_arg, SparkSession) else first_arg.sparkSession
        ) as scope:
            result = job(*args, **kwargs)
            return scope.keep(result) if isinstance(result, DataFrame) else result

    return wrapper


def stage(rows: DataFrame, spark: SparkSession | None = None, **options) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back, using the DataFrame's session by default.

    This truncates the lineage, and the result survives executor loss. Downstream steps also get column pruning
    and accurate size statistics for join planning. ``options`` are passed to the Parquet writer.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.options(**STAGING_OPTIONS | options).parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def stage_and_aggregate(rows: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Stage a DataFrame and return it with the value of ``agg_expr`` computed over the staged data."""
    staged_df = stage(rows)
    return staged_df, staged_df.agg(agg_expr).collect()[0][0]


def _get_scan_root_paths(rows: DataFrame) -> Iterator[str]:
    """Yield the root paths of the file scans in the DataFrame's analyzed plan."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves().distinct()
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            yield from leaf.relation().location().rootPaths().mkString("\0").split("\0")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="freightmart-"))
    return sc.getCheckpointDir()
