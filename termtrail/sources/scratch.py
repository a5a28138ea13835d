"""Staging, materialization and caching of reused intermediate results.

Results are stored in the shared ``spark.checkpoint.dir`` folder, embedded in the plan as local relations,
or cached with their lineage intact, so all of them tolerate executor loss.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType

from termtrail.errors import InvalidInputError
from termtrail.session import BROADCAST_BYTES, SHARED_MOUNT, SMALL_TABLE_ROWS
from termtrail.sources import files

logger = logging.getLogger(__name__)

_SMALL_TABLE_BYTES = 16 << 20
_FIELD_BYTES = 8
_staged_in_block: ContextVar[list[str]] = ContextVar("staged_in_block")
_shared_root_cache: dict[tuple[str, ...], str] = {}


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch folder."""
    return _unique_path(_scratch_root(spark), purpose)


def stage(rows: DataFrame) -> DataFrame:
    """Write a DataFrame of any size to the scratch folder and read it back to truncate its lineage."""
    path = new_folder(rows.sparkSession, "stage")
    rows.write.mode("errorifexists").parquet(path)
    _staged_in_block.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(path))


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the staging tables that :func:`stage` created inside the ``with`` block."""
    staged_paths: list[str] = []
    token = _staged_in_block.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_block.reset(token)
        for path in staged_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute``, then delete its intermediate staging tables."""
    outer_context = copy_context()
    with temporary_stages(spark):
        return outer_context.run(stage, compute())


def with_staging_cleanup(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a query to delete all its staging tables except the result. Its first argument must be the session."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return stage_result(spark, lambda: query(spark, *args, **kwargs))

    return wrapper


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is expected to be small, computing it only once.

    Returns a local relation if it is within the row and byte limits, and a staged table otherwise.
    """
    spark = rows.sparkSession
    max_rows = SMALL_TABLE_ROWS.of(spark)
    with cached(rows):
        arrow_table = rows.limit(max_rows + 1).toArrow()
        if (
            arrow_table.num_rows <= max_rows
            and arrow_table.nbytes <= _SMALL_TABLE_BYTES
        ):
            return spark.createDataFrame(arrow_table, rows.schema)
        return stage(rows)


def is_small(df: DataFrame) -> bool:
    """Return whether a materialized or staged DataFrame is small enough to broadcast."""
    if df.isLocal():
        return True
    remaining_bytes = BROADCAST_BYTES.of(
        df.sparkSession
    ) - df.count() * _FIELD_BYTES * (len(df.columns) + 1)
    payload_sizes = [
        _payload_bytes(df[index], field.dataType)
        for index, field in enumerate(df.schema)
    ]
    size_aggs = [F.sum(size) for size in payload_sizes if size is not None]
    if remaining_bytes >= 0 and size_aggs:
        remaining_bytes -= sum(total or 0 for total in df.agg(*size_aggs).first())
    return remaining_bytes >= 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized or staged DataFrame if it passes :func:`is_small`."""
    return F.broadcast(df) if is_small(df) else df


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a :func:`materialize` result to one partition if it is local, to avoid a shuffle when grouping."""
    return df.coalesce(1) if df.isLocal() else df


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a model's class labels, raising an error if it exceeds ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise InvalidInputError(
            f"Expected at most {max_rows:,} {description}, but there are more"
        )
    return collected


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. An already cached DataFrame is left unchanged."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _payload_bytes(value: Column, data_type: DataType) -> Column | None:
    """Return an upper bound on the bytes of a value's variable-length data, or None for fixed-width types."""
    if isinstance(data_type, StringType | BinaryType):
        return F.octet_length(value)
    if isinstance(data_type, AtomicType):
        return None
    return F.octet_length(value.cast("string")).cast("bigint") * _FIELD_BYTES


def _unique_path(root: str, purpose: str) -> str:
    return files.join(root, "termtrail", f"{purpose}-{uuid.uuid4().hex}")


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dirs = [
        root
        for root in (
            spark.conf.get("spark.checkpoint.dir", None),
            sc.getCheckpointDir(),
        )
        if root
    ]
    is_local = sc.master.partition("[")[0] == "local"
    if not checkpoint_dirs and is_local:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="termtrail-"))
        return sc.getCheckpointDir()
    roots = list(
        dict.fromkeys([*checkpoint_dirs, spark.conf.get("spark.sql.warehouse.dir")])
    )
    return (
        roots[0]
        if is_local or SHARED_MOUNT.of(spark)
        else _find_shared_root(spark, roots)
    )


def _find_shared_root(spark: SparkSession, roots: list[str]) -> str:
    """Return the first of ``roots`` that is shared across the cluster. The result is cached per application."""
    cache_key = (spark.sparkContext.applicationId, *roots)
    if cache_key not in _shared_root_cache:
        shared_root = next((root for root in roots if _is_shared(spark, root)), None)
        if shared_root is None:
            raise InvalidInputError(
                "Set spark.checkpoint.dir to a folder that all executors share; "
                f"their files did not arrive in {' or '.join(roots)}"
            )
        if shared_root != roots[0]:
            logger.warning(
                "The executors do not share %s; intermediate results go to %s",
                roots[0],
                shared_root,
            )
        _shared_root_cache[cache_key] = shared_root
    return _shared_root_cache[cache_key]


def _is_shared(spark: SparkSession, root: str) -> bool:
    return not files.qualify_path(spark, root).startswith(
        "file:"
    ) or _receives_task_files(spark, root)


def _receives_task_files(spark: SparkSession, root: str) -> bool:
    """Return whether a test write of one file per core succeeds and the driver can see every file.

    If the path is local to each node, Spark reports success but silently omits the files written on other nodes.
    """
    n_tasks = spark.sparkContext.defaultParallelism
    path = _unique_path(root, "trial")
    try:
        spark.range(n_tasks, numPartitions=n_tasks).write.mode("errorifexists").parquet(
            path
        )
    except (Py4JJavaError, PySparkException) as error:
        logger.warning("A trial write to %s failed: %s", root, error)
        return False
    n_part_files = len(files.names(spark, path, "part-*"))
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    return n_part_files == n_tasks
