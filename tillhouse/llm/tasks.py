"""Running NumPy code inside Spark tasks, and jobs of several steps that leave nothing behind."""

from __future__ import annotations

import ctypes
import os
import platform
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, wraps
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.session import session_settings
from tillhouse.sources.scratch import new_scratch_path, temporary_scratch

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

# Text that a task works on at once. The arrays made from it are some tens of times as large.
SLICE_BYTES = 2**20
# Text whose words are counted together before a shuffle.
BLOCK_BYTES = 5 * 2**20
# What a row counts for besides its text, so that a block of empty texts is bounded too.
_ROW_BYTES = 16

STEP_SETTINGS = {
    # Every step ends in a written table, after which nothing can need its shuffle files.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows are packed into blocks in the order in which they come. If a lost task packs them
    # differently when it runs again, everything that read its first output must run again too.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
    # Rows of packed arrays are wide, so they are stored, read and passed on in small batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "2",
}


def in_steps(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark an operator that writes scratch tables. They go once its result is safely stored."""

    @wraps(operator)
    def run(rows: DataFrame, *args, **options) -> DataFrame:
        spark = rows.sparkSession
        path = new_scratch_path(spark, operator.__name__)
        with temporary_scratch(spark), session_settings(spark, STEP_SETTINGS):
            result = operator(rows, *args, **options)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into runs that exceed ``limit`` by less than the size of their last item."""
    run = (np.cumsum(sizes) - sizes) // limit
    cuts = [*np.flatnonzero(np.diff(run, prepend=-1)).tolist(), len(sizes)]
    return zip(cuts, cuts[1:])


def _value_lengths(values: pa.Array) -> np.ndarray:
    """The length of each text or list. A struct is as long as its first field."""
    if pa.types.is_struct(values.type):
        return _value_lengths(values.field(0))
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return measure(values).fill_null(0).to_numpy()


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Cut rows into slices by the size of their ``text``, and gather the slices into blocks."""
    block, filled = [], 0
    for batch in batches:
        sizes = _value_lengths(batch["text"]) + _ROW_BYTES
        for start, end in slice_bounds(sizes, SLICE_BYTES):
            block.append(batch.slice(start, end - start))
            filled += sizes[start:end].sum()
            if filled >= BLOCK_BYTES:
                yield block
                block, filled = [], 0
    if block:
        yield block


def with_computed_columns(
    rows: DataFrame, source: Column, compute: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that ``compute`` makes of slices of a text, array or struct column.

    Only ``source`` goes to Python. Other columns stay as they are, unless a new one has their name.
    """
    fields = _arrow_schema(rows.sparkSession, schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for start, end in slice_bounds(_value_lengths(values), SLICE_BYTES):
                yield _batch(compute(values[start:end]), fields).to_struct_array()
            _release_memory()

    # The mark keeps the optimizer from calling the function once more for a later filter.
    function = F.arrow_udf(apply, schema).asNondeterministic()
    others = [_quote_identifier(name) for name in rows.drop(*fields.names).columns]
    return rows.select(*others, F.inline(F.array(function(source))))


def map_batches(
    rows: DataFrame,
    step: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Turn the batches of each partition into any number of rows."""
    fields = _arrow_schema(rows.sparkSession, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_batch(out, fields) for out in step(batches))
        _release_memory()

    return rows.mapInArrow(apply, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    step: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Turn each group into any number of rows. The caller has made the groups fit in memory."""
    fields = _arrow_schema(rows.sparkSession, schema)

    def apply(group: pa.Table) -> pa.Table:
        result = pa.Table.from_batches(
            [_batch(out, fields) for out in step(group)], fields
        )
        if group.get_total_buffer_size() > SLICE_BYTES:
            _release_memory()
        return result

    return rows.groupBy(*keys).applyInArrow(apply, schema)


def _release_memory() -> None:
    """Workers outlive their tasks, and would keep the memory of their largest arrays while idle."""
    pa.default_memory_pool().release_unused()
    if glibc := _load_glibc():
        glibc.malloc_trim(0)


@cache
def _load_glibc() -> ctypes.CDLL | None:
    """The C library from which NumPy allocates, if it is the one that holds on to freed memory."""
    return ctypes.CDLL(None) if platform.libc_ver()[0] == "glibc" else None


def _batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {name: columns[name] for name in fields.names}, fields
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    _add_library_to_worker_path(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _add_library_to_worker_path(spark: SparkSession) -> None:
    """Have Python workers look for this library also where the application found it."""
    home = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if home not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, home])
