"""Skew-resistant joins that spread hot keys across tasks."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from foldwise.functions.values import quoted
from foldwise.session import fits_broadcast, create_local_dataframe, get_parallelism

MIN_HOT_ROWS = 20_000
HOT_KEY_PROBE = 0.01
SALTS_PER_TASK = 4
HOSTS_PER_TASK = 1_000_000
MIN_VISITORS_PER_TASK = 10_000
PROBE_ROWS_PER_PARTITION = 50_000
BUILD_COPIES_PER_PROBE = 8

HotKeys = Mapping[int, Sequence[int]]
"""Hot key hashes, grouped by the number of salts assigned to each key."""


def _estimate_bytes_sql(value_sql: str, kind: DataType) -> str:
    """Return a SQL expression that estimates a value's size within a row, in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            _estimate_bytes_sql(f"{value_sql}.{quoted(f.name)}", f.dataType)
            for f in kind
        )
    if isinstance(kind, ArrayType):
        item_bytes = _estimate_bytes_sql("item", kind.elementType)
        return f"coalesce(aggregate({value_sql}, 24L, (size, item) -> size + {item_bytes}), 8L)"
    return "8L"


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, columns))})"


@dataclass
class LookupTable:
    """A lookup table with one row per join key and a size estimate. Joins are null-safe."""

    frame: DataFrame
    keys: Sequence[str]
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Create a lookup table, counting its rows and estimating its size.

        ``df`` is recomputed when joined, so materialize it first if it is expensive.
        """
        row_bytes = " + ".join(
            _estimate_bytes_sql(quoted(f.name), f.dataType) for f in df.schema
        )
        stats = df.selectExpr("count(*)", f"coalesce(sum(8L + {row_bytes}), 0)").first()
        return cls(df, list(keys), *stats)

    def attach(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup table's non-key columns onto ``rows``.

        Uses a broadcast join if the table is within the broadcast threshold. Otherwise uses a
        sort-merge join, salting hot keys to spread their rows across tasks.
        """
        key_aliases = {key: f"_key_{i}" for i, key in enumerate(self.keys)}
        table = self.frame.toDF(
            *[key_aliases.get(name, name) for name in self.frame.columns]
        )
        join_condition = " AND ".join(
            f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
        )
        if fits_broadcast(rows.sparkSession, self.n_bytes):
            return rows.join(F.broadcast(table), F.expr(join_condition), how).drop(
                *key_aliases.values()
            )
        if hot_keys := _find_hot_keys(rows, _hash_sql(self.keys)):
            rows, table = _salt_hot_keys(rows, table, key_aliases, hot_keys)
            join_condition += " AND _salt = _copy"
        joined_df = rows.join(table.hint("merge"), F.expr(join_condition), how)
        return joined_df.drop("_salt", "_copy", *key_aliases.values())


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, key_aliases: Mapping[str, str], hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to ``rows`` and replicate hot keys in ``table``, one ``_copy`` per salt.

    The salt is derived from the source partition ID, so it spreads even identical rows and is
    stable across task retries.
    """
    in_lists = {
        count: ", ".join(f"{key}L" for key in keys) for count, keys in hot_keys.items()
    }

    def salt_count_sql(key_hash: str) -> str:
        cases = (
            f"WHEN {key_hash} IN ({keys}) THEN {count}"
            for count, keys in in_lists.items()
        )
        return f"CASE {' '.join(cases)} ELSE 1 END"

    dtypes = dict(rows.dtypes)
    cast_keys_sql = ", ".join(
        f"try_cast({alias} AS {dtypes[key]})" for key, alias in key_aliases.items()
    )
    salt_sql = f"spark_partition_id() % {salt_count_sql(_hash_sql(key_aliases))}"
    salt_range_sql = f"sequence(0, {salt_count_sql(f'xxhash64({cast_keys_sql})')} - 1)"
    return (
        rows.withColumn("_salt", F.expr(salt_sql)),
        table.withColumn("_copy", F.explode(F.expr(salt_range_sql))),
    )


def _find_hot_keys(rows: DataFrame, key_hash: str) -> HotKeys:
    """Find the most frequent keys in a sample. They affect only salting, never the join result.

    Up to ``SALTS_PER_TASK`` keys are selected per task, so at any cluster size a key beyond that
    limit accounts for only a fraction of an average task's rows.
    """
    limit = SALTS_PER_TASK * get_parallelism(rows.sparkSession)
    rows_per_salt = MIN_HOT_ROWS * HOT_KEY_PROBE
    counts = rows.sample(HOT_KEY_PROBE, seed=0).groupBy(F.expr(key_hash)).count()
    hot_keys_df = (
        counts.filter(F.col("count") >= rows_per_salt)
        .orderBy(F.desc("count"))
        .limit(limit)
    )
    keys_by_salt_count = defaultdict(list)
    for key, count in hot_keys_df.collect():
        keys_by_salt_count[
            min(2 ** int(count / rows_per_salt).bit_length(), limit)
        ].append(key)
    return keys_by_salt_count


def fits_in_one_chunk(n_build_rows: int) -> bool:
    """Return whether ``cogroup_by_cell`` keeps this many build rows of a cell in one chunk."""
    return n_build_rows <= HOSTS_PER_TASK


def cogroup_by_cell(
    probe_df: DataFrame,
    build_df: DataFrame,
    build_counts: Mapping[int, int],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    copies_per_probe: int = BUILD_COPIES_PER_PROBE,
) -> DataFrame:
    """Cogroup probe and build rows by ``cell`` and apply ``func`` to chunks of bounded size.

    ``build_counts`` gives the number of build rows in each cell. If either side of a cell is too
    large for one task, it is hash-partitioned. Each probe/build pair in the cell is still processed
    exactly once.
    """
    spark = probe_df.sparkSession
    cell_splits, n_tasks, total_probes = [], 0, 0
    for cell, n_probe_rows in probe_df.groupBy("cell").count().collect():
        if cell in build_counts:
            n_chunks = math.ceil(build_counts[cell] / HOSTS_PER_TASK)
            probes_per_replica = build_counts[cell] / n_chunks / copies_per_probe
            n_salts = math.ceil(
                n_probe_rows / max(MIN_VISITORS_PER_TASK, probes_per_replica)
            )
            cell_splits.append((cell, n_tasks, n_salts, n_chunks))
            n_tasks += n_salts * n_chunks
            total_probes += n_probe_rows * n_chunks
    if not cell_splits:
        return create_local_dataframe(spark, [], schema)

    splits_df = create_local_dataframe(
        spark, cell_splits, "cell int, _first int, _salts int, _chunks int"
    )
    layout = LookupTable(
        splits_df, ["cell"], n_rows=len(cell_splits), n_bytes=40 * len(cell_splits)
    )
    n_partitions = min(
        n_tasks, max(get_parallelism(spark), total_probes // PROBE_ROWS_PER_PARTITION)
    )

    def group_by_task(df: DataFrame, n_replicas_sql: str, task_sql: str) -> GroupedData:
        replicated_df = layout.attach(df, "inner").selectExpr(
            "*", f"explode(sequence(0, {n_replicas_sql} - 1)) AS _piece"
        )
        tasks_df = replicated_df.selectExpr(
            *map(quoted, df.columns), f"int(_first + {task_sql}) AS task"
        )
        return tasks_df.repartitionById(n_partitions, "task").groupBy("task")

    probe_task = f"pmod({_hash_sql(probe_df.columns)}, _salts) * _chunks + _piece"
    build_task = f"_piece * _chunks + pmod({_hash_sql(build_df.columns)}, _chunks)"
    cogrouped = group_by_task(probe_df, "_chunks", probe_task).cogroup(
        group_by_task(build_df, "_salts", build_task)
    )
    return cogrouped.applyInArrow(func, schema)
