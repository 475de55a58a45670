"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import SHUFFLE_PARTITIONS
from ledgerwatch.sources.workspace import Stage, materialize

_HOT_KEY_SAMPLE = 0.01
_MAX_HOT_KEYS = 1024
_MAX_SALTS = 8192
_MAX_BROADCAST_HASHES = 2_000_000
# A narrow row (an ID and one short value) takes about 100 bytes in a join's hash table.
_MAX_BROADCAST_NARROW_ROWS = 1_000_000
# Above this many scans of a key column, a single shuffle is cheaper.
_MAX_SCANS = 32


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    return int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= _broadcast_limit(rows)


def lookup(
    facts: DataFrame,
    dimensions: Mapping[str | tuple[str, ...], DataFrame],
    spread_by: Sequence[str] = ("event_id",),
    skewed_like: DataFrame | None = None,
    narrow: bool = False,
    stage: Stage | None = None,
) -> DataFrame:
    """Left-join ``facts`` to each table in ``dimensions``, a mapping of join key(s) to dimension.

    Dimensions within the broadcast threshold are broadcast. Larger ones use a shuffle join
    with salting: fact rows with hot keys, including null, are salted by a hash of
    ``spread_by``, and the matching dimension rows are replicated for each salt value.

    Detecting hot keys takes one pass over the facts. If they are expensive to compute, pass a
    cheaper table with the same hot keys as ``skewed_like``, or a ``stage`` that materializes them
    when that pass is needed. Set ``narrow`` if a task can hold its partition of a dimension in
    memory; a shuffle hash join then avoids sorting the facts. Narrow dimensions of up to a million
    rows are also broadcast, unless the session has disabled broadcast joins.
    """
    dims_by_keys = {
        (key,) if isinstance(key, str) else key: df for key, df in dimensions.items()
    }
    shuffle_keys = [
        keys
        for keys, df in dims_by_keys.items()
        if not (fits_broadcast(df) or (narrow and _has_few_rows(df)))
    ]
    if shuffle_keys and stage:
        facts = stage(facts)
    num_partitions = int(facts.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    hot_hashes = (
        _find_hot_key_hashes(
            facts if skewed_like is None else skewed_like, shuffle_keys, num_partitions
        )
        if shuffle_keys
        else ""
    )

    joined = facts
    for keys, dimension in dims_by_keys.items():
        if narrow and keys in shuffle_keys:
            dimension = dimension.hint("shuffle_hash")
        if keys not in shuffle_keys:
            joined = joined.join(F.broadcast(dimension), list(keys), "left")
        elif not hot_hashes:
            joined = joined.join(dimension, list(keys), "left")
        else:
            num_salts = F.expr(
                f"IF({_key_hash_sql(keys)} IN ({hot_hashes}), {min(4 * num_partitions, _MAX_SALTS)}, 1)"
            )
            salted_facts = joined.withColumn(
                "_salt", F.pmod(F.hash(*spread_by), num_salts)
            )
            salted_dimension = dimension.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            joined = salted_facts.join(salted_dimension, [*keys, "_salt"], "left").drop(
                "_salt"
            )
    fact_columns = facts.columns
    return joined.select(
        *fact_columns, *(name for name in joined.columns if name not in fact_columns)
    )


def key_flags(rows: DataFrame, key: str, flag: str) -> DataFrame:
    """Build a :func:`lookup` dimension that sets ``flag`` for each non-null value of the unique ``key``."""
    return rows.filter(F.isnotnull(key)).select(key, F.lit(True).alias(flag))


def prefilter_by_keys(
    rows: DataFrame, filter_keys: DataFrame, key: str, or_else: Column | None = None
) -> DataFrame:
    """Prefilter ``rows`` ahead of a join without shuffling them.

    Keeps every row whose ``key`` is in ``filter_keys`` or that satisfies ``or_else``. False positives
    are possible: keys are compared by hash, and filtering is skipped if there are too many to
    broadcast. ``filter_keys`` is evaluated twice, so it should be cheap or cached.
    """
    if filter_keys.count() > _MAX_BROADCAST_HASHES:
        return rows
    hashes = filter_keys.select(F.xxhash64(key).alias("_hash")).distinct()
    join_condition = F.xxhash64(key) == F.col("_hash")
    if or_else is None:
        return rows.join(F.broadcast(hashes), join_condition, "left_semi")
    return (
        rows.join(F.broadcast(hashes), join_condition, "left")
        .filter(F.isnotnull("_hash") | or_else)
        .drop("_hash")
    )


def split_candidates(
    rows: DataFrame, filter_keys: Mapping[str, DataFrame], or_else: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (candidates, remaining rows) without shuffling them.

    Candidates include every row that satisfies ``or_else`` or has a value that ``filter_keys`` lists
    for the same column. False positives are possible: values are compared by hash, and if there are
    too many to broadcast, every row is a candidate.
    """
    hashes_per_key = (
        values.selectExpr(f"{_key_hash_sql([key])} AS _hash")
        for key, values in filter_keys.items()
    )
    hashes = materialize(reduce(DataFrame.union, hashes_per_key).distinct())
    if hashes.count() > _MAX_BROADCAST_HASHES:
        return rows, rows.limit(0)
    flagged = rows.withColumn("_apart", or_else)
    for key in filter_keys:
        joined = flagged.join(
            F.broadcast(hashes), F.expr(f"{_key_hash_sql([key])} = _hash"), "left"
        )
        flagged = joined.withColumn(
            "_apart", F.col("_apart") | F.isnotnull("_hash")
        ).drop("_hash")
    return flagged.filter("_apart").drop("_apart"), flagged.filter(
        "_apart IS NOT TRUE"
    ).drop("_apart")


def anti_join_stored(stored: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` is not in ``stored``. The key must be unique on both sides.

    Spark cannot broadcast the left side of an anti join, so a large stored table is first
    filtered to the candidate keys, which scans it without shuffling it. This takes one scan
    per two million incoming rows and is skipped above 64 million.
    ``rows`` is read several times, so it should be materialized.
    """
    return rows.join(find_candidate_keys(stored, rows, key), key, "left_anti").select(
        *rows.columns
    )


def find_candidate_keys(stored: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return a superset of the ``stored`` keys found in ``rows``, which must be materialized and unique by ``key``."""
    stored_keys = stored.select(key)
    num_scans = (
        0
        if fits_broadcast(stored_keys)
        else rows.count() // (_MAX_BROADCAST_HASHES + 1) + 1
    )
    hashes = rows.select(F.xxhash64(key).alias("_hash"))
    if 0 < num_scans <= _MAX_SCANS:
        buckets = (
            hashes.filter(F.pmod("_hash", F.lit(num_scans)) == i)
            for i in range(num_scans)
        )
        matches = [
            stored_keys.join(
                F.broadcast(bucket), F.xxhash64(key) == F.col("_hash"), "left_semi"
            )
            for bucket in buckets
        ]
        # Materialize sequentially so that only one broadcast is in use at a time.
        stored_keys = (
            matches[0]
            if num_scans == 1
            else reduce(DataFrame.union, map(materialize, matches))
        )
    return stored_keys


def _broadcast_limit(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _has_few_rows(dimension: DataFrame) -> bool:
    return (
        _broadcast_limit(dimension) > 0
        and dimension.count() <= _MAX_BROADCAST_NARROW_ROWS
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    """Return SQL that hashes both the key's name and its value, so one hash list can cover all join keys."""
    columns_sql = ", ".join(keys)
    return f"xxhash64('{columns_sql}', {columns_sql})"


def _find_hot_key_hashes(
    facts: DataFrame, join_keys: Iterable[Sequence[str]], num_partitions: int
) -> str:
    """Return a SQL list of hashes for the keys estimated to exceed half a shuffle partition.

    Missing a hot key affects only performance, not correctness.
    """
    hash_exprs = [_key_hash_sql(keys) for keys in join_keys]
    sample = facts.sample(_HOT_KEY_SAMPLE, seed=0).selectExpr(
        f"explode(array({', '.join(hash_exprs)})) AS key"
    )
    top_counts = dict(
        sample.rollup("key").count().orderBy(F.desc("count")).take(_MAX_HOT_KEYS + 1)
    )
    sample_size = top_counts.pop(None, 0) / len(hash_exprs)
    return ", ".join(
        f"{key}L"
        for key, count in top_counts.items()
        if 2 * num_partitions * count > sample_size
    )
