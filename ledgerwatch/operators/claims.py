"""First-come, first-served conflict resolution across multiple unique keys.

Requests are evaluated in order. A request is granted if no earlier granted request
holds any of its keys. Rejected requests hold no keys, so an outcome can depend on an
arbitrarily long chain of earlier requests. These dependencies are resolved in passes:

* The first pass grants every request that is the earliest on all its keys. This
  resolves nearly all requests, regardless of key skew.
* Later passes range-partition the pending requests into slices of bounded size and scan
  each slice in order. A scan resolves every chain that does not depend on an earlier
  slice, so the number of passes is bounded by the number of slices, not the length of
  the longest chain.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ledgerwatch import schemas
from ledgerwatch.operators.joins import key_flags, lookup
from ledgerwatch.sources.workspace import materialize


def resolve_key_conflicts(
    requests: DataFrame, order: str, keys: Sequence[str], rows_per_slice: int = 500_000
) -> DataFrame:
    """Return the ``order`` and ``keys`` columns of granted requests. ``order`` must be unique; null keys are ignored."""
    columns = [order, *keys]
    is_earliest = F.least(order, *(f"_first_{key}" for key in keys)) == F.col(order)
    annotated = _with_first_request_per_key(requests.select(*columns), order, keys)
    decisions = annotated.select(*columns, is_earliest.alias("_granted"))
    granted_dfs = []
    while True:
        decisions = materialize(decisions)
        granted_dfs.append(decisions.filter("_granted").select(*columns))
        pending = _filter_pending_requests(decisions, order, keys).select(*columns)
        n_slices = math.ceil(pending.count() / rows_per_slice)
        if n_slices == 0:
            return reduce(DataFrame.union, granted_dfs)
        annotated = _with_first_request_per_key(materialize(pending), order, keys)
        decisions = (
            annotated.repartitionByRange(n_slices, order)
            .sortWithinPartitions(order)
            .mapInArrow(
                partial(_resolve_slice, order=order, keys=keys),
                schemas.struct(pending.schema, _granted=BooleanType()),
            )
        )


def _with_first_request_per_key(
    pending: DataFrame, order: str, keys: Sequence[str]
) -> DataFrame:
    first_requests = {
        key: pending.groupBy(key).agg(F.min(order).alias(f"_first_{key}"))
        for key in keys
    }
    return lookup(pending, first_requests, spread_by=[order])


def _filter_pending_requests(
    decisions: DataFrame, order: str, keys: Sequence[str]
) -> DataFrame:
    """Return the undecided requests that share no key with a granted request."""
    claimed_keys = {
        key: key_flags(decisions.filter("_granted"), key, f"_taken_{key}")
        for key in keys
    }
    undecided = lookup(
        decisions.filter("NOT _granted"), claimed_keys, spread_by=[order]
    )
    return undecided.filter(F.coalesce(*(f"_taken_{key}" for key in keys)).isNull())


def _resolve_slice(
    batches: Iterator[pa.RecordBatch], order: str, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Mark a slice's requests as granted (true) or undecided (false), and drop rejected requests."""
    claimed_keys, available_keys = set(), set()
    for batch in batches:
        decisions = []
        for request in batch.to_pylist():
            claims = {(key, request[key]) for key in keys if request[key] is not None}
            # A key is known to be available from its first claim until an undecided request claims it.
            available_keys.update(
                claim
                for claim in claims
                if request[f"_first_{claim[0]}"] == request[order]
            )
            if not claimed_keys.isdisjoint(claims):
                decisions.append(None)
                continue
            decisions.append(claims <= available_keys)
            if decisions[-1]:
                claimed_keys.update(claims)
            available_keys.difference_update(claims)
        granted = pa.array(decisions, pa.bool_())
        yield batch.select([order, *keys]).append_column("_granted", granted).filter(
            granted.is_valid()
        )
