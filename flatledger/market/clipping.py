"""Mean unit prices after iterative outlier removal (sigma clipping).

Unit prices are whole numbers, so clipping runs on a histogram of distinct prices and uses Python's
arbitrary-precision integers to make every outlier test exact.

Clipping only removes values from a group's tails. Each *pass* therefore shuffles only the tail
prices of each batch of a group, plus aggregates of the *core* between them. A pass runs rounds
until a bound falls inside a core. Groups that have not converged go through another pass together.
"""

import itertools
import math
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import partial, reduce
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, least, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from flatledger.market.sales import prepare_market_sales
from flatledger.runtime import ship_module_with_tasks
from flatledger.schemas import DOUBLE, INT, LONG, TEXT, make_schema
from flatledger.sources.scratch import materialize, scratch_scope

ship_module_with_tasks(__name__)

MAX_DEVIATIONS = 3
_MAX_FLOAT = sys.float_info.max

_GROUP_KEY = ["lawd_cd", "deal_year"]
_PROGRESS_SCHEMA = make_schema(
    trade_count=LONG,
    kept_count=LONG,
    rounds=INT,
    unit_price=DOUBLE,
    lowest=DOUBLE,
    highest=DOUBLE,
)
_STATE_SCHEMA = make_schema(lawd_cd=TEXT, deal_year=INT, progress=_PROGRESS_SCHEMA)
# A core's min, max, count, sum and sum of squares are serialized as strings to avoid long overflow.
_PARTIAL_AGGREGATE_SCHEMA = make_schema(
    **{field.name: field.dataType for field in _STATE_SCHEMA},
    ends=ArrayType(make_schema(unit_price=DOUBLE, count=LONG)),
    core=ArrayType(TEXT),
)

# Returns the count, sum and sum of squares of the values in an inclusive range, or None if they
# cannot be computed from the available aggregates.
RangeSums = Callable[[float, float], tuple[int, int, int] | None]


class ClippingProgress(NamedTuple):
    """Clipping state of a group. ``unit_price`` is set once a round removes no values."""

    trade_count: int = 0
    kept_count: int = 0
    rounds: int = 0
    unit_price: float | None = None
    lowest: float = 0.0
    highest: float = _MAX_FLOAT


def clipped_unit_price(trades: DataFrame, max_values: int = 512) -> DataFrame:
    """Compute the mean unit price per district and year, clipping at 3 sigma until convergence.

    Each batch emits at most ``max_values`` distinct prices per group.
    """
    sales = prepare_market_sales(trades).withColumn(
        "unit_price", least("unit_price", lit(_MAX_FLOAT))
    )
    is_converged = isnotnull("progress.unit_price")
    pass_results = []
    with scratch_scope() as materialize_result:
        counts = materialize(sales.groupBy(*_GROUP_KEY, "unit_price").count(), "prices")
        remaining = counts.withColumn("progress", lit(None).cast(_PROGRESS_SCHEMA))
        while True:
            sorted_counts = remaining.sortWithinPartitions(*_GROUP_KEY, "unit_price")
            partials = sorted_counts.mapInArrow(
                partial(_compute_partial_aggregates, max_values=max_values),
                _PARTIAL_AGGREGATE_SCHEMA,
            )
            state = materialize_result(
                partials.groupBy(*_GROUP_KEY).applyInArrow(
                    _clip_from_partials, _STATE_SCHEMA
                ),
                "clipped",
            )
            pass_results.append(state.where(is_converged))
            if (unconverged := state.where(~is_converged)).isEmpty():
                break
            in_bounds = "unit_price BETWEEN progress.lowest AND progress.highest"
            remaining = counts.join(unconverged, _GROUP_KEY).where(in_bounds)
    return (
        reduce(DataFrame.union, pass_results)
        .select(*_GROUP_KEY, "progress.*")
        .drop("lowest", "highest")
    )


def clip(
    range_sums: RangeSums, progress: ClippingProgress = ClippingProgress()
) -> ClippingProgress:
    """Resume clipping from ``progress`` until it converges or ``range_sums`` returns None.

    Given ``n`` values with sum ``s`` and sum of squares ``q``, a value ``v`` is retained if
    ``(n * v - s)**2 <= 9 * (n * q - s**2)``.
    """
    while sums := range_sums(progress.lowest, progress.highest):
        n, s, q = sums
        if n == progress.kept_count:
            return progress._replace(unit_price=s / n)
        scaled_threshold = math.isqrt(MAX_DEVIATIONS**2 * (n * q - s * s))
        progress = ClippingProgress(
            trade_count=max(progress.trade_count, n),
            kept_count=n,
            rounds=progress.rounds + (n < progress.kept_count),
            lowest=-_float_at_most(min(-progress.lowest, (scaled_threshold - s) // n)),
            highest=_float_at_most(min(progress.highest, (s + scaled_threshold) // n)),
        )
    return progress


def _float_at_most(bound: int | float) -> float:
    nearest = float(bound)
    return nearest if nearest <= bound else math.nextafter(nearest, -math.inf)


def build_prefix_sums(histogram: pa.Table | pa.RecordBatch) -> RangeSums:
    """Build a :data:`RangeSums` function over in-memory ``unit_price`` and ``count`` rows."""
    sorted_histogram = histogram.sort_by("unit_price")
    values = [
        int(value) for value in sorted_histogram["unit_price"].to_numpy().tolist()
    ]
    counts = sorted_histogram["count"].to_numpy().tolist()
    prefix_sums = [
        [
            0,
            *itertools.accumulate(
                value**power * count for value, count in zip(values, counts)
            ),
        ]
        for power in range(3)
    ]

    def query_range(lower: float, upper: float) -> tuple[int, int, int]:
        start = bisect_left(values, lower)
        end = bisect_right(values, upper)
        return tuple(prefix[end] - prefix[start] for prefix in prefix_sums)

    return query_range


def _compute_partial_aggregates(
    batches: Iterator[pa.RecordBatch], max_values: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each group's sorted prices in a batch to tail values and core aggregates."""
    for batch in batches:
        columns = (
            batch[name].to_pylist() for name in (*_GROUP_KEY, "unit_price", "count")
        )
        partials, row_index, tail_size = [], 0, max_values // 2
        for group_key, group_rows in itertools.groupby(zip(*columns), itemgetter(0, 1)):
            prices = [row[2:] for row in group_rows]
            partial_agg = dict(
                zip(_GROUP_KEY, group_key),
                progress=batch["progress"][row_index].as_py(),
                ends=prices,
            )
            row_index += len(prices)
            if len(prices) > max_values:
                core = [
                    (int(price), count)
                    for price, count in prices[tail_size : len(prices) - tail_size]
                ]
                totals = (
                    sum(price**power * count for price, count in core)
                    for power in range(3)
                )
                partial_agg["core"] = [
                    str(number) for number in (core[0][0], core[-1][0], *totals)
                ]
                del prices[tail_size : len(prices) - tail_size]
            partials.append(partial_agg)
        yield pa.RecordBatch.from_pylist(
            partials, to_arrow_schema(_PARTIAL_AGGREGATE_SCHEMA)
        )


def _clip_from_partials(partials: pa.Table) -> pa.Table:
    """Run as many clipping rounds for one group as its partial aggregates allow."""
    tail_sums = build_prefix_sums(
        pa.Table.from_struct_array(partials["ends"].combine_chunks().flatten())
    )
    cores = [list(map(int, core)) for core in partials["core"].drop_null().to_pylist()]

    def query_range(lower: float, upper: float) -> tuple[int, int, int] | None:
        overlapping = [core for core in cores if lower <= core[1] and core[0] <= upper]
        if any(
            core_min < lower or upper < core_max
            for core_min, core_max, *_ in overlapping
        ):
            return None
        return tuple(
            map(sum, zip(tail_sums(lower, upper), *(core[2:] for core in overlapping)))
        )

    (state,) = partials.select(_STATE_SCHEMA.names).slice(0, 1).to_pylist()
    progress = clip(query_range, ClippingProgress(**state["progress"] or {}))
    return pa.Table.from_pylist(
        [state | {"progress": progress._asdict()}], to_arrow_schema(_STATE_SCHEMA)
    )
