"""Deal sales out to tasks so that a single shuffle serves both a merge and the write after it.

A join on the sale key would scatter every month over all tasks, and the table would have to be
shuffled again to be written by month. Instead the months are laid end to end, each as long as it
has rows, and the line is cut into equal slots. A sale's place within its month follows from a hash
of its key. So equal keys meet, tasks are equally full however uneven the months are, and each task
writes few files.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    expr,
    lpad,
    pmod,
    when,
    xxhash64,
    year,
)

from flatledger.operators.cleaning import add_missing_columns, raw_deal_date
from flatledger.schemas import SALE_KEY

SLOT = "slot"

# Few enough for a task to hold in memory, should all rows of its slot be changes.
MAX_ROWS_PER_SLOT = 1_500_000


def contract_month(date: Column | str = "deal_date") -> Column:
    """The month of a date as the number ``YYYYMM``."""
    return year(date) * 100 + F.month(date)


def key_hash() -> Column:
    """A 64-bit hash of a sale's key. Equal keys share it, and very rarely others do."""
    return xxhash64(*SALE_KEY)


def month_partition() -> Column:
    """A sale's partition: its contract month, negated if its own year and month spell another.

    Only a history can hold such rows. Keeping them apart lets a folder's name stand for the year
    and month of all the others.
    """
    spelt = lpad(F.month("deal_date").cast("string"), 2, "0")
    agrees = (col("deal_year") == year("deal_date")) & (col("deal_month") == spelt)
    return when(agrees, contract_month()).otherwise(-F.abs(contract_month()))


def get_month_partitions(months: Iterable[int]) -> set[int]:
    """The partitions in which the sales of some contract months may lie."""
    return {folder for month in months for folder in (month, -month)}


def count_sales_per_month(sales: DataFrame) -> Counter[int]:
    """How many sales each contract month has. The calendar bounds the result."""
    return Counter(dict(sales.groupBy(contract_month()).count().collect()))


def count_records_per_month(raw: DataFrame) -> Counter[int]:
    """The same for raw records with a possible date, each spelling of which is parsed only once."""
    spellings = (
        add_missing_columns(raw).groupBy("deal_year", "deal_month", "deal_day").count()
    )
    months = spellings.groupBy(contract_month(raw_deal_date())).sum("count").collect()
    return Counter({month: count for month, count in months if month is not None})


def _long_array_literal(values) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


@dataclass(frozen=True)
class MonthLayout:
    """A number of slots, and the expression that gives each sale its slot."""

    slots: int
    slot: Column

    @classmethod
    def of(cls, sizes: Mapping[int, int], min_slots: int) -> "MonthLayout":
        """The layout of months of the given sizes. Dealing a sale of any other month fails.

        The slots are a multiple of ``min_slots``, so that as many cores stay busy to the end.
        """
        months, lengths = zip(*sorted(sizes.items() or [(0, 1)]))
        *starts, total = accumulate(lengths, initial=0)
        slots = min_slots * math.ceil(total / (min_slots * MAX_ROWS_PER_SLOT))
        index = array_position(_long_array_literal(months), contract_month()).cast(
            "int"
        )
        within = pmod(key_hash(), element_at(_long_array_literal(lengths), index))
        place = element_at(_long_array_literal(starts), index) + within
        return cls(slots, (place / math.ceil(total / slots)).cast("int"))

    def deal(self, sales: DataFrame) -> DataFrame:
        """The sales with their ``slot``, in one partition per slot."""
        return sales.withColumn(SLOT, self.slot).repartitionById(self.slots, SLOT)
