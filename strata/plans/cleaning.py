"""What cleaning did to the raw values, and which of them a strict load refuses.

Both reports lay each silver row beside the raw row it was made from, so they
follow the silver rules by themselves.  Each table is read once; the audit
brings back one row of counts per task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from strata.functions import int_to_date
from strata.functions.cleanse import NOT_AVAILABLE
from strata.plans import silver

SALES = "crm_sales_details"
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
MAX_TEXT = 50


def _side_by_side(name: str, raw: DataFrame) -> DataFrame:
    """The silver rows of a table (lenient), each with its raw row in the struct ``raw``."""
    beside = [F.struct(*(F.col(c) for c in raw.columns)).alias("raw")]
    # The load timestamp plays no part here.
    rows = silver.build_table(name, raw, dt.datetime(1970, 1, 1), strict=False, beside=beside)
    return rows.drop("dwh_create_date")


def _audit(name: str, raw: DataFrame) -> DataFrame:
    rows = _side_by_side(name, raw)
    counts = []
    for field in rows.schema:
        if field.name not in raw.columns:
            continue
        before, after = F.col("raw")[field.name], F.col(field.name)
        same = before == after
        if isinstance(field.dataType, DateType) and isinstance(raw.schema[field.name].dataType, IntegralType):
            same = before == F.year(after) * 10000 + F.month(after) * 100 + F.dayofmonth(after)
        is_text = isinstance(field.dataType, StringType)
        counts.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count("*").alias("rows"),
                F.count_if(before.isNull() & after.isNotNull()).alias("filled"),
                F.count_if(before.isNotNull() & after.isNull()).alias("emptied"),
                F.count_if(~same).alias("altered"),
                (F.count_if(after == NOT_AVAILABLE) if is_text else F.lit(0).cast("long")).alias("unknown"),
            )
        )
    found = rows.agg(F.array(*counts).alias("columns"))
    return found.select(F.lit(name).alias("table_name"), F.inline("columns"))


def cleaning_audit(bronze: dict[str, DataFrame]) -> DataFrame:
    """One row per column that a table has both raw and cleaned.

    ``filled`` counts NULLs that got a value, ``emptied`` values that became
    NULL, ``altered`` values that changed, and ``unknown`` values that are
    ``n/a`` in silver.  A sales date is unaltered if its digits are that day's.
    Raw customer rows that silver leaves out do not count.  Empty tables give
    rows of zeros.
    """
    return reduce(DataFrame.unionByName, (_audit(name, raw) for name, raw in bronze.items()))


def _sales_problems() -> list[tuple[Column, str, str]]:
    """Condition, column and name of each problem of a raw sales line."""
    raw = F.col("raw")
    amount, quantity, price = (raw[c].cast("long") for c in ("sls_sales", "sls_quantity", "sls_price"))
    no_price = F.coalesce(price, F.lit(0)) == 0
    # The repaired values, in 64 bits.
    new_amount = F.when(amount > 0, amount).otherwise(quantity * F.abs(price))
    new_price = F.when(no_price, F.abs(amount) / F.nullif(quantity, F.lit(0))).otherwise(F.abs(price))
    too_big = lambda value: F.abs(value) >= 2**31
    no_divisor = no_price & amount.isNotNull() & (F.coalesce(quantity, F.lit(0)) == 0)
    return [
        *(
            ((F.length(raw[c].cast("string")) == 8) & int_to_date(raw[c], strict=False).isNull(), c, "no_such_day")
            for c in SALES_DATES
        ),
        (no_divisor, "sls_price", "zero_divisor"),
        (too_big(new_amount), "sls_sales", "overflow"),
        (too_big(new_price), "sls_price", "overflow"),
    ]


def _blockers(name: str, raw: DataFrame, max_text: int) -> DataFrame:
    rows = _side_by_side(name, raw)
    text = [f.name for f in rows.schema if isinstance(f.dataType, StringType)]
    problems = [(F.length(c) > max_text, c, "too_long") for c in text]
    if name == SALES:
        problems += _sales_problems()
    found = F.array(
        *(
            F.when(broken, F.struct(F.lit(column).alias("column_name"), F.lit(problem).alias("problem")))
            for broken, column, problem in problems
        )
    )
    return rows.select(
        F.lit(name).alias("table_name"),
        F.col("raw")[raw.columns[0]].cast("string").alias("record"),
        F.explode(F.filter(found, lambda p: p.isNotNull())).alias("p"),
    ).select("table_name", "record", "p.*")


def strict_load_blockers(bronze: dict[str, DataFrame], max_text: int = MAX_TEXT) -> DataFrame:
    """One row per raw row, column and problem that makes a strict silver load fail.

    ``record`` is the raw row's first column.  Problems are ``no_such_day`` (a
    date of eight characters that no calendar has), ``zero_divisor`` (a price
    to derive without a quantity), ``overflow`` (a repaired number over 32
    bits) and ``too_long`` (cleaned text of more than ``max_text``
    characters).  Without rows, the load succeeds.
    """
    return reduce(DataFrame.unionByName, (_blockers(name, raw, max_text) for name, raw in bronze.items()))
