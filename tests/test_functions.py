"""Cleansing rules: worked cases and property tests against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.functions import (
    COUNTRY,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    category_id,
    decode,
    fill,
    int_to_date,
    null_after,
    prefer,
    product_code,
    repair_amount,
    repair_price,
    standardize,
    strip_chars,
    strip_prefix,
)


def one(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


REPAIRS = [
    # amount, quantity, price -> amount, price
    ((30, 3, 10), (30, 10)),
    ((None, 3, 10), (30, 10)),
    ((0, 3, -10), (30, 10)),
    ((99, 3, 10), (99, 10)),
    ((35, 3, None), (35, 11)),
    ((-30, 3, None), (None, 10)),
    ((-30, 3, 0), (0, 10)),
    ((None, 0, None), (None, None)),
    ((30, 0, 10), (30, 10)),
]


@pytest.mark.parametrize("raw,expected", REPAIRS)
def test_amount_and_price_repair(spark, raw, expected):
    df = spark.createDataFrame([raw], "a int, q int, p int")
    row = df.select(
        repair_amount("a", "q", "p").alias("a"), repair_price("a", "q", "p", strict=True).alias("p")
    ).first()
    assert (row.a, row.p) == expected


@pytest.mark.parametrize("raw", [(30, 0, None), (30, None, 0)])
def test_price_division_by_zero(spark, raw):
    df = spark.createDataFrame([raw], "a int, q int, p int")
    with pytest.raises(Exception):
        df.select(repair_price("a", "q", "p", strict=True)).collect()
    assert df.select(repair_price("a", "q", "p", strict=False)).first()[0] is None


def test_code_decoding(spark):
    s = "c string"
    assert one(spark, decode("c", MARITAL_STATUS), [(" M ",), ("S",), ("s",), ("",), (None,)], s) == [
        "Married", "Single", "n/a", "n/a", "n/a"]
    assert one(spark, decode("c", CRM_GENDER), [(" F",), ("M",), ("f",), ("Female",), (None,)], s) == [
        "Female", "Male", "n/a", "n/a", "n/a"]
    assert one(
        spark, decode("c", PRODUCT_LINE, fold_case=True),
        [("M",), ("r ",), ("S",), ("T",), ("X",), (None,)], s,
    ) == ["Mountain", "Road", "Other Sales", "Touring", "n/a", "n/a"]
    assert one(spark, standardize("c", ERP_GENDER), [(" female ",), ("F",), ("m",), ("MALE",), ("",), (None,)], s) == [
        "Female", "Female", "Male", "Male", "n/a", "n/a"]
    assert one(spark, standardize("c", COUNTRY), [("ge",), (" usa ",), ("DE",), ("UK",), (None,)], s) == [
        "Germany", "United States", "n/a", "n/a", "n/a"]
    # Tabs and no-break spaces are not trimmed.
    assert one(spark, decode("c", MARITAL_STATUS), [("\tM",), ("M ",)], s) == ["n/a", "n/a"]


def test_keys(spark):
    s = "c string"
    rows = [("C1-S2-P-000007",), ("AB",), (None,)]
    assert one(spark, category_id("c"), rows, s) == ["C1_S2", "AB", None]
    assert one(spark, product_code("c"), rows, s) == ["P-000007", "", None]
    assert one(spark, strip_prefix("c", "NAS"), [("NASCU01",), ("NASNAS1",), ("nasCU01",), (" NAS1",)], s) == [
        "CU01", "NAS1", "nasCU01", " NAS1"]
    assert one(spark, strip_chars("c", "-"), [("CU-00-01",)], s) == ["CU0001"]


def test_dates_and_defaults(spark):
    as_of = dt.date(2025, 1, 1)
    got = one(spark, null_after("d", as_of), [(dt.date(2025, 1, 2),), (as_of,), (dt.date(1910, 5, 5),)], "d date")
    assert got == [None, as_of, dt.date(1910, 5, 5)]
    assert one(spark, fill("c", 0), [(None,), (-5,)], "c int") == [0, -5]
    got = one(spark, prefer("a", "b"), [("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "a string, b string")
    assert got == ["Male", "Female", "n/a"]
    got = one(spark, int_to_date("v", strict=True), [(20240229,), (0,), (1234,), (202301011,), (None,)], "v int")
    assert got == [dt.date(2024, 2, 29), None, None, None, None]
    with pytest.raises(Exception):
        one(spark, int_to_date("v", strict=True), [(20230230,)], "v int")


def py_date(v):
    if v is None or v == 0 or len(str(v)) != 8:
        return None
    try:
        return dt.datetime.strptime(str(v), "%Y%m%d").date()
    except ValueError:
        return None


def py_price(a, q, p):
    if p is not None and p != 0:
        return abs(p)
    if a is None or q is None or q == 0:
        return None
    return int(abs(a) / q) if abs(a) * q >= 0 else -int(abs(a) / -q)


ints = st.one_of(st.none(), st.integers(-1000, 1000))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-99_999_999, 99_999_999),
                          st.integers(19_000_101, 20_991_231)), min_size=1, max_size=40))
def test_int_dates_match_python(spark, values):
    got = one(spark, int_to_date("v", strict=False), [(v,) for v in values], "v int")
    assert got == [py_date(v) for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(ints, ints, ints), min_size=1, max_size=30))
def test_repairs_match_python(spark, rows):
    df = spark.createDataFrame(rows, "a int, q int, p int")
    got = df.select(
        repair_amount("a", "q", "p"), repair_price("a", "q", "p", strict=False)
    ).collect()
    for (a, q, p), r in zip(rows, got):
        amount = a if a is not None and a > 0 else (None if q is None or p is None else q * abs(p))
        assert (r[0], r[1]) == (amount, py_price(a, q, p))
