"""Tables in parts, and the product history kept in them."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from strata.plans import incremental
from strata.sources import parts
from strata.sources.schemas import BRONZE, FEED_LINES
from strata.sources.storage import scratch_path


def test_versions_share_folders(spark):
    root = scratch_path(spark, "parts")
    rows = spark.range(100).select("id", (F.col("id") % 4).cast("int").alias("k"))
    part = F.concat(F.lit("p"), F.col("k"))
    first = parts.write_parts(rows, part, f"{root}/1")
    assert (first.rows, [p.part for p in first.pieces]) == (100, ["p0", "p1", "p2", "p3"])
    assert {r.k for r in first.read(spark, ["p1", "p3"]).collect()} == {1, 3}
    second = first.without(["p1"]).plus(parts.write_parts(rows.where("k = 1 and id > 50"), part, f"{root}/2"))
    assert second.read(spark).count() == second.rows == 87
    assert {p.part for p in second.only(first).pieces} == {p.part for p in first.only(second).pieces} == {"p1"}
    empty = parts.write_parts(rows.where("id < 0"), part, f"{root}/3")
    assert empty.read(spark).columns == ["id", "k"] and empty.read(spark).isEmpty()
    parts.save_versions(spark, {"a": second, "b": empty}, f"{root}/list")
    assert parts.load_versions(spark, f"{root}/list") == {"a": second, "b": empty}


def test_a_batch_of_products_touches_its_ranges_only(spark, monkeypatch):
    monkeypatch.setattr(parts, "RANGE_ROWS", 2)
    # Products and deliveries made up for the test.
    base = spark.createDataFrame(
        [(k, f"GR-PL-P-{k}", "Pot", 5, "M", dt.date(2020, 1, 1), None) for k in range(20)], BRONZE["crm_prd_info"]
    )

    def lines(day, *texts):
        name = f"source_crm/prd_info/2024-01-0{day}/1.csv"
        rows = [(name, n, dt.datetime(2024, 1, day), text) for n, text in enumerate(["header", *texts], 1)]
        return spark.createDataFrame(rows, FEED_LINES)

    one = lines(1, "90,GR-PL-P-1,Pot,6,M,2024-01-01,", "91,GR-PL-P-77,Pan,6,M,2024-01-01,")
    two = one.unionByName(lines(2, "90,GR-PL-P-1,Pot,6,M,2024-01-01,", "92,GR-PL-P-1,Pot,7,M,2024-02-01,"))
    root = scratch_path(spark, "products")
    incremental.merge_products(spark, root, base, one)
    before = parts.load_versions(spark, f"{root}/state/seq=1")["history"]
    got = Counter(incremental.merge_products(spark, root, base, two).collect())
    after = parts.load_versions(spark, f"{root}/state/seq=2")["history"]
    assert len(before.pieces) > 3 and len(after.only(before).pieces) == 1
    assert got == Counter(incremental.merge_products(spark, scratch_path(spark, "products"), base, two).collect())
    ends = sorted((r.prd_start_dt, r.prd_end_dt) for r in got if r.prd_key == "P-1")
    assert ends == [
        (dt.date(2020, 1, 1), dt.date(2023, 12, 31)),
        (dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
        (dt.date(2024, 2, 1), None),
    ]
