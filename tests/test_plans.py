"""Physical-plan checks: pushdown, pruning, partial aggregation, no Python on the row path."""

import contextlib
import io

from tablewright.plans import property as prop
from tablewright.operators import split
from tablewright.sources.tables import PropertyTables, read_table


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_extract_pushes_code_filter_and_prunes_columns(spark, root):
    t = PropertyTables.load(spark, root)
    plan = plan_of(prop.single_family_extract(t.parcels, t.sales))
    assert "PushedFilters: [In(propertylandusetypeid, [261,279])" in plan
    assert "ReadSchema: struct<parcelid:bigint,transactiondate:string>" in plan
    assert "propertyzoningdesc" not in plan


def test_latest_sale_aggregates_before_the_shuffle(spark, root):
    plan = plan_of(prop.latest_sales(read_table(spark, root, "parcel_sales")))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_wide_table_has_no_python_on_the_row_path(spark, root):
    plan = plan_of(prop.build_latest_enriched_records(PropertyTables.load(spark, root)))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in plan
    assert plan.count("BroadcastExchange") >= 7


def test_split_windows_are_partitioned(spark, root, monkeypatch):
    monkeypatch.setattr(split, "BUCKET_ROWS", 100)
    df = read_table(spark, root, "shoppers").select("customer_id")
    plan = plan_of(split.assign_split(df, ["customer_id"]))
    assert "SinglePartition" not in plan
