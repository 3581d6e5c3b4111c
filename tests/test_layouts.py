"""Files of one folder may differ in columns and column types; rows are made up."""

from decimal import Decimal

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from spendlens.operators import spend
from spendlens.sources import ingest, tables
from spendlens.sources.layouts import find_layouts
from tests.rows import raw_billing

COST = "line_item_unblended_cost"


def write(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/billing.parquet/delivery={name}")


def test_folder_with_cost_as_double_decimal_and_text(spark, scratch):
    rows = raw_billing(spark, [{COST: 1.25}, {COST: None}])
    text = rows.drop("resource_tags").withColumns({COST: F.coalesce(F.col(COST).cast("string"), F.lit("n/a")),
                                                   "line_item_usage_start_date": F.lit("2025-12-10 12:00:00")})
    for i in range(3):
        write(rows, scratch, f"a{i}")
        write(rows.withColumn(COST, F.col(COST).cast("decimal(20,4)")).drop("line_item_usage_account_name"), scratch, f"b{i}")
        write(text, scratch, f"c{i}")
    write(rows.drop("product"), scratch, "z")
    path = f"{scratch}/billing.parquet"
    layouts = find_layouts(spark, path)
    assert sum(len(files) for _, files in layouts) == 10
    assert {schema[COST].dataType.simpleString() for schema, _ in layouts} == {"double", "decimal(20,4)", "string"}
    billing = tables.read_billing(spark, scratch)
    assert billing.count() == 20 and billing.where("usage_date = date'2025-12-10'").count() == 20
    assert spend.total_cost(billing).first()[0] == Decimal("12.50")
    assert billing.where("not has_tags").count() == 6
    assert tables.read_billing_raw(spark, path).agg(F.sum(COST)).first()[0] == 12.5

    good = ingest.ingest_billing(spark, path, f"{scratch}/good", f"{scratch}/bad")
    bad = spark.read.parquet(f"{scratch}/bad").collect()
    assert good.count() == 17 and [r.reason for r in bad] == ["cost not a number"] * 3


def test_only_layouts_with_unreadable_rows_are_read_again(spark, scratch, monkeypatch):
    rows = raw_billing(spark, [{COST: 1.25}, {COST: None}, {COST: None}])
    write(rows, scratch, "a")
    write(rows.withColumn(COST, F.col(COST).cast("decimal(20,4)")), scratch, "b")
    write(rows.withColumn(COST, F.coalesce(F.col(COST).cast("string"), F.lit("n/a"))), scratch, "c")
    read, parquet = {}, DataFrameWriter.parquet

    def watched(writer, path, *args, **options):
        read[path] = [file.split("delivery=")[1][0] for file in writer._df.inputFiles()]
        return parquet(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    good = ingest.ingest_billing(spark, f"{scratch}/billing.parquet", f"{scratch}/good", f"{scratch}/bad")
    assert {path.removeprefix(f"{scratch}/"): sorted(files) for path, files in read.items()} == {"good": ["a", "b", "c"], "bad": ["c"]}
    # Repeated rows stay repeated on both sides.
    assert good.count() == 7 and spark.read.parquet(f"{scratch}/bad").count() == 2


def test_files_without_conflict_are_one_layout(spark, scratch):
    rows = raw_billing(spark, [{}])
    write(rows, scratch, "a")
    write(rows.drop("cost_category"), scratch, "b")
    path = f"{scratch}/billing.parquet"
    assert [files for _, files in find_layouts(spark, path)] == [[path]]
    assert tables.read_billing(spark, scratch).where("cost_category is null").count() == 2
    empty = ingest.ingest_billing(spark, path, f"{scratch}/good", f"{scratch}/bad")
    assert empty.count() == 2 and spark.read.parquet(f"{scratch}/bad").count() == 0
    assert "reason" in spark.read.parquet(f"{scratch}/bad").columns
