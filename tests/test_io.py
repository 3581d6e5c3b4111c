"""Writers that must survive reruns and restarts, and files that must read back.

Owner names, ids and the quoted and multi-line values are made up for the tests.
"""

import datetime as dt
import shutil
from decimal import Decimal
from pathlib import Path
from spendlens.sources import ingest
from spendlens.streaming import daily_cost as stream
from tests.rows import billing, day, raw_billing


def test_ingest_rerun_replaces_partitions_and_quarantines(spark, scratch):
    raw = raw_billing(spark, [{"line_item_usage_start_date": day(1)}, {"line_item_usage_start_date": day(2)},
                              {"line_item_usage_start_date": day(2)}, {"line_item_usage_start_date": None},
                              {"line_item_unblended_cost": float("nan")},
                              {"line_item_usage_account_id": None}])
    src = f"{scratch}/raw"
    raw.write.parquet(src)
    table, quarantine = f"{scratch}/table", f"{scratch}/quarantine"
    first = ingest.ingest_billing(spark, src, table, quarantine).count()
    again = ingest.ingest_billing(spark, src, table, quarantine)
    assert first == again.count() == 3
    bad = spark.read.parquet(quarantine)
    assert bad.count() == 3
    assert sorted(r.reason for r in bad.collect()) == ["cost not finite", "missing usage account", "missing usage start"]
    assert again.schema["line_item_unblended_cost"].dataType.simpleString() == "decimal(28,10)"
    assert sorted(p.name for p in Path(table).glob("usage_date=*")) == ["usage_date=2025-12-01", "usage_date=2025-12-02"]


def test_stream_restart_matches_batch(spark, scratch):
    # Made-up billing rows spread over three files; the third carries late rows.
    rows = [{"line_item_usage_start_date": day(d), "line_item_unblended_cost": float(d),
             "line_item_product_code": code} for d in (1, 2, 3) for code in ("A", None)]
    late = [{"line_item_usage_start_date": day(1), "line_item_unblended_cost": 100.0, "line_item_product_code": "A"},
            {"line_item_usage_start_date": day(1), "line_item_unblended_cost": 1.0, "line_item_line_item_type": "Tax"}]
    src = Path(scratch) / "src"
    staging = Path(scratch) / "staging"
    for i, chunk in enumerate([rows[:3], rows[3:], late]):
        raw_billing(spark, chunk).coalesce(1).write.parquet(str(staging / str(i)))
    src.mkdir()
    table, ck = f"{scratch}/table", f"{scratch}/ck"

    def publish(i):
        part = next((staging / str(i)).glob("*.parquet"))
        shutil.copy(part, src / f"billing-{i}.parquet")

    publish(0)
    publish(1)
    stream.start_daily_cost_stream(spark, str(src), table, ck, files_per_batch=1).awaitTermination()
    stream.start_daily_cost_stream(spark, str(src), table, ck).awaitTermination()
    publish(2)
    stream.start_daily_cost_stream(spark, str(src), table, ck).awaitTermination()
    got = sorted((tuple(r) for r in stream.read_daily_costs(spark, table).collect()), key=repr)
    want = sorted((tuple(r) for r in stream.daily_totals(raw_billing(spark, rows + late))
                   .select(*stream.KEYS, "cost", "rows").collect()), key=repr)
    assert got == want
    assert (dt.date(2025, 12, 1), "000000000001", "A", Decimal("101.0000000000"), 2) in got


def test_catalog_tables_read_like_folders(spark, data_root, scratch):
    from spendlens.plans import jobs
    d = str(data_root / "sf0.001")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS spendlens_test LOCATION '{scratch}/db'")
    for name in ("billing", "carbon"):
        spark.read.parquet(f"{d}/{name}.parquet").createOrReplaceTempView(f"_src_{name}")
        spark.sql(f"DROP TABLE IF EXISTS spendlens_test.{name}")
        spark.sql(f"CREATE TABLE spendlens_test.{name} USING parquet LOCATION '{scratch}/{name}' "
                  f"AS SELECT * FROM _src_{name}")
    try:
        assert jobs.total_cost(spark, "catalog:spendlens_test").collect() == jobs.total_cost(spark, d).collect()
        assert sorted(jobs.carbon_by_region(spark, "catalog:spendlens_test").collect()) == \
            sorted(jobs.carbon_by_region(spark, d).collect())
        assert jobs.carbon_by_region(spark, "catalog:spendlens_missing").count() == 0
    finally:
        spark.sql("DROP DATABASE IF EXISTS spendlens_test CASCADE")


def test_command_line_writes_a_job(spark, data_root, scratch, capsys):
    from spendlens.__main__ import job_names, main
    assert "cost_by_service" in job_names() and "_usage" not in job_names()
    out = f"{scratch}/regions"
    assert main(["top_regions", str(data_root / "sf0.001"), "--set", "k=3", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 3


def test_stream_job_reads_a_folder_of_files(spark, data_root, scratch):
    from spendlens.plans import jobs
    tables = Path(scratch) / "tables"
    spark.read.parquet(str(data_root / "sf0.001" / "billing.parquet")).repartition(3).write.parquet(
        str(tables / "billing.parquet"))
    from_folder = sorted((tuple(r) for r in jobs.daily_cost_stream(spark, str(tables)).collect()), key=repr)
    from_file = sorted((tuple(r) for r in jobs.daily_cost_stream(spark, str(data_root / "sf0.001")).collect()), key=repr)
    assert from_folder == from_file and len(from_file) > 0


def test_command_line_csv_output(spark, data_root, scratch):
    from spendlens.__main__ import main
    out = f"{scratch}/accounts_csv"
    assert main(["label_accounts", str(data_root / "sf0.001"), "--output", out, "--format", "csv"]) == 0
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == ["account_id", "label", "account_type"] and back.count() > 0
