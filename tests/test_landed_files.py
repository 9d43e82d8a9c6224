"""Landed files that are read in many splits, and versions of the cleaned tables."""

import os
import re

import pytest

from goldleaf.plans import loads, versions
from goldleaf.settings import Layers
from goldleaf.sources import create_layers, read_landed_files, table_scan
from goldleaf.sources.raw import RawTables
from tests.fixtures import TABLES, write_extracts


def test_lines_are_numbered_over_splits(spark, tmp_path):
    # Made-up files: long and short lines, blank ones, carriage returns, with and without a last line feed.
    files = {"batch 1/source_crm/cust_info.csv": "".join(f"{i},K{i},{'x' * (i % 90)},\r\n" if i % 7 else "\n" for i in range(3000)),
             "batch 2/source_crm/cust_info.csv": "only a header", "LOC_A101.csv": "cid,cntry\nA\rB,DE\n\n", "notes.txt": "no"}
    for name, text in files.items():
        os.makedirs(tmp_path / "landing" / os.path.dirname(name), exist_ok=True)
        (tmp_path / "landing" / name).write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    spark.conf.set("spark.sql.files.openCostInBytes", "100")
    try:
        found = sorted(map(tuple, read_landed_files(spark, str(tmp_path / "landing")).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert found == sorted((name, i, line) for name, text in files.items() if name.endswith(".csv")
                           for i, line in enumerate(text.removesuffix("\n").split("\n"), 1))


def test_loaded_rows_name_their_lines(spark, tmp_path):
    layers = Layers("bronze_f", "silver_f", "gold_f")
    os.makedirs(tmp_path / "in/a")
    (tmp_path / "in/a/prd_info.csv").write_text("header\n007,AB-CD-X, Bell , 05,R,2020-01-01,2020-01-02 03:04:05\n\nx,,,,,,\n1,,,,,,\n")
    found = [tuple(r) for r in loads.load_csv_files(spark, str(tmp_path / "in"), layers).collect()]
    assert sorted(found) == [
        ("crm_prd_info", "a/prd_info.csv", 2, ["7", "AB-CD-X", " Bell ", "5", "R", "2020-01-01 00:00:00", "2020-01-02 03:04:05"]),
        ("crm_prd_info", "a/prd_info.csv", 5, ["1", None, None, None, None, None, None])]
    assert table_scan(spark, "bronze_f.crm_prd_info").count() == 2
    assert table_scan(spark, "bronze_f.load_rejects").first().line_no == 4


def test_versions_count_changes_and_survive_failures(spark, scratch):
    layers = create_layers(spark, Layers("bronze_v", "silver_v", "gold_v"), reset=True)
    refresh = lambda tables, name: versions.refresh_version(
        spark, RawTables(spark, write_extracts(spark, f"{scratch}/{name}", tables)), layers=layers)
    assert refresh(TABLES, "v1") == 1
    lines = TABLES["crm_sales_details"]
    reader = versions.version_table(spark, "crm_sales_details", 1, layers)
    changed = {**TABLES, "crm_sales_details": lines[1:] + lines[-1:] * 2}
    assert refresh(changed, "v2") == 2
    # Made-up location that is wider than 50 characters, in the fifth table to be written.
    with pytest.raises(Exception, match="too long"):
        refresh({**TABLES, "crm_sales_details": [], "erp_loc_a101": [("K" * 60, "DE")]}, "v3")
    assert reader.count() == len(lines)
    assert table_scan(spark, "silver_v.crm_sales_details").count() == len(lines) + 1
    found = {(r.version, r.table_name): (r.row_count, r.rows_added, r.rows_removed)
             for v in (1, 2) for r in versions.version_changes(spark, v, layers).collect()}
    assert found[1, "crm_sales_details"] == (10, 10, 0) and found[2, "crm_sales_details"] == (11, 2, 1)
    assert found[2, "crm_prd_info"] == (7, 0, 0) and len(found) == 12


def test_version_changes_move_hashes_only(spark, scratch):
    layers = create_layers(spark, Layers("bronze_h", "silver_h", "gold_h"), reset=True)
    for name, place in (("h1", [("A", None), (None, "A")]), ("h2", [(None, "A"), (None, "A"), (None, None)])):
        tables = {**TABLES, "erp_px_cat_g1v2": [(*row, None, None) for row in place]}
        versions.refresh_version(spark, RawTables(spark, write_extracts(spark, f"{scratch}/{name}", tables)), layers=layers)
    first, second = (versions.version_changes(spark, v, layers) for v in (1, 2))
    found = {r.table_name: (r.row_count, r.rows_added, r.rows_removed) for r in second.collect()}
    assert found["erp_px_cat_g1v2"] == (3, 2, 1)  # a value in another column makes another row
    keys = [re.findall(r"hashpartitioning\((\w+?)(?:#\d+L?)?, (\w+?)(?:#\d+L?)?,", df._jdf.queryExecution().executedPlan().toString())
            for df in (first, second)]
    assert not keys[0] and set(keys[1]) == {("hash_1", "hash_2")}
