import os
import subprocess
import sys

# Jobs that write tables; each must find and replace what an earlier process left.
WRITING = ["silver_products", "dim_customers", "fact_sales", "load_bronze", "load_silver", "publish_gold", "warehouse_refresh",
           "incremental_sales_load", "customer_upsert_stream"]

SCRIPT = """
import sys
from goldleaf import jobs
from goldleaf.session import build_session
folder, scratch, names = sys.argv[1], sys.argv[2], sys.argv[3:]
spark = build_session("local[4]", conf={
    "spark.sql.warehouse.dir": scratch + "/warehouse", "spark.checkpoint.dir": scratch + "/state",
    "spark.sql.shuffle.partitions": "4", "spark.ui.showConsoleProgress": "false"})
for name in names:
    df = getattr(jobs, name)(spark, folder)
    kept = [c for c in df.columns if c != "dwh_create_date"]
    print("ROWS", name, df.count(), df.selectExpr(f"sum(cast(crc32(to_json(struct({','.join(kept)}))) as bigint))").first()[0])
"""


def test_writing_jobs_rerun_in_a_new_process(data_dir, tmp_path):
    def run() -> list[str]:
        done = subprocess.run([sys.executable, "-c", SCRIPT, f"{data_dir}/sf0.001", str(tmp_path), *WRITING],
                              capture_output=True, text=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
        assert done.returncode == 0, done.stderr[-3000:]
        return [line for line in done.stdout.splitlines() if line.startswith("ROWS")]

    first = run()
    assert len(first) == len(WRITING)
    assert run() == first
