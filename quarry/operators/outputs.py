"""Writing several independent reports of one job.

Side reports of a profiling or ETL job do not depend on each other, so their
Spark jobs are submitted from a small driver-side thread pool and run side by
side on the cluster instead of one after another.  Each report is written as
Parquet to ``<root>/<name>``, replacing earlier output.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def write_reports(reports: dict[str, DataFrame], root: str, max_parallel: int = 8) -> dict[str, str]:
    """Write every report concurrently; returns the folder of each.  Errors are raised."""
    base = root.rstrip("/")
    paths = {name: f"{base}/{name}" for name in reports}
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(reports)))) as pool:
        futures = [pool.submit(df.write.mode("overwrite").parquet, paths[name])
                   for name, df in reports.items()]
        for f in futures:
            f.result()
    return paths
