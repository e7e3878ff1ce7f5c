"""File audits over the lake's file listing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators import files
from saleslake.operators.marts import MARTS
from saleslake.operators.quality import QualityError
from saleslake.sources.tables import Sources


def audit_dataset_files(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Audit every dataset folder in the listing: parts, none empty, a marker.

    ``strict`` stops the job if any folder is not 'ok'.
    """
    report = files.audit(Sources(spark, source_dir).lake_files)
    if strict and (bad := report.where("verdict != 'ok'").groupBy("verdict").count().collect()):
        raise QualityError("the file audit failed: " + ", ".join(f"{r['count']} folders {r.verdict}" for r in bad))
    return report


AUDIT_DATASET_FILES_SQL = """
WITH f AS (SELECT DISTINCT dataset, file_path, file_name, size_bytes FROM lake_files),
d AS (SELECT * FROM f WHERE file_path = dataset || '/' || file_name),
p AS (SELECT dataset, count(DISTINCT file_path) AS parts,
             count(DISTINCT CASE WHEN size_bytes = 0 THEN file_path END) AS zero_byte_parts
      FROM d WHERE starts_with(file_name, 'part-') AND ends_with(file_name, '.parquet') GROUP BY dataset),
s AS (SELECT DISTINCT dataset FROM d WHERE file_name = '_SUCCESS'),
a AS (
  SELECT x.dataset, coalesce(p.parts, 0)::BIGINT AS parts,
         coalesce(p.zero_byte_parts, 0)::BIGINT AS zero_byte_parts,
         s.dataset IS NOT NULL AS has_success
  FROM (SELECT DISTINCT dataset FROM lake_files) x
  LEFT JOIN p ON x.dataset = p.dataset LEFT JOIN s ON x.dataset = s.dataset)
SELECT dataset, parts, zero_byte_parts, has_success,
       CASE WHEN parts = 0 THEN 'no_parts' WHEN zero_byte_parts > 0 THEN 'zero_byte_part'
            WHEN NOT has_success THEN 'no_success' ELSE 'ok' END AS verdict
FROM a
"""


def dataset_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The files a scan of each dataset folder reads."""
    return files.scanned_files(Sources(spark, source_dir).lake_files)


DATASET_SCAN_SQL = """
SELECT DISTINCT dataset, file_path, size_bytes FROM lake_files
WHERE file_path = dataset || '/' || file_name AND ends_with(file_name, '.parquet')
  AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
"""


def guarded_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per Gold mart, the newest written run that passes the file audit."""
    return files.publish_candidates(Sources(spark, source_dir).lake_files, MARTS)


GUARDED_PUBLISH_SQL = "WITH audit AS (" + AUDIT_DATASET_FILES_SQL + """),
c AS (
  SELECT dataset, max(modified_at) AS latest,
         CASE WHEN contains(dataset, '/gold/sales_by_product/') THEN 'sales_by_product'
              WHEN contains(dataset, '/gold/sales_by_month/') THEN 'sales_by_month'
              WHEN contains(dataset, '/gold/sales_by_country/') THEN 'sales_by_country' END AS mart
  FROM lake_files GROUP BY dataset),
ch AS (
  SELECT mart, dataset, row_number() OVER (PARTITION BY mart ORDER BY latest DESC, dataset DESC) AS rn
  FROM c JOIN audit USING (dataset) WHERE mart IS NOT NULL AND verdict = 'ok'),
r AS (""" + DATASET_SCAN_SQL + """)
SELECT ch.mart, ch.dataset, count(DISTINCT r.file_path)::BIGINT AS parts,
       coalesce(sum(r.size_bytes), 0)::BIGINT AS bytes
FROM ch LEFT JOIN r ON ch.dataset = r.dataset WHERE rn = 1 GROUP BY ch.mart, ch.dataset
"""


def lake_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lake folders that a newer complete run has replaced and that can be removed."""
    return files.replaced_runs(Sources(spark, source_dir).lake_files, keep=("incremental", "sales_batches"))


LAKE_CLEANUP_SQL = "WITH audit AS (" + AUDIT_DATASET_FILES_SQL + """),
f AS (SELECT dataset, file_path, max(size_bytes) AS size, max(modified_at) AS latest
      FROM lake_files WHERE contains(dataset, '/run=') GROUP BY ALL),
d AS (SELECT dataset, split_part(dataset, '/run=', 1) AS series, count(*) AS files,
             sum(size)::BIGINT AS bytes, max(latest) AS latest FROM f GROUP BY ALL)
SELECT dataset, files, bytes FROM d
WHERE NOT ends_with(series, '/incremental') AND NOT ends_with(series, '/sales_batches')
  AND EXISTS (SELECT 1 FROM d n JOIN audit a ON a.dataset = n.dataset AND a.verdict = 'ok'
              WHERE n.series = d.series AND (n.latest, n.dataset) > (d.latest, d.dataset))
"""
