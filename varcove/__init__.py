"""varcove: VCF variant calls into queryable Spark tables.

The package turns VCF text (one row per line, or raw plain/gzip files) into a
long attribute table and a wide one-row-per-site table, conforms wide rows to a
fixed multi-sample cohort schema, maintains that cohort as a Parquet table
partitioned by sample id (load new samples once, delete, reload, replace), and
reports on the cohort. All work is expressed with DataFrame / Spark SQL
operations so Catalyst plans it and it runs distributed.
"""

from varcove.schema import COHORT_COLUMNS, COHORT_KEYS, SITE_COLUMNS

__all__ = ["COHORT_COLUMNS", "COHORT_KEYS", "SITE_COLUMNS"]
