"""Extract job: copies the operational database into a directory of source tables."""

from slabhouse.jobs.steps import JobReport
from slabhouse.sources.database import Database
from slabhouse.sources.tables import SourceTables


def extract_tables(database: Database, target: SourceTables) -> JobReport:
    """Copy each table with a configured SQL statement to Parquet. A failure is reported and doesn't stop the others.

    Downstream loads can then rescan the Parquet files, so the database is read once and is unaffected by
    their task retries. Tables that already exist in the target directory are never overwritten.
    """
    report = JobReport()
    for name in database.statements:
        with report.tolerating(name):
            database.read(target.spark, name).write.parquet(target.path_of(name))
            report.counts[f"{name} rows"] = target.spark.read.parquet(
                target.path_of(name)
            ).count()
    return report
