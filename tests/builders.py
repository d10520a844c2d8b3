"""Small made-up tables with the declared schemas, for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from permit_analytics.sources import tables as T

FINISHED = "Permit Finaled"
DWELLING = "1 or 2 Family Dwelling"


def d(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


def frame(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def permit(permit_id: str, license_no: int | None, permit_type: str = "Bldg-New", issue: str | None = "2018-03-01",
           status_date: str | None = "2018-06-01", status: str = FINISHED, sub_type: str = DWELLING,
           description: str | None = "new house", valuation: float | None = 1000.0, zip_code: str | None = "90001"):
    return dict(permit_id=permit_id, license_no=license_no, permit_type=permit_type, permit_sub_type=sub_type,
                status=status, issue_date=d(issue), status_date=d(status_date), work_description=description,
                valuation=valuation, zip_code=zip_code)


def permits(spark, rows):
    return frame(spark, T.PERMITS, rows)


def descriptions(spark, rows: list[tuple[str, str | None]]):
    return frame(spark, T.FULL_DESCRIPTIONS,
                 [dict(batch_no=0, row_no=i, permit_id=p, full_description=t) for i, (p, t) in enumerate(rows)])


def public(permit_id: str, date: str | None, result: str = "Approved", kind: str | None = "Framing") -> dict:
    return dict(permit_ref=permit_id.replace("-", " "), inspection_date=date, inspection_type=kind,
                inspection_result=result)


def inspections(spark, rows):
    return frame(spark, T.INSPECTIONS, rows)


def requests(spark, rows: list[dict]):
    return frame(spark, T.INSPECTION_REQUESTS, [dict(batch_no=0, row_no=i, **r) for i, r in enumerate(rows)])


def approvals(permit_id: str, first: dt.date, count: int) -> list[dict]:
    """``count`` approved public visits, the first on ``first`` and one a day after it."""
    return [public(permit_id, (first + dt.timedelta(days=i)).strftime("%m/%d/%Y")) for i in range(count)]


def write_tables(folder: str, **frames: DataFrame) -> str:
    for name, df in frames.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
