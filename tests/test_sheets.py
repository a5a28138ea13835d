"""Tests for ingesting Excel workbooks and raw inbox files."""

import csv
import io

import pytest
from termtrail.queries import streams, uploads, uploads_sql
from termtrail.queries.streams_sql import STREAM_INGEST_UPLOADS
from tests import awkward
from tests.support import assert_same_rows, run_sql, make_workbook, write_table

WORKBOOK_SCHEMA = (
    "workbook_id bigint, path string, arrived_at timestamp_ntz, content binary"
)


def as_workbook(csv_text):
    lines = [
        line for line in (csv_text or "").removeprefix("﻿").splitlines() if line.strip()
    ]
    return make_workbook(
        [
            [field or "NA" if n else field or None for field in row]
            for n, row in enumerate(csv.reader(lines))
        ]
    )


@pytest.fixture
def awkward_workbooks(spark, tmp_path):
    """Convert the edge-case CSV uploads to workbooks and write them as a table."""
    rows = [
        (
            upload_id,
            path.replace("csv", "xlsx").replace("CSV", "XLSX"),
            arrived_at,
            as_workbook(content),
        )
        for upload_id, path, arrived_at, content in awkward.generate_rows("uploads")
    ]
    return write_table(tmp_path, "workbooks", WORKBOOK_SCHEMA, rows)


def test_workbooks_are_validated_and_ingested_like_csv_files(
    spark, awkward_tables, awkward_workbooks
):
    validation_df = uploads.workbook_validation(spark, awkward_workbooks)
    assert_same_rows(
        validation_df, run_sql(uploads_sql.UPLOAD_VALIDATION, awkward_tables)
    )
    ingested_df = uploads.ingest_workbooks(spark, awkward_workbooks).drop("path")
    assert_same_rows(ingested_df, run_sql(uploads_sql.INGEST_UPLOADS, awkward_tables))


def test_workbooks_are_published_like_csv_files(
    spark, awkward_tables, awkward_workbooks
):
    published_df = streams.stream_ingest_workbooks(spark, awkward_workbooks)
    expected_sql = f"""
        SELECT line_no, * EXCLUDE line_no FROM ({uploads_sql.INGEST_UPLOADS})
        WHERE upload_id IN (SELECT upload_id FROM ({STREAM_INGEST_UPLOADS}) WHERE disposition = 'published')"""
    assert not published_df.isEmpty()
    assert_same_rows(published_df.drop("path"), run_sql(expected_sql, awkward_tables))


def test_readable_workbooks_produce_complete_cell_grids(spark, tables):
    cells = uploads.workbook_cells(spark, tables("sf0.01")).toPandas()
    sizes = cells.groupby("workbook_id").agg(
        n=("line_no", "size"),
        lines=("line_no", "max"),
        names=("column_name", "nunique"),
    )
    assert len(sizes) > 50
    assert (sizes.n == sizes.lines * sizes.names).all()
