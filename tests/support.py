"""Helpers for building small tables and comparing results."""

import importlib.util
import io
import math
import zipfile
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.conf import RuntimeConfig
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termtrail.session import BROADCAST_BYTES, SEGMENT_ROWS, SMALL_TABLE_ROWS

# Force tiny inputs onto the large-table code paths: histories are segmented and small-table optimizations are skipped.
LARGE_TABLE_CONF = {
    SEGMENT_ROWS.key: 3,
    SMALL_TABLE_ROWS.key: 2,
    BROADCAST_BYTES.key: 0,
}

RAW_SCHEMA = (
    "record_id bigint, id string, periodo string, programa string, "
    "promedio double, promedio_acumulado double, estado string"
)
CHECKPOINT_SCHEMA = (
    "row_id bigint, path string, id string, periodo bigint, programa string, ppp double, ppa double, "
    "estado_original string, automata_estado_math string"
)


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings within a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def as_if_on_a_cluster(
    spark, checkpoint_folder, master="spark://head:7077", context_folder=None
):
    """Mock the session's cluster master URL and checkpoint directory (which may be None) within a ``with`` block.

    ``context_folder`` simulates a different directory set through ``setCheckpointDir``.
    """
    original_get = RuntimeConfig.get

    def mock_get(conf, key, *default):
        return (
            checkpoint_folder
            if key == "spark.checkpoint.dir"
            else original_get(conf, key, *default)
        )

    with (
        patch.multiple(
            spark.sparkContext,
            master=master,
            getCheckpointDir=lambda: context_folder or checkpoint_folder,
        ),
        patch.object(RuntimeConfig, "get", mock_get),
    ):
        yield


def make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(spark, schema, rows):
    """Create a DataFrame from tuples, with several partitions to mimic a stored table."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema).repartition(3)


def write_table(data_dir, name, schema, rows):
    """Write tuples to the Parquet table ``name`` and return ``data_dir`` as a string to pass to a query."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def get_sql_definition(query):
    """Return a query's reference SQL, or None if its result cannot be expressed in SQL."""
    if importlib.util.find_spec(f"{query.__module__}_sql") is None:
        return None
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(sql, data_dir):
    """Run SQL in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(result):
    """Return the rows of a DataFrame, Arrow table or list as sorted tuples, converting nested values too."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return sorted(map(_plain, result), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order. Doubles are compared with a tolerance, as summation order may vary."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(spark, query, data_dir):
    """Assert that a query's column names and rows match those of its reference SQL."""
    actual = query(spark, data_dir)
    expected = run_sql(get_sql_definition(query), data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def make_workbook(
    rows=(), *, sheet_data=None, shared=None, target="worksheets/sheet7.xml"
):
    """Return XLSX bytes with ``rows``, or the XML ``sheet_data``, in the first sheet, followed by a dummy sheet."""

    def render_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    if sheet_data is None:
        xml_rows = (
            "".join(
                render_cell(f"{chr(65 + i)}{n}", value) for i, value in enumerate(row)
            )
            for n, row in enumerate(rows, 1)
        )
        sheet_data = "".join(f"<row>{xml_row}</row>" for xml_row in xml_rows)
    relationships = f'<Relationship Id="b" Target="worksheets/sheet1.xml"/><Relationship Id="a" Target="{target}"/>'
    parts = {
        "xl/workbook.xml": '<workbook xmlns:r="urn:r"><sheets><sheet r:id="a"/><sheet r:id="b"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "xl/worksheets/sheet1.xml": f"<worksheet><sheetData><row>{render_cell('A1', 'decoy')}</row></sheetData></worksheet>",
        "xl/worksheets/sheet7.xml": f'<worksheet xmlns="urn:s"><sheetData>{sheet_data}</sheetData></worksheet>',
    }
    if shared:
        parts["xl/sharedStrings.xml"] = f"<sst>{shared}</sst>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float | tuple)], repr(
        row
    )


def _close(got, wanted):
    if got == wanted:
        return True
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return False
