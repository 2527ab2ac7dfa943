"""Order-insensitive comparison of a Spark result with rows computed by DuckDB.

The Spark rows are handed to DuckDB as an Arrow table and both sides are
compared as multisets with ``EXCEPT ALL`` in each direction, so repeated rows
must repeat equally often and doubles must be equal bit for bit.
"""

from __future__ import annotations

import duckdb
from pyspark.sql import DataFrame


def _quoted(columns: list[str]) -> str:
    return ", ".join(f'"{c}"' for c in columns)


def assert_same_rows(con: duckdb.DuckDBPyConnection, actual: DataFrame, expected_sql: str, columns: list[str],
                     label: str = "") -> None:
    table = actual.select(*columns).toArrow()
    con.register("actual_rows", table)
    cols = _quoted(columns)
    con.execute(f"CREATE OR REPLACE TEMP TABLE expected_rows AS SELECT {cols} FROM ({expected_sql})")
    missing_sql = f"SELECT {cols} FROM expected_rows EXCEPT ALL SELECT {cols} FROM actual_rows"
    extra_sql = f"SELECT {cols} FROM actual_rows EXCEPT ALL SELECT {cols} FROM expected_rows"
    missing = con.execute(f"SELECT count(*) FROM ({missing_sql})").fetchall()[0][0]
    extra = con.execute(f"SELECT count(*) FROM ({extra_sql})").fetchall()[0][0]
    if missing or extra:
        expected_n = con.execute("SELECT count(*) FROM expected_rows").fetchall()[0][0]
        sample_m = con.execute(f"{missing_sql} LIMIT 5").fetchall()
        sample_e = con.execute(f"{extra_sql} LIMIT 5").fetchall()
        raise AssertionError(f"{label}: {missing} rows missing, {extra} extra (of {expected_n} expected)\n"
                             f"missing: {sample_m}\nextra: {sample_e}")
