"""Shared test helpers: DuckDB views over the raw tables and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ("id_lines", "status_lookups", "score_lookups", "export_lines")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return normalise(con.execute(sql).fetchall())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    return f"only left {sorted(sa - sb, key=str)[:limit]} only right {sorted(sb - sa, key=str)[:limit]}"


def write_line_files(lines_df, text_col: str, folder: str) -> None:
    """Write each source_file's lines (in line_no order) as a text file; test data only."""
    os.makedirs(folder, exist_ok=True)
    files: dict = {}
    for r in lines_df.orderBy("source_file", "line_no").collect():
        files.setdefault(r["source_file"], []).append(r[text_col])
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
