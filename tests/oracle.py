"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

import rally.jobs

TABLES = ("player_overviews", "tournaments", "match_scores", "finals_players", "finals_matches", "listings")
SQL_DIR = Path(rally.jobs.__file__).parent


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_rows(name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql((SQL_DIR / f"{name}.sql").read_text())
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10]
    if isinstance(v, list):
        return [x.asDict() if hasattr(x, "asDict") else x for x in v]
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple(("~" if v is None else (f"{v:.4f}" if isinstance(v, float) else str(v))) for v in row)


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-6, abs_tol: float = 1e-9) -> None:
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (g, w)
            else:
                assert a == b, (g, w)
