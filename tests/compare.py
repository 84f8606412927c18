"""Order-free comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["raw_posts", "topic_tags", "staging_posts", "product_posts", "labelled_corpus",
          "training_examples", "model_versions", "eval_scores", "predict_requests", "scoring_log",
          "documents"]


def duck_rows(sql: str, root: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_rows, duck: list[tuple]) -> None:
    a, b = normalized(spark_rows), normalized(duck)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
