"""Declared schemas of the input tables and a loader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "instruments": "symbol string, base_asset string, quote_asset string, status string, "
    "tick_size double, listed_ms bigint",
    "scenarios": "scenario_id bigint, market_volume bigint, "
    "noise array<struct<side:string,u:double,volume:bigint>>",
    "feed_messages": "msg_id bigint, symbol string, seq bigint, recv_ms bigint, data string",
    "replay_files": "file_id bigint, symbol string, path string, body string",
    "matrix_lines": "line_id bigint, file_name string, line_no int, text string",
    "order_actions": "action_id bigint, symbol string, seq bigint, action string, order_id bigint, "
    "side string, price double, volume bigint, ts_ms bigint, account string",
    "executions": "trade_id bigint, symbol string, buyer string, seller string, price double, "
    "volume bigint, trade_time timestamp",
    "training_rows": "row_id bigint, file_name string, spread string, bid_vol string, "
    "ask_vol string, imbalance string, cancel_rate string, label string",
    "status_reports": "report_id bigint, component string, status string, ts double, details string",
    "detection_archive": "entry_id bigint, stored_at double, member string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared columns, in declared order."""
    df = spark.read.parquet(table_path(data_dir, name))
    cols = [c.strip().split(" ")[0] for c in _split_top(SCHEMAS[name])]
    return df.select(*cols)


def _split_top(schema: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in schema:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur)
    return parts
