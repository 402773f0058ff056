"""Run DuckDB queries against the corpus tables in a data directory."""

import duckdb

from dealsift.sources.tables import table_path


def fetch_rows(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).fetchall()
