"""Audit of the operations tables against their declared keys, checks, enums and references.

Each rule yields the ids of the rows that break it as (tabla, regla, id), with regla named
'column:kind'. A null check result or a null foreign key passes, as in SQL constraints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Allowed values of the enumerated columns, per table.
ENUMS = {
    "db_connections": {"motor": ["ORACLE", "SQL_SERVER", "POSTGRESQL"], "status": ["ACTIVE", "INACTIVE", "ERROR"]},
    "tx_log": {"operacion": ["INSERT", "UPDATE", "DELETE", "SELECT"], "lock_type": ["SHARED", "EXCLUSIVE", "DEADLOCK", "TIMEOUT"]},
    "backup_history": {"kind": ["FULL", "DIFF", "INC"]},
    "alert_log": {"severity": ["WARNING", "CRITICAL"], "status": ["OPEN", "ACKNOWLEDGED", "RESOLVED"]},
}

# Row checks: (table, column named in the rule, predicate that must not be false).
CHECKS = [
    ("tx_log", "fin", F.col("fin") >= F.col("inicio")),
    ("tx_log", "wait_time", F.col("wait_time") >= 0),
]

# Foreign keys: (table, column, referenced table).
REFERENCES = [
    ("query_log", "db_id", "db_connections"),
    ("query_fixes", "query_log_id", "query_log"),
    ("tx_log", "db_id", "db_connections"),
    ("deadlock_events", "db_id", "db_connections"),
    ("deadlock_events", "tx_log_id", "tx_log"),
    ("backup_history", "db_id", "db_connections"),
    ("alert_log", "db_id", "db_connections"),
]


def _hits(df: DataFrame, table: str, rule: str, bad: Column) -> DataFrame:
    return df.filter(F.coalesce(bad, F.lit(False))).select(
        F.lit(table).alias("tabla"), F.lit(rule).alias("regla"), F.col("id").cast("bigint").alias("id")
    )


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    out: list[DataFrame] = []
    for name, df in tables.items():
        out.append(_hits(df, name, "id:not_null", F.col("id").isNull()))
        dup = df.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
        out.append(dup.select(F.lit(name).alias("tabla"), F.lit("id:unique").alias("regla"), F.col("id").cast("bigint")))
        for column, allowed in ENUMS.get(name, {}).items():
            out.append(_hits(df, name, f"{column}:enum", ~F.col(column).isin(*allowed)))
    for name, column, predicate in CHECKS:
        if name in tables:
            out.append(_hits(tables[name], name, f"{column}:check", ~predicate))
    for name, column, parent in REFERENCES:
        if name in tables and parent in tables:
            keys = tables[parent].select(F.col("id").alias(column)).distinct()
            orphans = tables[name].filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
            out.append(orphans.select(F.lit(name).alias("tabla"), F.lit(f"{column}:fk").alias("regla"), F.col("id").cast("bigint")))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result.distinct()
