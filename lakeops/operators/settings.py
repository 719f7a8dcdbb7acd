"""All monitoring settings in one list: the fixed thresholds and targets, and the alert rules in force."""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.operators.alerts import rule_versions_at
from lakeops.operators.health import HealthThresholds
from lakeops.operators.replication import LagThresholds

BACKUP_TARGETS = {"target_rpo_sec": 900, "target_rto_sec": 2700}
RULE_NUMBERS = ("threshold_num", "window_minutes", "cooldown_sec")
RULE_TEXTS = ("code", "metric_source", "severity", "action", "enabled")


def fixed_settings(health: HealthThresholds, lag: LagThresholds, backup: dict[str, float]) -> list[tuple[str, str, float]]:
    """List, name and value of the thresholds and targets; shares are named ``_pct``."""
    shares = ("cpu", "memory", "conn")
    named = {f"{k}_pct" if k.startswith(shares) else k: v for k, v in asdict(health).items()}
    return [(kind, name, float(value)) for kind, values in (("health", named), ("lag", asdict(lag)), ("backup", backup)) for name, value in values.items()]


def settings_in_force(
    control_changes: DataFrame,
    as_of: dt.datetime,
    health: HealthThresholds = HealthThresholds(),
    lag: LagThresholds = LagThresholds(),
    backup: dict[str, float] = BACKUP_TARGETS,
) -> DataFrame:
    """One row per setting at ``as_of``, with its number in ``valor`` or its text in ``texto``. Each alert rule
    gives eight rows from the version that holds then; a setting that it never got has neither."""
    fixed = control_changes.sparkSession.createDataFrame(fixed_settings(health, lag, backup), "lista string, ajuste string, valor double")
    no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    settings = [F.struct(F.lit(n).alias("ajuste"), F.col(n).cast("double").alias("valor"), no_text.alias("texto")) for n in RULE_NUMBERS]
    settings += [F.struct(F.lit(n).alias("ajuste"), no_number.alias("valor"), F.col(n).cast("string").alias("texto")) for n in RULE_TEXTS]
    rules = rule_versions_at(control_changes, as_of).select("rule_id", F.inline(F.array(*settings)))
    return fixed.withColumns({"rule_id": F.lit(None).cast("bigint"), "texto": no_text}).select("lista", "rule_id", "ajuste", "valor", "texto").unionByName(
        rules.select(F.lit("rule").alias("lista"), "rule_id", "ajuste", "valor", "texto")
    )
