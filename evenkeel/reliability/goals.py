"""The platform's service level objectives (SLOs)."""

from dataclasses import dataclass

# Maximum age of a table's latest data before the table is considered stale.
FRESHNESS_SLO_MINUTES = 60.0


@dataclass(frozen=True)
class ServiceLevelObjectives:
    """SLO thresholds. `target_pct` applies to success rate, runtime compliance and daily partition timeliness."""

    target_pct: float = 99.0
    runtime_seconds: float = 2400.0
    repair_minutes: float = 60.0
    ready_by_hour: int = 1


DEFAULT_SLOS = ServiceLevelObjectives()
