"""DataFrame -> DataFrame operators of the trip metrics model."""

from velostat.operators.aggregation import distinct_rows, earliest_per_user, mean_duration
from velostat.operators.joins import attach_first_seen, attach_returning_users, unique_registry
from velostat.operators.projection import (
    require_columns,
    seed_retention_flags,
    select_column_set,
    user_activity,
)
from velostat.operators.retention import (
    apply_retention_flags,
    daily_base_rows,
    first_seen_by_filing_day,
    first_seen_from_days,
    retention_hits,
    returning_users,
    rider_days,
)
from velostat.operators.setops import union_user_activity

__all__ = [
    "apply_retention_flags",
    "attach_first_seen",
    "attach_returning_users",
    "daily_base_rows",
    "distinct_rows",
    "earliest_per_user",
    "first_seen_by_filing_day",
    "first_seen_from_days",
    "mean_duration",
    "require_columns",
    "retention_hits",
    "returning_users",
    "rider_days",
    "seed_retention_flags",
    "select_column_set",
    "union_user_activity",
    "unique_registry",
    "user_activity",
]
