"""Expire old raw data without affecting Silver.

This module does not delete data. It removes the warehouse's dependency on old Bronze and quarantine partitions and
returns their paths so that an authorized user or process can delete them.
"""

from __future__ import annotations

from datetime import timedelta

from lakeconform.plans.loads import Load


def expire_raw_dates(load: Load, keep_days: int) -> list[str]:
    """Expire all but the last ``keep_days`` calendar days, ending at the latest Bronze date rather than today.

    An expired date is never landed, conformed or verified again. If any date due to expire is stale in Silver, this
    raises and nothing expires. Returns the paths of all expired partitions that still exist; account erasures
    continue to apply to them until they are deleted.
    """
    if keep_days < 1:
        raise ValueError("keep_days must be at least 1")
    load.bronze.require_batch_writer()
    retained_dates = load.retained(load.bronze.dates())
    if expiring_dates := [
        day for day in retained_dates if (retained_dates[-1] - day).days >= keep_days
    ]:
        if stale_dates := load.stale_dates(load.bronze.versions(expiring_dates)):
            raise ValueError(
                f"{load.table.name} is not conformed for {', '.join(map(str, stale_dates))}; catch up first"
            )
        load.expire_before(retained_dates[-1] - timedelta(days=keep_days - 1))
    return [
        table.partition(day)
        for table in (load.bronze, load.quarantine)
        for day in sorted({*table.dates()} - {*load.retained(table.dates())})
    ]
