"""The daily maintenance: cluster silver, compact gold, apply retention to both."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from eventmill.maintenance.files import RETENTION, RetentionReport, apply_retention
from eventmill.maintenance.rewrite import TARGET_FILE_BYTES, cluster, compact
from eventmill.sources.tables import Table

log = logging.getLogger(__name__)


def daily_maintenance(
    silver: Table,
    gold: Table,
    now: datetime | None = None,
    cluster_by: Sequence[str] = ("user_id",),
    target_bytes: int = TARGET_FILE_BYTES,
    retention: timedelta = RETENTION,
) -> dict[str, RetentionReport]:
    """Cluster silver, compact gold, apply retention and return a retention report per table.

    A failed step aborts the remaining steps. Streams and readers can keep running throughout.
    ``now`` overrides the current time used to retire and expire files.
    """
    cluster(silver, cluster_by, target_bytes, now)
    compact(gold, target_bytes, now)
    as_of = now or datetime.now(UTC)
    reports = {
        "silver": apply_retention(silver, as_of, retention),
        "gold": apply_retention(gold, as_of, retention),
    }
    for name, report in reports.items():
        level = logging.WARNING if report.files_left else logging.INFO
        message = "%s: deleted %d expired files (%d bytes); %d of earlier runs (%d bytes) are left"
        log.log(level, message, name, *report)
    return reports
