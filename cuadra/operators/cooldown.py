"""Alert cooldown: a breaching sample alerts when the series is quiet, or when the
cooldown has passed since the last alert actually sent; suppressed alerts do not move
the clock, and a healthy sample while alerting sends 'resolved' and clears it.

The state rule is sequential, so it is a plain function over one series' samples in
order, used by the stream. The batch job follows pointers from alert to alert instead.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

COOLDOWN_HOURS = 6

# Alarm limits: the value above the limit breaches (disk_used_pct 85 = free space under 15 %).
ALERT_LIMITS = {
    "archive_age_s": 900.0,
    "wal_pending_mb": 256.0,
    "pg_wal_mb": 4096.0,
    "disk_used_pct": 85.0,
}


def step_series(rows: pd.DataFrame, active: bool, last_alert: int | None, limit: float,
                cooldown_micros: int) -> tuple[list[tuple[int, str, float]], bool, int | None]:
    """Run the state machine over one series' rows (columns ts_us, value, in order).

    Returns the notices (ts_us, kind, value) and the state after the last row.
    """
    out = []
    for t, v in zip(rows["ts_us"].to_numpy(), rows["value"].to_numpy()):
        if v is None or (isinstance(v, float) and np.isnan(v)):
            continue
        if v > limit:
            if not active or last_alert is None or t - last_alert >= cooldown_micros:
                out.append((int(t), "alert", float(v)))
                active, last_alert = True, int(t)
        elif active:
            out.append((int(t), "resolved", float(v)))
            active, last_alert = False, None
    return out, active, last_alert
