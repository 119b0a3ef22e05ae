"""Default timestamps and locations for jobs.

Jobs do not read the wall clock by default, so reruns are deterministic. Every job that depends on one of
these values takes it as an argument; the CLI passes the current time as ``clock``.
"""

from datetime import datetime

# Load timestamp assigned to extracted rows.
EXTRACT_TIME = datetime(2026, 1, 27, 2)

# As-of time for age and freshness reports.
REPORT_TIME = datetime(2026, 1, 15, 12)

# Cutoff between historical and new data. Earlier data is the baseline for incremental jobs and trains the models.
PERIOD_START = datetime(2026, 1, 1)

# Base URL of the landing zone, as used in ledger entries and manifests.
LAKE_URL = "s3://lake.example/"
