"""Default parameters of the runnable jobs.

The jobs in :mod:`sigaudit.plans` take ``(spark, data_dir)`` so they can be
scheduled without arguments; each report's period, reference time and
thresholds come from here.  Callers who need other values call the operator
functions directly.
"""

# Reporting period (inclusive signing dates): the first quarter of 2024.
REPORT_START = "2024-01-01"
REPORT_END = "2024-03-31"

# Reference time for churn, validity and cleaning, as WIB wall-clock time.
AS_OF_WIB = "2024-07-01 00:00:00"

# Reference instant (UTC) for retention and asset naming.
AS_OF_UTC = "2024-04-01 00:00:00"

CHURN_DAYS = 7
ALERT_THRESHOLD = 10
LOYALTY_MIN_ACTIVITY = 3
TOP_ISSUERS_K = 5
PREVIEW_N = 5
PAGE = 2
PAGE_SIZE = 25
EXPIRING_DAYS = 999
RETENTION_SECONDS = 3600

# The company that runs the file-path loader (every signature it loads is
# booked to this tenant).
TENANT_NAME = "Primary Tenant"
