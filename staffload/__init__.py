"""staffload: weekly staff capacity and utilization analytics on Apache Spark.

From a roster of membership spells (with leave) and a table of project
bookings, the package derives each person's working days, compares booked
hours with capacity per reporting week, labels every person-week
``Allocated``, ``Not full Allocated`` or ``IDLE`` and builds headcounts,
lists and data-quality reports.  Every operator is a function from
DataFrames to a DataFrame; nothing is collected to the driver.
"""

from staffload.functions.calendar import Period, ReportWeek

__all__ = ["Period", "ReportWeek"]
