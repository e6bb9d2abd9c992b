"""alertwise: fraud-alert evaluation as composable Spark DataFrame jobs.

The library measures how precise each fraud alert is over trailing time
windows, estimates the fraud an alert catches beyond existing decisions and
the manual review load it adds, flags alerts worth escalating, turns their
conditions into candidate rules over named features, applies those rules to a
payment feature table and renders report tables.  Every operator takes and
returns DataFrames so that Catalyst plans each stage as one job.
"""

from alertwise.config import AS_OF, RunParams

__all__ = ["AS_OF", "RunParams"]
