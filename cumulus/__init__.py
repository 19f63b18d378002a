"""Snapshot analytics over cumulative time-series panels, built on Spark DataFrames.

Modules:

* :mod:`cumulus.sources` - readers with declared schemas;
* :mod:`cumulus.functions` - column expressions (rates, month arithmetic, dates);
* :mod:`cumulus.operators` - daily totals, latest and as-of snapshots;
* :mod:`cumulus.plans` - the named reports, batch jobs, data checks and request handling;
* :mod:`cumulus.sinks` - JSON export and daily publication of datasets;
* :mod:`cumulus.streaming` - reports kept current while reports arrive as a stream.
"""

__version__ = "0.1.0"
