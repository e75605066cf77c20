"""breakline: parcel-damage analytics on Spark.

Raw export tables (damage reports, unload volumes, complaint work orders)
are cleaned per business day, summarised per route and sorting center,
turned into damage rates per 100,000 unloaded parcels with day-over-day
change, and published as date-pivoted reports.  Every step is a plain
``DataFrame -> DataFrame`` function so that Catalyst plans the whole chain.

Subpackages:

* ``functions``  -- column expressions (dates, route keys, rounding, names).
* ``operators``  -- DataFrame transforms (cleaning, summaries, rates, reports,
  audits, sketches, ordering).
* ``sources``    -- readers for CSV, Parquet and xlsx exports, and conforming.
* ``sinks``      -- writers for files and layered warehouse tables.
* ``plans``      -- jobs that compose the operators over the raw tables.
* ``streaming``  -- incremental ingest and streaming counts.
"""

__version__ = "0.1.0"
