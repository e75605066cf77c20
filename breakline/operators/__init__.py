"""DataFrame transforms: each takes DataFrames and returns a DataFrame.

``clean`` (day filters, labels, route keys), ``summary`` (daily counts),
``rates`` (the volume join, rates, change), ``reports`` (period totals, long
and pivoted reports), ``ordering`` (positions without a global window),
``audits``, ``complaints``, ``ranking`` and ``sketches``.
"""
