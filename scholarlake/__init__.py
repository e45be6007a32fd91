"""scholarlake: bibliometric analytics on Spark.

Scholarly works are harvested per research concept, landed as raw JSON
snapshot files (bronze), flattened to one row per authorship (silver) and
summarised into marts of yearly trends, leading authors, leading
institutions and top works per topic (gold).  An exploration layer serves
facets, headline figures, growth series, rankings and detail rows for any
filter selection.  Every step is a DataFrame transformation, so Catalyst
plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
