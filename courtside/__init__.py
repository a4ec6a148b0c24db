"""courtside: basketball season statistics on Spark.

The library cleans delivered season-total lines, derives rate and efficiency
metrics, picks a representative season per player, groups players into playing
styles with k-means and produces leaderboards, distributions, correlations,
cluster profiles, warehouse tables and a text report.  Every data step is a
Spark DataFrame transformation; only model-sized values (centroids, a handful
of scalars) ever reach the driver.
"""

__version__ = "0.1.0"
