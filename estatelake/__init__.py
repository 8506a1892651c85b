"""estatelake: a Spark-native lake for house-listing data.

Listing messages are archived raw into a bronze table, cleaned and deduplicated
incrementally into silver and fact tables, summarised into market marts, served
to reports from a speed layer and a batch layer, used to train and version a
price model, and valued in bulk.  Every step is a DataFrame -> DataFrame
function; the jobs in :mod:`estatelake.plans` chain them and write the results.
"""

__version__ = "0.1.0"
