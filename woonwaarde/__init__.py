"""woonwaarde: property-valuation data work as Spark DataFrame operators.

The package lands and loads public register data, cleans it into staged
views, keeps the newest row per key, joins the feature table, adds location
features from map data, checks data quality, trains and explains boosted-tree
price models, values whole tables of requests and ingests a stream of sales.

Every operator takes and returns DataFrames; nothing collects input rows to
the Spark driver.
"""

__all__ = ["config", "schemas"]
