"""tillroll: retail analytics on Apache Spark.

Loads and validates a supermarket chain's star schema (customers, product
categories, products, complaints and a fact table of sales) and computes its
reports -- customer rankings, spend and age segments, inventory ageing,
category demand, complaint resolution, weekly trends and customer notices --
as lazy DataFrame plans that Catalyst optimises and Spark runs in parallel.
"""

from tillroll.sources.tables import RetailTables

__all__ = ["RetailTables"]
__version__ = "0.1.0"
