"""Marketplace analytics on Spark.

Composable DataFrame functions that turn the raw tables of an online
marketplace (orders, items, payments, reviews, customers, sellers, products)
into quality reports, a denormalised order-item master, revenue, delivery and
regional reports, RFM customer segments and a late-delivery risk model.

Layout:

* ``sources``   - declared schemas, table readers and writers, the region map.
* ``functions`` - column expressions shared by all operators.
* ``operators`` - the analytics themselves, DataFrame in, DataFrame out.
* ``plans``     - end-to-end jobs that read a folder of tables and run operators.
* ``streaming`` - incremental versions of two dashboard figures.
"""

__version__ = "0.1.0"
