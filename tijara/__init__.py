"""tijara: multi-store e-commerce analytics on Apache Spark.

Every operator takes Spark DataFrames of the store tables (order lines,
customers, products, campaigns, carts, uploads, knowledge texts, questions and
chat messages) and returns a DataFrame keyed by ``store_id``.  The modules are:

* ``tijara.sources``   reading and writing store tables, upload files, workbooks
* ``tijara.functions`` shared column expressions, rounding and line pricing
* ``tijara.operators`` KPIs, customers, stock, baskets, forecasts, actions, text
* ``tijara.plans``     jobs that load a table folder and run one operator
* ``tijara.streaming`` incremental loads and continuously updated results
"""

__version__ = "0.1.0"
