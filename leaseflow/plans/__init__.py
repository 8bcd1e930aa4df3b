"""Named queries over a folder of portfolio tables.

Each query is a function of ``(spark, folder)`` that reads the stored tables it
needs and returns a lazy DataFrame. Beside each sits a SQL statement of the
same result over views named after the tables, used to cross-check the Spark
plan on another engine.
"""
