"""buzzwatch: brand and product mention monitoring on Spark.

Statuses from a social-media feed are filtered by language, matched against
brand terms and a product catalog, counted per time tick, turned into running
means and increase rates, and compared with alert rules.  Every step is a
``DataFrame -> DataFrame`` function so that the same logic serves batch
backfills (``buzzwatch.plans``) and Structured Streaming jobs
(``buzzwatch.streaming``).
"""

__version__ = "0.1.0"
