"""quaystar: lost-property analytics on Spark.

Raw railway lost-property records (station registry, loss reports, found-item
reports and daily county temperatures) are typed, checked and repaired, built
into a Parquet star schema, and queried for rankings, rates, estimates, models
and streams. Every step is a lazy DataFrame plan run by Spark.
"""

__version__ = "0.1.0"
