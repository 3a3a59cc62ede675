"""crashlens: cleaning, curation, loading and reporting of traffic-crash records on Spark.

Raw crash records arrive as a bulk CSV export and as pages of a JSON feed.
The library types and validates them, curates both into one 38-column table,
loads the feed incrementally behind a date cursor or as a restartable stream,
and answers where, when and how badly crashes happen with DataFrame reports.
"""

__version__ = "0.1.0"
