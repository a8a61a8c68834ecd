"""Delivery-note analytics on Spark.

``bolla`` turns the text of delivery notes (Italian transport documents) into
audited tables: it extracts typed fields from page text, repairs plates and
driver names against a roster, rejects duplicates, quarantines bad pages and
replays them once corrected, adds road distances from lookup tables, audits
document numbering for gaps, and builds monthly overviews and yearly trip
summaries.  Every step is a ``DataFrame -> DataFrame`` function, usable from
batch jobs or from Structured Streaming.
"""

__version__ = "0.1.0"
