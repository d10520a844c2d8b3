"""Contractor analytics over building permits, inspections and a contractor directory.

The package turns raw permit and inspection feeds into measured permits, rolls them up into one feature row per
contractor licence, trains a random forest that predicts how quickly a contractor completes an accessory dwelling
unit (ADU) project, and ranks the contractors who have not built many yet. Stored web pages are turned into the
scraped side tables by Spark jobs. Every step is a DataFrame in, DataFrame out function.
"""

__version__ = "0.1.0"
