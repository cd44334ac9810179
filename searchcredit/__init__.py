"""Search-engine keyword revenue attribution on Spark.

Reads web hit logs, removes repeated hits, extracts search referrals, credits
each purchase to the visitor's search touch and reports revenue per search
engine and keyword, as batch jobs or as a file-arrival stream.
"""

__version__ = "0.1.0"
