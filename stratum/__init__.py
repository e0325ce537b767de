"""stratum: batch analytics on Spark DataFrames.

Mergeable price moments, rankings over delimited tag lists, term-frequency
weighting and document-term matrices, gradient-descent linear regression with
k-fold validation and model persistence, CSV readers for ragged exports, and
streaming/incremental versions of the aggregations.

Every job is expressed with the DataFrame / SQL API so that Catalyst plans it
and the executors do the work; only bounded results (a vocabulary, weight
vectors, per-partition counts) ever reach the Spark driver.
"""

__version__ = "0.1.0"
