"""pricelens: retail price analytics on Spark.

Turns captured product feeds and crawl files into a common listing table,
cleans and validates it, matches the same product across chains and
computes price dispersion, store price indices, price leadership and
correlation reports, as DataFrame-in, DataFrame-out operators.
"""

from pricelens.config import Params

__all__ = ["Params"]
