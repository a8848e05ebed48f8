"""orderlens: order-fulfilment analytics on Spark.

Raw order-line exports are landed as text (Bronze), typed and de-duplicated
(Silver), modelled as a star schema (Gold) and answered with sales and delivery
queries and measures.  Every operator is a DataFrame-to-DataFrame function built
from Spark's own expressions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
