"""starlens: review analytics on Spark.

Raw product reviews go in; cleaned reviews, sentiment scores, product and
parent-company trust scores, published tables and reports come out. Every
step is a DataFrame -> DataFrame function built from Spark's own operators,
so Catalyst plans, prunes and pushes down across the whole chain and the
work scales out with the cluster.
"""

__version__ = "0.1.0"
