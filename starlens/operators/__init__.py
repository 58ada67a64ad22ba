"""DataFrame -> DataFrame operators of the review job.

Each operator is lazy: it only adds to the logical plan, so callers chain
them with ``DataFrame.transform`` and Catalyst optimizes the whole chain.
"""
