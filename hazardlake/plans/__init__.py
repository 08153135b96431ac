"""Business logic for each mart and report, expressed as DataFrame transformations.

Plans do not read paths or write tables, so they work equally on stored tables, freshly parsed
responses and micro-batches. Broadcasts are never unconditional: a join side is broadcast only when
Spark's size estimate or a row count shows it is small, and is shuffled otherwise.
"""
