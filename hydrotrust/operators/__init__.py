"""DataFrame → DataFrame operators of the integrity index.

Operators compose with ``DataFrame.transform``; each keeps its work in built-in
Spark expressions, joins and aggregates so that Catalyst can prune, push down
and fuse them.
"""
