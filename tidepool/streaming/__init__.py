"""Streaming forms of the operators (Structured Streaming).

Keyed state uses ``applyInPandasWithState``; order across keys uses
``foreachBatch`` with state carried from one micro-batch to the next in
files named by batch id, so a replayed batch reads the same state and
rewrites the same output.
"""
