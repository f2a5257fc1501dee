"""Structured Streaming jobs over the citation and paper export streams.

Each job keeps its running result in a keyed table that readers can query while the stream
runs (see ``changelog``), and restarts from its checkpoint without losing or double counting
rows.
"""
