"""DataFrame -> DataFrame building blocks.

Column names are parameters with the export's names as defaults, and every operator keeps its
input's column order, addressing columns by name.
"""
