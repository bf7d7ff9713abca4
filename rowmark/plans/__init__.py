"""Distributed execution strategies: ordered blocks, row numbering, salted joins and checkpoints.

Operators define what to compute and rely on these modules to ensure that no single task processes
an entire table or hot key.
"""
