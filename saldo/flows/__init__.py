"""Graph algorithms on the payment network, with accounts as nodes and postings as edges.

Each iteration is checkpointed to shared storage, which keeps query plans short and limits
recomputation after an executor failure to part of one iteration.
"""
