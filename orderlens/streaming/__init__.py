"""Streaming versions of the analyses: results kept current while rows arrive.

Each job reads new files of a table as a Structured Streaming source, keeps its state in
Spark's checkpointed state store or in tables under a state folder, and after every
micro-batch updates its result. A job stopped at any point resumes from its
checkpoint without losing or double-counting rows; once every row has arrived, the result
equals the batch analysis of the same name.
"""
