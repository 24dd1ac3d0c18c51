"""Short worked examples, one per building block, to copy from when writing a new job.

Each takes a session and a folder of input tables, and answers one small question about them.
"""
