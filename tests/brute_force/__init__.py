"""Brute-force reference implementations of every job, using loops over lists of dicts.

Nothing here imports the library, so the expected results are independent of the code under test.
"""
