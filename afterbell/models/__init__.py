"""Model fitting and searches over the usable trading days produced by `returns.usable_days`.

Spark aggregates the data; NumPy only processes one calendar-bounded series or one bounded summary at a time.
"""
