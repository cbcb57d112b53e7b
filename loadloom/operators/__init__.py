"""DataFrame operators for any number of keyed time series.

``keys`` lists the non-nullable columns that identify a series. A *slot table* has one row per series and
``slot`` (see :mod:`loadloom.functions.clock`) and may have missing slots unless it is described as dense.
Missing values are NULL, never NaN.

Each task processes a bounded amount of data from any one series. Operators with bounded lookback and
lookahead partition the series into tiles (:mod:`~loadloom.operators.tiles`); those with unbounded
lookback or lookahead partition it into blocks (:mod:`~loadloom.operators.ordered`).
"""
