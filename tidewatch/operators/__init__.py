"""Generic DataFrame operators, independent of any particular feed.

They share three column names: ``ts_ms`` is the event time in epoch milliseconds, ``seq`` the
unique arrival order, and ``window_end_ms`` the exclusive end of a window.
"""
