"""Ready-made queries: each is a function of a session and a warehouse folder, run with the values in `defaults`.

Those that write do so to a new folder inside the cluster's shared folder. Where SQL can state a result, the constant
that follows the function does so for DuckDB, in the plainest way rather than a scalable one. The tests compare the two.
"""
