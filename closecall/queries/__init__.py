"""Every job and report as a function of a session and a data folder, returning a DataFrame.

The data folder is only read. A query that writes tables does so in a fresh warehouse inside the
session's shared folder and returns what it reads back from there.

Beside each module, ``<module>_sql`` states the same results in plain DuckDB SQL over the input
tables. The tests hold the two against each other.
"""

import datetime as dt

# The night that queries report on unless they are given another.
RUN_TIME = dt.datetime(2025, 9, 30, 22)

# The symbol that queries about one symbol report on unless they are given another.
SYMBOL = "QZVX"
