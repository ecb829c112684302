"""Runnable jobs over a folder of tables.

Each public function takes ``(spark, folder)``, reads the tables it needs
from ``folder`` and returns a DataFrame.  Jobs that write tables put them in
a fresh folder under the session's checkpoint directory and return what they
wrote, read back.  Where a result can be stated in SQL, the module also holds
that SQL (for DuckDB, over the same tables registered as views), which the
test suite compares with the Spark result.
"""
