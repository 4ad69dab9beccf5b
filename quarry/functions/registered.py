"""Functions registered in a session for use from SQL and ``F.expr``.

* ``mask_code(code)``: keeps the first 2 and last 4 characters of a code and
  replaces each character between with ``*``; codes of 6 or fewer characters
  stay as they are.  A SQL function, so it runs inside generated code.
* ``sum_squares(texts)``: aggregate over the collected values of a group, the sum of
  squares of those that parse as numbers (null when none does).  One call takes
  the lists of many groups at once; callers split hot groups before it and add
  the partial sums.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Functions of this module run inside Python tasks; ship them with the tasks by
# value so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MASK_CODE_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION mask_code(code STRING) RETURNS STRING
RETURN CASE WHEN char_length(code) <= 6 THEN code
            ELSE concat(left(code, 2), repeat('*', char_length(code) - 6), right(code, 4)) END
"""


def sum_of_squares(lists: pd.Series) -> pd.Series:
    numbers = pd.to_numeric(lists.explode(), errors="coerce").astype("float64")
    return (numbers * numbers).groupby(level=0).sum(min_count=1)


def register(spark: SparkSession) -> None:
    """Register ``mask_code`` and ``sum_squares`` in ``spark``."""
    spark.sql(MASK_CODE_SQL)
    spark.udf.register("sum_squares", F.pandas_udf(sum_of_squares, "double"))
