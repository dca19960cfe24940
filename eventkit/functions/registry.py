"""Making the library's functions callable by name from SQL.

Scalar functions whose body is an expression become SQL functions, which
Catalyst inlines into the plan (no Python at run time).  Temporary ones live
for the session; permanent ones are stored in the catalog's current
database.  A table function (word splitting) is registered as a Python UDTF.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from eventkit.functions.codes import UNKNOWN_LABEL as _UNKNOWN
from eventkit.functions.codes import LEVEL_LABELS as _LABELS

SQL_FUNCTIONS = {
    # Star code as text -> level label; other codes and null -> the unknown label.
    "status_label": ("code STRING", "STRING",
                     "CASE code " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in _LABELS.items())
                     + f" ELSE '{_UNKNOWN}' END"),
    # Remainder with the sign of the dividend (Java %), never raising.
    "java_mod": ("a BIGINT, b BIGINT", "BIGINT", "CASE WHEN b = 0 THEN NULL ELSE a % b END"),
    # Sum divided by count, truncated toward zero, 0 for no values.
    "truncating_avg": ("total BIGINT, n BIGINT", "BIGINT",
                       "CASE WHEN n = 0 THEN 0 ELSE total DIV n END"),
}


def register_functions(spark: SparkSession, temporary: bool = True) -> list[str]:
    """Register the SQL functions (and the ``split_words`` table function); returns names."""
    kind = "TEMPORARY FUNCTION" if temporary else "FUNCTION"
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE {kind} {name}({params}) RETURNS {returns} RETURN {body}")
    spark.udtf.register("split_words", _split_words_udtf())
    return [*SQL_FUNCTIONS, "split_words"]


def _split_words_udtf():
    from pyspark.sql.functions import udtf

    @udtf(returnType="word: string, length: int")
    class SplitWords:
        """Lateral table function: the pieces of a text split at a regex, with UTF-16 length."""

        def eval(self, text: str, sep: str):
            import re
            if text is None:
                return
            parts = re.split(sep, text)
            if len(parts) > 1:
                while parts and parts[-1] == "":
                    parts.pop()
            for p in parts:
                yield p, len(p.encode("utf-16-le")) // 2

    return SplitWords
