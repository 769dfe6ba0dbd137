"""Validation and execution of ad hoc, read-only Spark SQL queries.

The checks guard against accidents by trusted users. They are not a sandbox: a SELECT can still
read any path that the session can.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tokentrail.functions.columns import quoted

# Keywords that modify data or the session. They are rejected anywhere, even inside literals.
FORBIDDEN_KEYWORDS = (
    "insert",
    "update",
    "delete",
    "drop",
    "alter",
    "create",
    "replace",
    "truncate",
    "attach",
    "detach",
    "pragma",
    "copy",
    "vacuum",
    "shutdown",
)

_QUOTED_OR_COMMENT = re.compile(
    r"""
    `(?P<word>\w+)`
    | (?P<quoted> \br'[^']*' | \br"[^"]*" | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | `[^`]*` )
    | --[^\r\n]* | /\*.*?\*/
    """,
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Constructs that let a Spark SELECT run arbitrary JVM methods or shell commands.
_CODE_EXECUTION_PATTERN = re.compile(
    r"(?i)\b(reflect|try_reflect|java_method)\s*\(|\busing\s*''"
)


class QueryRejectedError(ValueError):
    """The query failed validation and was not run. The message gives the reason."""


def run_select_query(
    query: str, tables: Mapping[str, DataFrame], parameters: Sequence[object] = ()
) -> DataFrame:
    """Run one SELECT over the named tables, or raise :class:`QueryRejectedError` before execution.

    ``parameters`` fill the ``?`` placeholders in order. Spark binds them as values, which
    prevents SQL injection. The table names are scoped to this statement.
    """
    if reason := get_rejection_reason(query):
        raise QueryRejectedError(reason)
    dataframes = {
        f"table_{index}": table for index, table in enumerate(tables.values())
    }
    ctes = ", ".join(
        f"{quoted(name)} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, dataframes, strict=True)
    )
    statement = query.replace("{", "{{").replace("}", "}}")
    spark = dataframes["table_0"].sparkSession
    return spark.sql(
        f"WITH {ctes} {statement}", args=list(parameters) or None, **dataframes
    )


def get_rejection_reason(query: str) -> str | None:
    """Return the reason to reject the query, or None if it is a single read-only SELECT."""
    normalized = _QUOTED_OR_COMMENT.sub(_normalize_sql_token, query).strip()
    if not normalized:
        return "the query is empty"
    if ";" in normalized.removesuffix(";"):
        return "only one statement is allowed"
    if not re.match(r"select\b", normalized, re.IGNORECASE):
        return "the query must start with SELECT"
    if forbidden := sorted(
        set(re.findall(r"\w+", query.lower())).intersection(FORBIDDEN_KEYWORDS)
    ):
        return f"the query holds denied words: {', '.join(forbidden)}"
    if _CODE_EXECUTION_PATTERN.search(normalized):
        return "the query calls code outside SQL"
    return None


def _normalize_sql_token(match: re.Match) -> str:
    """Blank out a literal, strip a comment, or unquote an identifier that needs no quoting."""
    return "''" if match["quoted"] else f" {match['word'] or ''} "
