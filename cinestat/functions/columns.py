"""The cleaning rules as Spark SQL expressions.

Each builder takes column names (or expression text) and returns SQL
expression text, used with ``selectExpr`` for a whole projection or with
``F.expr`` for one column.  The text is parsed on the JVM in one call,
instead of one driver round trip per function, and stays inside whole-stage
code generation.  No rule raises on bad data, whatever the ANSI setting.
"""

from __future__ import annotations

from collections.abc import Iterable

from cinestat.schema import NAME_SEPARATOR


def literal(text: str) -> str:
    """``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A column name or dotted path, each part quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def joined_names(col: str, sep: str = NAME_SEPARATOR) -> str:
    """The ``name`` of each element, in order, joined by ``sep``.

    Null names are skipped, an empty list gives '' and a null list stays null.
    """
    return f"array_join({ident(col)}.name, {literal(sep)})"


def release_date(col: str) -> str:
    """'YYYY-MM-DD', 'YYYY-MM' or 'YYYY' as a date, blanks around it and a time
    of day after it ignored; anything else is null."""
    return f"try_cast({ident(col)} AS DATE)"


def as_double(col: str) -> str:
    return f"try_cast({ident(col)} AS DOUBLE)"


def double_of(expr: str) -> str:
    return f"try_cast({expr} AS DOUBLE)"


def as_bigint(col: str) -> str:
    return f"try_cast({ident(col)} AS BIGINT)"


def zero_as_null(expr: str) -> str:
    return f"nullif({expr}, 0)"


def millions(expr: str) -> str:
    return f"CAST({expr} AS DOUBLE) / 1000000.0"


def null_if_placeholder(col: str, placeholders: Iterable[str]) -> str:
    c = ident(col)
    return f"CASE WHEN {c} IN ({', '.join(literal(p) for p in placeholders)}) THEN NULL ELSE {c} END"


def rating_if_voted(rating: str, count: str) -> str:
    """The rating, or null when the film has no votes; an unknown count keeps it."""
    return f"CASE WHEN {count} = 0 THEN CAST(NULL AS DOUBLE) ELSE {rating} END"


def member_names(members: str) -> str:
    """Names of the members of a credits list, in order, repeats kept."""
    return f"{ident(members)}.name"


def first_name_with_job(crew: str, job: str) -> str:
    """Name of the first crew entry whose job is exactly ``job``, else null.

    Written with field projections instead of a lambda so that Parquet reads
    only the crew's ``name`` and ``job`` leaves.
    """
    c = ident(crew)
    return f"get({c}.name, CAST(array_position({c}.job, {literal(job)}) - 1 AS INT))"


def entry_count(members: str) -> str:
    """Number of entries of a list of structs, counted on its ``job`` leaf so
    that only that leaf is read."""
    return f"array_size({ident(members)}.job)"


def collection_label(col: str, franchise: str, standalone: str) -> str:
    return f"CASE WHEN {ident(col)} IS NOT NULL THEN {literal(franchise)} ELSE {literal(standalone)} END"


def profit(revenue: str, budget: str) -> str:
    return f"{ident(revenue)} - {ident(budget)}"


def gross_multiple(revenue: str, budget: str) -> str:
    """Revenue over budget, only for a positive budget."""
    return f"CASE WHEN {ident(budget)} > 0 THEN {ident(revenue)} / {ident(budget)} END"
