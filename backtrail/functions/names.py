"""Name normalization and quoting that follow the database servers' rules."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, replace, rtrim, when

_PLAIN_IDENTIFIER = r"\A[A-Za-z_][A-Za-z0-9_]*\z"


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name or path and trim trailing spaces for comparison."""
    return lower(rtrim(name))


def quote_identifier(name: Column) -> Column:
    """Quote a name in square brackets unless it is a plain identifier."""
    bracketed = concat(lit("["), replace(name, lit("]"), lit("]]")), lit("]"))
    return when(name.rlike(_PLAIN_IDENTIFIER), name).otherwise(bracketed)


def quote_string_literal(text: Column) -> Column:
    """Quote text as a SQL string literal, doubling any embedded single quotes."""
    return concat(lit("'"), replace(text, lit("'"), lit("''")), lit("'"))
