"""Building blocks for the DuckDB statements that restate what a report
returns, used to check the Spark plans against an independent engine.

DuckDB reads a number with a plain cast, so the token grammar is spelled
out as a regular expression here (hexadecimal literals are not covered).
"""

def fields(sep: str = ";", column: str = "value") -> str:
    """Fields of a line: split at every ``sep``, trailing empty fields dropped."""
    return f"string_split(rtrim({column}, '{sep}'), '{sep}')"


def number(token: str) -> str:
    """A token read as a number, NULL when it is not one."""
    grammar = (r"[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)"
               r"([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*")
    core = rf"regexp_extract({token}, '^[\x00-\x20]*(.*?)[\x00-\x20]*$', 1)"
    return (f"CASE WHEN regexp_full_match({token}, '{grammar}') "
            f"THEN TRY_CAST(regexp_replace({core}, '[fFdD]$', '') AS DOUBLE) END")


def ieq(column: str, value: str) -> str:
    """Equality ignoring case character by character (DuckDB's simple case
    mappings applied one character at a time)."""
    return f"(length({column}) = {len(value)} AND lower(upper({column})) = lower(upper('{value}')))"


# Parsed semicolon lines: f (fields), n (field count), price.
PARSED_LINES = f"""
SELECT *, len(f) AS n, {number('f[6]')} AS price
FROM (SELECT value, file, "offset", landed_at, {fields()} AS f FROM trade_lines)
"""
