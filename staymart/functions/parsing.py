"""Parse raw export text into typed values. Invalid input yields null, never an error or a zero.

Each function takes the name of a string column. They are written as SQL because they are applied
to dozens of columns at a time, and building a SQL expression takes a single JVM call.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit

from staymart.functions.names import quoted, to_sql_literals

# Spark's casts are more lenient than these: they accept `12d` as a number and `2021` as a date.
_INTEGER = r"^ *[+-]?\d+ *\z"
_DECIMAL_CHARACTERS = r"^[0-9.eE +-]*\z"
_MONEY_CHARACTERS = r"^[0-9.eE $,+-]*\z"
_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"

# The characters that have the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \N{NEXT LINE}\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}\N{EN QUAD}\N{EM QUAD}"
    "\N{EN SPACE}\N{EM SPACE}\N{THREE-PER-EM SPACE}\N{FOUR-PER-EM SPACE}\N{SIX-PER-EM SPACE}"
    "\N{FIGURE SPACE}\N{PUNCTUATION SPACE}\N{THIN SPACE}\N{HAIR SPACE}\N{LINE SEPARATOR}"
    "\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}\N{MEDIUM MATHEMATICAL SPACE}"
    "\N{IDEOGRAPHIC SPACE}"
)

# Strings that spreadsheets and data tools use for missing values in CSV files.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def parse_text(name: str) -> Column:
    """Replace `NULL_MARKERS` with null and leave other text unchanged."""
    return expr(
        f"if({quoted(name)} IN ({to_sql_literals(NULL_MARKERS)}), NULL, {quoted(name)})"
    )


def parse_integer(name: str) -> Column:
    """Parse an optionally signed integer as a bigint, without an intermediate cast to double."""
    return _cast_if_matching(name, _INTEGER, "bigint")


def parse_date(name: str) -> Column:
    """Parse a valid calendar date in strict `yyyy-MM-dd` format."""
    return _cast_if_matching(name, _ISO_DATE, "date")


def _cast_if_matching(name: str, pattern: str, dtype: str) -> Column:
    column = quoted(name)
    return expr(f"if({column} RLIKE r'{pattern}', try_cast({column} AS {dtype}), NULL)")


def parse_decimal(name: str) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    return _parse_finite_decimal(name, _DECIMAL_CHARACTERS, quoted(name))


def parse_money(name: str) -> Column:
    """Parse a currency amount such as `$1,250.00`."""
    return _parse_finite_decimal(
        name, _MONEY_CHARACTERS, f"replace(replace({quoted(name)}, '$'), ',')"
    )


def _parse_finite_decimal(name: str, pattern: str, value_expr: str) -> Column:
    number = (
        f"if({quoted(name)} RLIKE r'{pattern}', try_cast({value_expr} AS double), NULL)"
    )
    # Modulo infinity preserves finite values and turns an overflow into NaN. A comparison would
    # reference the expression twice, so Spark would parse the value twice.
    return expr(f"nanvl({number} % double('Infinity'), NULL)")


def parse_flag(name: str) -> Column:
    """Parse exactly `t` as true and exactly `f` as false."""
    return expr(f"CASE {quoted(name)} WHEN 't' THEN true WHEN 'f' THEN false END")


def parse_bathrooms(name: str) -> Column:
    """Extract the first number from text such as `1.5 baths`; text containing `half` yields 0.5."""
    number = rf"try_cast(regexp_extract({quoted(name)}, r'\d+(?:\.\d+)?', 0) AS double)"
    return expr(f"if({quoted(name)} RLIKE '(?i)half', 0.5D, {number})")


def strip_white_space(name: str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` alone removes only ASCII spaces."""
    return btrim(quoted(name), lit(WHITE_SPACE))
