"""DuckDB SQL reference implementations of the parsing rules and probability distributions.

Each package has a similar module alongside its queries. Jobs never run this SQL. It defines the
expected results as simply as possible, ignoring scalability, and tests compare Spark against it.
"""


def nan_to_null(column: str) -> str:
    """Convert NaN to null without `isnan`, which DuckDB can optimize away for Parquet columns."""
    return f"CASE WHEN ({column})::text NOT LIKE '%nan' THEN {column} END"


def money(column: str) -> str:
    text = f"trim(replace(replace({column}, '$', ''), ',', ''), ' ')"
    is_decimal = rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    amount = f"try_cast({text} AS double)"
    return f"CASE WHEN {is_decimal} AND isfinite({amount}) THEN {amount} END"


def day(column: str) -> str:
    is_iso = rf"regexp_full_match({column}, '\d{{4}}-\d\d-\d\d') AND {column} >= '0001'"
    return f"CASE WHEN {is_iso} THEN try_cast({column} AS date) END"


def flag(column: str) -> str:
    return f"CASE WHEN {column} IN ('t', 'f') THEN {column} = 't' END"


def strip_whitespace(column: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]"
    return f"regexp_replace({column}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def bathrooms(column: str) -> str:
    first_number = rf"try_cast(regexp_extract({column}, '\d+(\.\d+)?') AS double)"
    return (
        f"CASE WHEN contains(lower({column}), 'half') THEN 0.5 ELSE {first_number} END"
    )


def half_even(value: str, digits: int) -> str:
    return f"round_even(({value})::double * 1e{digits}, 0) / 1e{digits}"


def normal_tail(z: str) -> str:
    """Integrate the standard normal density by Simpson's rule, from `z` until it is negligible."""
    start = f"greatest({z}, -10)"
    weight = "CASE WHEN k IN (0, 20000) THEN 1 ELSE 2 + 2 * (k % 2) END"
    terms = f"[{weight} * exp(-pow({start} + k / 1e3, 2) / 2) FOR k IN range(20001)]"
    return (
        f"CASE WHEN {z} IS NOT NULL THEN list_sum({terms}) / 3e3 / sqrt(2 * pi()) END"
    )


def incomplete_beta(x: str, a: str, b: str, num_terms: int) -> str:
    """Compute the regularized incomplete beta function from its power series, for 0 < `x` < 1."""
    log_gammas = f"lgamma({a} + {b} + k) - lgamma({a} + 1 + k) - lgamma({b})"
    log_powers = f"({a} + k) * ln({x}) + {b} * ln(1 - {x})"
    return f"list_sum([exp({log_gammas} + {log_powers}) FOR k IN range({num_terms})])"
