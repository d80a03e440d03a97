"""Column-level building blocks: names, predicates and value rules."""

from sparkrecon.functions.names import (
    NO_VALUE,
    by_lower_name,
    column,
    drop_columns,
    fresh_name,
    no_value,
    quote,
    resolve,
    resolve_all,
    split_list,
)
from sparkrecon.functions.values import (
    LEADING_LETTER,
    MISSING_TOKENS,
    as_text,
    digits_only,
    fails_allowed,
    fails_pattern,
    fails_range,
    identifier_to_decimal,
    is_missing,
    key_fingerprint,
    pad_cut,
    pad_no_cut,
    strip_phone_signs,
    trim_spaces,
    upper_text,
)

__all__ = [
    "LEADING_LETTER",
    "MISSING_TOKENS",
    "NO_VALUE",
    "as_text",
    "by_lower_name",
    "column",
    "digits_only",
    "drop_columns",
    "fails_allowed",
    "fails_pattern",
    "fails_range",
    "fresh_name",
    "identifier_to_decimal",
    "is_missing",
    "key_fingerprint",
    "no_value",
    "pad_cut",
    "pad_no_cut",
    "quote",
    "resolve",
    "resolve_all",
    "split_list",
    "strip_phone_signs",
    "trim_spaces",
    "upper_text",
]
