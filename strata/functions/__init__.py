"""Column-level cleansing rules (``Column -> Column``)."""

from strata.functions.cleanse import (
    COUNTRY,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    NOT_AVAILABLE,
    PRODUCT_LINE,
    category_id,
    decode,
    fill,
    int_to_date,
    null_after,
    prefer,
    product_code,
    repair_amount,
    repair_price,
    standardize,
    strip_chars,
    strip_prefix,
    trim_spaces,
)

__all__ = [
    "COUNTRY",
    "CRM_GENDER",
    "ERP_GENDER",
    "MARITAL_STATUS",
    "NOT_AVAILABLE",
    "PRODUCT_LINE",
    "category_id",
    "decode",
    "fill",
    "int_to_date",
    "null_after",
    "prefer",
    "product_code",
    "repair_amount",
    "repair_price",
    "standardize",
    "strip_chars",
    "strip_prefix",
    "trim_spaces",
]
