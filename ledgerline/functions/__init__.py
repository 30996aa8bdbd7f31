"""Column-level helpers: money arithmetic, text parsing, the tax function, keyed draws."""

from ledgerline.functions.money import (
    MONEY_TYPE,
    as_money,
    money_avg,
    money_sum,
    round_money,
)
from ledgerline.functions.parsing import (
    parse_plain_number,
    parse_product_ids,
    strict_number,
    strict_warehouse_code,
)
from ledgerline.functions.tax import calculate_tax, register_calculate_tax
from ledgerline.functions.draws import keyed_uniform

__all__ = [
    "MONEY_TYPE",
    "as_money",
    "money_avg",
    "money_sum",
    "round_money",
    "parse_plain_number",
    "parse_product_ids",
    "strict_number",
    "strict_warehouse_code",
    "calculate_tax",
    "register_calculate_tax",
    "keyed_uniform",
]
