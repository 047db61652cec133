"""Column expressions shared by every job: log rules, value parsing and seeded draws."""

from nextitem.functions.draws import explores, md5_prefix, slot_hash
from nextitem.functions.log_rules import (
    END_STATE,
    MARKER_PREFIX,
    REJECT_REASONS,
    SALE_TYPE,
    delivery_day,
    kept_line,
    reject_reason,
)
from nextitem.functions.model_text import is_padded, parse_value, stripped

__all__ = [
    "END_STATE",
    "MARKER_PREFIX",
    "REJECT_REASONS",
    "SALE_TYPE",
    "delivery_day",
    "explores",
    "is_padded",
    "kept_line",
    "md5_prefix",
    "parse_value",
    "reject_reason",
    "slot_hash",
    "stripped",
]
