"""Column-level building blocks: text cleaning, parsing, geometry and time windows."""
from .parse import parse_boolean, parse_double, parse_integer, parse_timestamp
from .text import clean_text, strip_white_space
from .windows import changed_within, changed_within_known, recency, within

__all__ = [
    "changed_within",
    "changed_within_known",
    "clean_text",
    "parse_boolean",
    "parse_double",
    "parse_integer",
    "parse_timestamp",
    "recency",
    "strip_white_space",
    "within",
]
