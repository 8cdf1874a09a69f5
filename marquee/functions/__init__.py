"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from marquee.functions.columns import (
    clamp,
    decimal_id,
    keyed_uniform,
    normalise_tag,
    parse_posted,
    round_half_up,
    strip_space,
)

__all__ = ["clamp", "decimal_id", "keyed_uniform", "normalise_tag", "parse_posted",
           "round_half_up", "strip_space"]
