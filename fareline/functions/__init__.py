"""Column -> Column expressions: trip features, periods, tariffs, rounding."""

__all__ = [
]
