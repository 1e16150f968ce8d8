"""Column-expression helpers shared by the operators; all stay JVM-side."""

from tessera.functions.columns import (
    argmax_label,
    ln_or_neg_inf,
    nan_to_null,
    round_doubles,
    safe_sigmoid,
    seeded_hash,
    softmax_shares,
)

__all__ = [
    "argmax_label",
    "ln_or_neg_inf",
    "nan_to_null",
    "round_doubles",
    "safe_sigmoid",
    "seeded_hash",
    "softmax_shares",
]
