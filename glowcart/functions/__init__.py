"""Column expressions and small plan helpers shared by the operators."""

from glowcart.functions.columns import (
    EVENT_WEIGHTS,
    KNOWN_EVENT_TYPES,
    bucket_start,
    clean_text,
    event_weight,
    log_terms,
    normalize_level,
    top_per_group,
)
