"""Column expressions: lenient parsing and sentiment arithmetic.

Everything here returns a ``Column`` made of Spark built-ins, so it runs
inside whole-stage code generation on the executors.
"""

from starlens.functions.parsing import (
    bucket_marketplace,
    default_category,
    default_votes,
    lenient_int,
    rating_from_text,
    strict_date,
    trim_spaces,
)
from starlens.functions.sentiment import (
    expected_stars,
    lexicon_logits,
    prepared_text,
    valid_logits,
)

__all__ = [
    "bucket_marketplace",
    "default_category",
    "default_votes",
    "lenient_int",
    "rating_from_text",
    "strict_date",
    "trim_spaces",
    "expected_stars",
    "lexicon_logits",
    "prepared_text",
    "valid_logits",
]
