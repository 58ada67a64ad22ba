"""Sentiment arithmetic on columns: text preparation and expected stars."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores run over 1..5 stars; a review with no signal sits in the middle.
NEUTRAL_SCORE = 3.0

# Texts are cut to this many characters (Unicode code points) before scoring.
MAX_TEXT_CHARS = 1000

_STARS = (1, 2, 3, 4, 5)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prepared_text(c, max_chars: int | None = MAX_TEXT_CHARS) -> Column:
    """Text handed to a scorer: NULL for a NULL or empty body, else its first ``max_chars``
    code points (None: all of it).

    A body of spaces only is real text and is scored.
    """
    body = _col(c)
    return F.when(
        body.isNotNull() & (body != ""), body if max_chars is None else F.substring(body, 1, max_chars)
    )


def valid_logits(c) -> Column:
    """True when the array holds exactly five finite class scores."""
    arr = _col(c)
    return (
        arr.isNotNull()
        & (F.size(arr) == 5)
        & ~F.exists(arr, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    )


def expected_stars(c) -> Column:
    """Softmax-weighted mean of 1..5 over five class logits.

    The largest logit is subtracted before exponentiating, so logits in the
    thousands neither overflow nor lose the answer. NULL unless the logits
    are valid (five finite values).
    """
    arr = _col(c)
    top = F.array_max(arr)
    sums = F.aggregate(
        F.zip_with(arr, F.array(*[F.lit(float(k)) for k in _STARS]),
                   lambda x, k: F.struct(F.exp(x - top).alias("w"), k.alias("k"))),
        F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("weighted")),
        lambda acc, e: F.struct((acc["total"] + e["w"]).alias("total"),
                                (acc["weighted"] + e["w"] * e["k"]).alias("weighted")),
    )
    return F.when(valid_logits(arr), sums["weighted"] / sums["total"])


def lexicon_logits(net_hits) -> Column:
    """Five logits from a net word count d: l_k = d * (k - 3) / 2 for k = 1..5.

    No hits gives five zeros, hence exactly the neutral 3.0 stars.
    """
    d = _col(net_hits).cast("double")
    return F.array(*[d * F.lit((k - 3) / 2.0) for k in _STARS])
