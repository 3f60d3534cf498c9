"""Column expressions for scoring, ranking order and discounted cumulative gain (DCG)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, asc, col, expr, lit, log2, sequence

# Scores equal to this many decimal places are tied, so floating-point summation order can't change a ranking.
TIE_DECIMALS = 9

# Squared L2 norm used in a factor model's regularization term, as SQL over a row with `bias` and `factors`.
SQUARED_NORM_SQL = (
    "aggregate(factors, bias * bias, (total, entry) -> total + entry * entry)"
)

_MAX_UNROLLED_TERMS = 128


def ranking_order(
    score_col: str = "score", tie_break_col: str = "item_id"
) -> list[Column]:
    """Return the sort order for every ranking in the library: `score_col` descending, `tie_break_col` ascending."""
    return [F.round(score_col, TIE_DECIMALS).desc(), asc(tie_break_col)]


def is_positive(threshold: float) -> Column:
    return col("rating") >= float(threshold)


def dot(left: str, right: str, length: int) -> Column:
    """Return the dot product of two array columns with at least `length` elements.

    Spark interprets higher-order array functions but compiles unrolled terms, which are over twice as fast. The
    interpreted tail also keeps the sum out of whole-stage codegen, where it would be too large for the JIT.
    """
    length = min(length, _MAX_UNROLLED_TERMS)
    left_tail, right_tail = (
        f"slice({operand}, {length + 1}, array_size({operand}))"
        for operand in (left, right)
    )
    tail_sum = f"aggregate(zip_with({left_tail}, {right_tail}, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    return expr(
        " + ".join([*(f"{left}[{i}] * {right}[{i}]" for i in range(length)), tail_sum])
    )


def bayesian_average(prior: Column | float, weight: Column | float) -> Column:
    """Return an item's mean from `rating_sum` and `n_ratings`, smoothed with `weight` pseudo-ratings of `prior`."""
    return (col("rating_sum") + lit(weight) * lit(prior)) / (
        col("n_ratings") + lit(weight)
    )


def dcg_discount(rank: Column) -> Column:
    """Return the discounted gain of a hit at the 1-based `rank`."""
    return 1 / log2(rank + 1)


def ideal_dcg(n_hits: Column) -> Column:
    """Return the DCG of hits at ranks 1 to `n_hits`, which must be at least 1."""
    return aggregate(
        sequence(lit(1), n_hits), lit(0.0), lambda acc, rank: acc + dcg_discount(rank)
    )
