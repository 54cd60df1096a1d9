from tests.support.fixtures import (
    awkward,
    empty,
    large_sample,
    sample,
    scattered,
    spark,
)

__all__ = ["awkward", "empty", "large_sample", "sample", "scattered", "spark"]
