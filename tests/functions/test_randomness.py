from hashlib import md5

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from sessioncast.functions.randomness import (
    multiplicative_noise,
    portable_hash,
    random_bits,
    standard_normal,
)
from tests.support import evaluate_column_function


def test_portable_hash_matches_hashlib_md5(spark):
    keys = ["42", "007", "é", ""]
    expected = [int(md5(f"2601:{key}".encode()).hexdigest()[:8], 16) for key in keys]
    assert (
        evaluate_column_function(
            spark, lambda key: portable_hash(key, 2601), "string", keys
        )
        == expected
    )


def test_draws_are_standard_normal_and_independent(spark):
    draws = [standard_normal(random_bits(["id"], seed)) for seed in (1, 2)]
    first, second = np.array(spark.range(40_000).select(*draws).collect()).T
    assert (first.mean(), first.std(), (abs(first) < 1).mean()) == approx(
        (0, 1, 0.6827), abs=0.015
    )
    assert np.corrcoef(first, second)[0, 1] == approx(0, abs=0.02)
    assert np.corrcoef(first[1:], first[:-1])[0, 1] == approx(0, abs=0.02)


def test_noise_is_independent_of_partitioning(spark):
    noisy_col = multiplicative_noise(F.lit(10.0), 0.01, random_bits(["id"], seed=3))
    dfs = spark.range(200, numPartitions=1), spark.range(200).repartition(7)
    first, second = (dict(df.select("id", noisy_col).collect()) for df in dfs)
    assert first == second
    assert np.std(list(first.values())) == approx(0.1, rel=0.2)
