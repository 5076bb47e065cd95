"""Unsupervised categorical encoders: one-hot, label and n-gram similarity encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessioncast.functions.text import jaccard, ngrams
from sessioncast.naming import deduplicate_names, plain_name, quote, text_literal
from sessioncast.operators.joins import CATEGORY, FIELD, lookup_fields, stack_fields
from sessioncast.operators.ordering import with_row_number
from sessioncast.runtime import materialize, run_concurrently
from sessioncast.sources.parquet import parquet_sink

MAX_INDICATORS = 10_000
NULL_TOKEN = "None"
UNSEEN = -1


def get_top_categories(
    df: DataFrame, fields: Mapping[str, Column], top_n: int
) -> dict[str, list[str]]:
    """Return the ``top_n`` most frequent non-null values of each field, breaking ties in code point order."""
    counts_df = stack_fields(df, fields).dropna().groupBy(FIELD, CATEGORY).count()
    # Spark applies this limit within each partition before the shuffle, so no task receives all of a field's values.
    rank = F.row_number().over(
        Window.partitionBy(FIELD).orderBy(F.desc("count"), CATEGORY)
    )
    top_rows = (
        counts_df.select(rank.alias("place"), FIELD, CATEGORY)
        .filter(F.col("place") <= top_n)
        .collect()
    )
    return {
        name: [row[CATEGORY] for row in sorted(top_rows) if row[FIELD] == name]
        for name in fields
    }


@dataclass(frozen=True)
class Indicator:
    """A 0/1 column called ``name`` that indicates whether ``column`` equals ``category``."""

    column: str
    category: str
    name: str


@dataclass(frozen=True)
class OneHotEncoder:
    """Creates one indicator per category, in column order. Null and unseen values are encoded as all zeros."""

    columns: Sequence[str]
    indicators: Sequence[Indicator]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_indicators: int = MAX_INDICATORS
    ) -> OneHotEncoder:
        """Collect all categories in code point order. Raise rather than truncate if they exceed ``max_indicators``."""
        levels = (
            stack_fields(df, _as_fields(columns))
            .dropna()
            .distinct()
            .take(max_indicators + 1)
        )
        if len(levels) > max_indicators:
            raise ValueError(
                f"{list(columns)} have over {max_indicators} categories; use a LabelEncoder instead"
            )
        pairs = sorted(
            levels, key=lambda level: (columns.index(level[FIELD]), level[CATEGORY])
        )
        names = deduplicate_names(
            [f"{column}_{plain_name(category)}" for column, category in pairs],
            df.columns,
        )
        return cls(
            list(columns),
            [Indicator(*pair, name) for pair, name in zip(pairs, names, strict=True)],
        )

    def names_by_column(self) -> dict[str, list[str]]:
        return {
            column: [ind.name for ind in self.indicators if ind.column == column]
            for column in self.columns
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the input columns with their indicator columns."""
        indicator_exprs = [
            f"int(string({quote(ind.column)}) <=> {text_literal(ind.category)}) AS {quote(ind.name)}"
            for ind in self.indicators
        ]
        return df.selectExpr("*", *indicator_exprs).drop(*self.columns)


@dataclass(frozen=True)
class LabelEncoder:
    """Encodes each value as its 0-based rank among the column's distinct values, in code point order.

    The ``dictionary`` is a table of ``field``, ``category`` and ``code`` that stays distributed, since
    high-cardinality columns such as click IDs are nearly unique. Nulls are first replaced with the column's
    entry in ``null_tokens`` (default ``"None"``) and share a code with any real value equal to that token.
    """

    columns: Sequence[str]
    dictionary: DataFrame
    null_tokens: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        null_tokens: Mapping[str, str] | None = None,
        counters: Mapping[str, Column] | None = None,
        path: str | None = None,
    ) -> LabelEncoder:
        """Build the dictionary and, if ``path`` is given, save it for ``load``.

        ``counters`` maps column names to row predicates; the dictionary counts the matching rows per category.
        """
        null_tokens, counters = dict(null_tokens or {}), dict(
            counters or {"rows": F.lit(True)}
        )
        stacked_df = stack_fields(
            df.withColumns(counters),
            _fill_null_tokens(columns, null_tokens),
            list(counters),
        )
        counts = stacked_df.groupBy(FIELD, CATEGORY).agg(
            *[F.count_if(name).alias(name) for name in counters]
        )
        metadata = {"columns": list(columns), "null_tokens": null_tokens}
        code = (F.col("place") - 1).alias("code", metadata=metadata)
        dictionary = with_row_number(counts, [CATEGORY], "place", by=[FIELD]).select(
            FIELD, CATEGORY, code, *counters
        )
        return cls(
            columns,
            parquet_sink(dictionary, path) if path else materialize(dictionary),
            null_tokens,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelEncoder:
        dictionary = spark.read.parquet(path)
        return cls(dictionary=dictionary, **dictionary.schema["code"].metadata)

    def transform(self, df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Replace each column with ``<column>_code``, using -1 for unseen values."""
        codes_df = self.dictionary.select(FIELD, CATEGORY, "code")
        encoded_df = lookup_fields(
            df, codes_df, _fill_null_tokens(self.columns, self.null_tokens), row_key
        )
        return encoded_df.fillna(
            UNSEEN, [f"{column}_code" for column in self.columns]
        ).drop(*self.columns)


@dataclass(frozen=True)
class CategoryEncoder:
    """One-hot encodes low-cardinality columns and label encodes high-cardinality ones, without merging categories."""

    one_hot: OneHotEncoder
    labels: LabelEncoder

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        low_cardinality: Sequence[str],
        high_cardinality: Sequence[str],
        null_tokens: Mapping[str, str] | None = None,
        dictionary_path: str | None = None,
    ) -> CategoryEncoder:
        fit_labels = partial(
            LabelEncoder.fit, df, high_cardinality, null_tokens, path=dictionary_path
        )
        return cls(
            *run_concurrently(
                df.sparkSession,
                [partial(OneHotEncoder.fit, df, low_cardinality), fit_labels],
            )
        )

    @property
    def outputs(self) -> list[str]:
        """The names of the encoded columns that replace the categorical inputs."""
        return [
            *(ind.name for ind in self.one_hot.indicators),
            *(f"{name}_code" for name in self.labels.columns),
        ]

    def transform(self, df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        return self.one_hot.transform(self.labels.transform(df, row_key))


@dataclass(frozen=True)
class SimilarityEncoder:
    """Encodes noisy strings by their 3-gram similarity to the most frequent values (Cerda et al., 2018).

    A misspelling gets an encoding close to that of the intended value. Comparison is case-insensitive.
    """

    prototypes: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], prototypes: int = 10
    ) -> SimilarityEncoder:
        return cls(
            get_top_categories(
                df, {column: F.lower(column) for column in columns}, prototypes
            )
        )

    def output_columns(self, column: str) -> list[str]:
        """Return the similarity column names for ``column``, most frequent prototype first."""
        return [
            f"{column}_similarity_{rank}"
            for rank in range(1, len(self.prototypes[column]) + 1)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add one Jaccard similarity column (0 to 1) per prototype. Null inputs produce null."""
        ngram_cols = {
            f"_{column}_grams": ngrams(F.lower(column)) for column in self.prototypes
        }
        similarities = {
            name: jaccard(F.col(f"_{column}_grams"), ngrams(F.lit(prototype)))
            for column, prototypes in self.prototypes.items()
            for name, prototype in zip(
                self.output_columns(column), prototypes, strict=True
            )
        }
        return df.withColumns(ngram_cols).withColumns(similarities).drop(*ngram_cols)

    def transform_by_value(self, df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Apply ``transform`` once per distinct value and join the results back. Faster when values repeat."""
        columns = [
            column for column, prototypes in self.prototypes.items() if prototypes
        ]
        if not columns:
            return df
        distinct_df = materialize(
            stack_fields(df, _as_fields(columns)).dropna().distinct()
        )
        tables = []
        for column in columns:
            values_df = distinct_df.filter(F.col(FIELD) == column).select(
                F.col(CATEGORY).alias(column)
            )
            suffixes = [
                name.removeprefix(f"{column}_") for name in self.output_columns(column)
            ]
            encoded_df = SimilarityEncoder({column: self.prototypes[column]}).transform(
                values_df
            )
            tables.append(
                encoded_df.toDF(CATEGORY, *suffixes).withColumn(FIELD, F.lit(column))
            )
        table = materialize(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
        )
        new_cols = [name for column in columns for name in self.output_columns(column)]
        return lookup_fields(df, table, _as_fields(columns), row_key).selectExpr(
            *map(quote, [*df.columns, *new_cols])
        )


def _as_fields(columns: Sequence[str]) -> dict[str, Column]:
    return {column: F.col(column) for column in columns}


def _fill_null_tokens(
    columns: Sequence[str], null_tokens: Mapping[str, str]
) -> dict[str, Column]:
    return {
        name: F.coalesce(
            F.col(name).cast("string"), F.lit(null_tokens.get(name, NULL_TOKEN))
        )
        for name in columns
    }
