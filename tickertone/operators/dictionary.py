"""Word-level table lookups that preserve one row per text."""

import re
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tickertone.operators.joins import salted_join
from tickertone.session import materialize

# Tables within both limits are broadcast. Larger tables fall back to a join.
MAX_BROADCAST_WORDS = 500_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Word sets within both limits are inlined in the query as SQL literals.
MAX_CONSTANT_WORDS = 20_000
MAX_CONSTANT_BYTES = 1024 * 1024


class LookupTable:
    """A lookup table from ``word`` to ``value``, with one row per word.

    Exploding texts into words, joining them and restoring their order shuffles the whole corpus, and Spark searches
    map literals with a linear scan. Tables within the size limits are therefore broadcast and probed with Arrow's
    hash kernel, one batch of texts at a time.
    """

    def __init__(self, entries: DataFrame):
        self.spark = entries.sparkSession
        self._entries = entries.select("word", "value")

    def load(self) -> bool:
        """Load the table eagerly and return whether it is small enough to broadcast."""
        return self._broadcast is not None

    def look_up(self, df: DataFrame, **words: str) -> DataFrame:
        """For each ``name=array``, add a column ``name`` with each word's value, or null for unmatched words."""
        broadcast_table = self._broadcast
        if broadcast_table is None:
            return self._look_up_by_join(df, words)

        @F.arrow_udf(ArrayType(self._entries.schema["value"].dataType))
        def look_up_values(batch: pa.Array) -> pa.Array:
            keys, values = broadcast_table.value
            matches = values.take(pc.index_in(batch.values, keys))
            return pa.ListArray.from_arrays(
                batch.offsets, matches, mask=batch.is_null()
            )

        return df.withColumns(
            {name: look_up_values(array_col) for name, array_col in words.items()}
        )

    def drop_listed(
        self, df: DataFrame, words: str, spelled: str | None = None
    ) -> DataFrame:
        """Remove the elements of the array ``words`` that are in the table.

        If given, ``spelled`` names a parallel array column to use as the lookup keys.
        """
        unmatched = F.expr(
            f"zip_with(`{words}`, _listed, (word, value) -> IF(value IS NULL, word, NULL))"
        )
        with_matches = self.look_up(df, _listed=spelled or words)
        return with_matches.withColumn(words, F.array_compact(unmatched)).drop(
            "_listed"
        )

    def replace_listed(self, df: DataFrame, words: str) -> DataFrame:
        """Replace matching elements of the array ``words`` with their lookup values."""
        replaced = F.expr(
            f"zip_with(`{words}`, _listed, (word, value) -> coalesce(value, word))"
        )
        return (
            self.look_up(df, _listed=words).withColumn(words, replaced).drop("_listed")
        )

    def translate(self, df: DataFrame, texts: Mapping[str, Column]) -> DataFrame:
        """Set each column in ``texts`` to its space-separated text, with matching words replaced by their values.

        Words that map to an empty string are removed. This is faster than the array methods because only whole
        strings are converted between Spark and Arrow.
        """
        broadcast_table = self._broadcast
        if broadcast_table is None:
            for name, text in texts.items():
                replaced = self.replace_listed(
                    df.withColumn(name, F.split(text, " ")), name
                )
                df = replaced.withColumn(
                    name, F.array_join(F.array_remove(name, ""), " ")
                )
            return df

        @F.arrow_udf(StringType())
        def replace_words(batch: pa.Array) -> pa.Array:
            keys, values = broadcast_table.value
            words = pc.split_pattern(batch, " ")
            replaced = pc.coalesce(
                values.take(pc.index_in(words.values, keys)), words.values
            )
            is_non_empty = pc.not_equal(replaced, "")
            offsets = np.concatenate([[0], np.cumsum(is_non_empty)])[words.offsets]
            filtered_words = pa.ListArray.from_arrays(
                offsets, replaced.filter(is_non_empty), mask=batch.is_null()
            )
            return pc.binary_join(filtered_words, pa.scalar(" ", batch.type))

        return df.withColumns(
            {name: replace_words(text) for name, text in texts.items()}
        )

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        entries = self._entries.limit(MAX_BROADCAST_WORDS + 1).toArrow()
        if (
            entries.num_rows > MAX_BROADCAST_WORDS
            or entries.nbytes > MAX_BROADCAST_BYTES
        ):
            return None
        return self.spark.sparkContext.broadcast(
            [column.combine_chunks() for column in entries.columns]
        )

    def _look_up_by_join(self, df: DataFrame, words: dict[str, str]) -> DataFrame:
        # Materialize the non-deterministic row IDs before use, so that recomputing a task cannot change them.
        indexed = result = materialize(
            df.withColumn("_row", F.monotonically_increasing_id())
        )
        for name, array_col in words.items():
            occurrences = indexed.select(
                "_row", F.posexplode(array_col).alias("position", "word")
            )
            values_by_row = (
                salted_join(
                    occurrences, self._entries, ["word"], spread_by="_row", how="left"
                )
                .groupBy("_row")
                .agg(
                    F.sort_array(F.collect_list(F.struct("position", "value")))[
                        "value"
                    ].alias("_values")
                )
            )
            values = F.when(
                F.col(array_col).isNotNull(), F.coalesce("_values", F.array())
            )
            result = (
                result.join(values_by_row, "_row", "left")
                .withColumn(name, values)
                .drop("_values")
            )
        return result.drop("_row")


class WordSet(LookupTable):
    """A lookup table of one column's distinct values, in which each word maps to itself.

    Spark evaluates a literal ``IN`` list with a hash set, so small sets need no Python worker.
    """

    def __init__(self, words: DataFrame):
        self._words = words.toDF("word")
        super().__init__(self._words.distinct().selectExpr("word", "word AS value"))

    def look_up(self, df: DataFrame, **words: str) -> DataFrame:
        """For each ``name=array``, add a column ``name`` holding the array with unmatched words set to null."""
        if self._constants is None:
            return super().look_up(df, **words)
        mask_sql = f"word -> IF(word IN ({self._constants}), word, NULL)"
        return df.withColumns(
            {
                name: F.expr(f"transform(`{array_col}`, {mask_sql})")
                for name, array_col in words.items()
            }
        )

    def load(self) -> bool:
        """Load the set eagerly and return whether it is small enough to inline or broadcast."""
        return self._constants is not None or super().load()

    @cached_property
    def _constants(self) -> str | None:
        words = self._words.limit(MAX_CONSTANT_WORDS + 1).toArrow()["word"]
        if (
            not 0 < len(words) <= MAX_CONSTANT_WORDS
            or words.nbytes > MAX_CONSTANT_BYTES
        ):
            return None
        return ", ".join(map(_to_sql_literal, sorted(set(words.to_pylist()))))


def _to_sql_literal(word: str) -> str:
    escaped = re.sub(r"[^\w.]", lambda match: rf"\U{ord(match[0]):08X}", word)
    return f"'{escaped}'"
