"""Wrappers that normalize operator input and join results back to the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter.errors import InputError

# Composite key that identifies rows even when ids are null or duplicated. Only rows with the same
# id and text share a key.
ROW_KEY = ("doc_id", "text_key")


class AliasedTable:
    """A table whose `rows` use positional aliases to avoid collisions with intermediate columns."""

    def __init__(self, table: DataFrame):
        self._names = {
            f"given_{position}": name for position, name in enumerate(table.columns)
        }
        self.rows = table.toDF(*self._names)

    def given(self, name: str) -> Column:
        """Look up an unmodified input column by its original name, ignoring case."""
        for alias, original_name in self._names.items():
            if original_name.lower() == name.lower():
                return F.col(alias)
        raise InputError(f"The documents lack the column '{name}'")

    def result(self, rows: DataFrame, *names: str, **columns: Column) -> DataFrame:
        """Select the input columns under their original names, followed by the result columns."""
        result_cols = {name: F.col(name) for name in names} | columns
        input_cols = {
            alias: name
            for alias, name in self._names.items()
            if name.lower() not in result_cols
        }
        return rows.select(*input_cols, *result_cols.values()).toDF(
            *input_cols.values(), *result_cols
        )


class Corpus(AliasedTable):
    """Input documents normalized to the schema that operators expect.

    `rows` exposes `doc_id` as a long, a non-null `text` and its hash `text_key`. Each keyword in
    `column_mapping` exposes the named input column under that keyword.
    """

    def __init__(self, documents: DataFrame, **column_mapping: str):
        super().__init__(documents)
        self._text = F.coalesce(self.given("text").cast("string"), F.lit(""))
        self.rows = self.rows.withColumns(
            {
                "doc_id": self.given("doc_id").cast("long"),
                "text": self._text,
                "text_key": F.xxhash64(self._text),
                **{alias: self.given(name) for alias, name in column_mapping.items()},
            }
        )

    def beside(self, results: DataFrame, rows: DataFrame | None = None) -> DataFrame:
        """Left-join `results`, which must be unique per row key, to `rows` (default: the corpus).

        The text is shuffled once, or not at all if nothing downstream reads it. Results scale
        with the corpus, so they are never broadcast; a shuffle hash join avoids sorting the texts.
        """
        rows = (self.rows if rows is None else rows).drop("text")
        renamed_results = results.withColumnsRenamed(
            {name: f"found_{name}" for name in ROW_KEY}
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"found_{name}")) for name in ROW_KEY
        ]
        joined = rows.join(renamed_results.hint("shuffle_hash"), join_condition, "left")
        return joined.withColumn("text", self._text)
