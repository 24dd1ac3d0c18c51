"""A uniquely keyed view of a table, used to compare documents and to drop or update single rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hubloom.operators import skew
from hubloom.runtime import materialize


@dataclass(frozen=True)
class Corpus:
    """A table with one document per row, each identified by a unique ``key``.

    Keys sort in the same order as ids. Unique integer ids are used as keys directly. Otherwise,
    surrogate keys are assigned once: duplicate rows get distinct keys, rows that share an id are
    ordered by a hash of their text, and null ids sort last by default.

    The input columns are nested in a struct so that they never collide with an operator's columns.

    Attributes:
        rows: ``key``, ``doc_id``, ``text`` (empty for null) and the original ``row``.
        text_column: the name of the text field in ``row``.
    """

    rows: DataFrame
    text_column: str

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        *,
        missing_ids_first: bool = False,
    ) -> "Corpus":
        """Build a corpus from ``docs``. Costs one id scan, unless surrogate keys are needed."""
        doc_id = F.col("row")[id_column]
        text = text_or_empty(F.col("row")[text_column])
        df = docs.select(F.struct("*").alias("row"))
        if _has_unique_integer_ids(docs, id_column):
            df = df.withColumn("key", doc_id.cast("long"))
        else:
            id_order = (
                doc_id.asc_nulls_first()
                if missing_ids_first
                else doc_id.asc_nulls_last()
            )
            # The initial key breaks ties so that many identical rows do not skew the sort.
            df = _add_surrogate_key(
                _add_surrogate_key(df).orderBy(id_order, F.xxhash64(text), "key")
            )
        return cls(
            df.select("key", doc_id.alias("doc_id"), text.alias("text"), "row"),
            text_column,
        )

    @property
    def texts(self) -> DataFrame:
        """The ``key``, ``doc_id`` and ``text`` of every document."""
        return self.rows.drop("row")

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return the original rows whose ``key`` is not in ``excluded_df``."""
        excluded_keys = materialize(excluded_df.select("key"), "unwanted")
        return join_by_key(self.rows, excluded_keys, "left_anti").select("row.*")

    def edited(self, edits: DataFrame, new_text: Column) -> DataFrame:
        """Return the original rows, replacing the text of those whose ``key`` is in ``edits``.

        ``new_text`` may refer to ``text`` and to the columns of ``edits``.
        """
        edits = materialize(edits.withColumn("is_edited", F.lit(True)), "edits")
        joined_df = self.rows.select("key", "row").join(edits, "key", "left")
        text = F.when(F.col("is_edited"), new_text).otherwise(F.col("text"))
        return (
            joined_df.withColumn("text", F.col("row")[self.text_column])
            .select(F.col("row").withField(f"`{self.text_column}`", text).alias("row"))
            .select("row.*")
        )


def join_by_key(
    texts: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join texts to a narrow, materialized lookup table with at most one row per ``key``.

    The lookup table is broadcast if its row count is small enough, to avoid shuffling the texts.
    """
    can_broadcast = lookup_df.count() <= skew.BROADCAST_ROWS
    return texts.join(
        F.broadcast(lookup_df) if can_broadcast else lookup_df, "key", how
    )


def text_or_empty(text: Column) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


def _add_surrogate_key(df: DataFrame) -> DataFrame:
    return materialize(df.withColumn("key", F.monotonically_increasing_id()), "corpus")


def _has_unique_integer_ids(docs: DataFrame, id_column: str) -> bool:
    if not isinstance(docs.schema[id_column].dataType, IntegralType):
        return False
    num_rows, num_distinct_ids = docs.agg(
        F.count("*"), F.count_distinct(id_column)
    ).first()
    return num_rows == num_distinct_ids
