"""Pick rows by key while they are scanned, so that texts need not be shuffled to meet the keys.

The keys are folded into a bitmap of fixed size, a Bloom filter with one hash function, which is
broadcast. A wanted row is never missed. Other rows get through with a chance of about one in 2**26
per key, which costs work but never changes a result: every caller follows up with an exact step.
Only built-in functions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.tables import text_or_empty

# The bitmap has at most this many 64-bit words, however many keys there are.
BITMAP_WORDS = 1 << 20


def with_approximate_flags(rows: DataFrame, key: Column, marks: DataFrame) -> DataFrame:
    """Add the boolean columns of ``marks``, each true at least where it is for the row's ``key``.

    Keys are 64-bit hashes; ``marks`` has them in its column ``key``.
    """
    names = [name for name in marks.columns if name != "key"]
    words = max(1, BITMAP_WORDS // len(names))

    def word(hashed: Column) -> Column:
        return F.pmod(F.shiftright(hashed, 6), F.lit(words))

    def bit(hashed: Column) -> Column:
        place = hashed.bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)

    bitmap = marks.groupBy(word(F.col("key")).alias("_word")).agg(
        *(
            F.bit_or(F.when(F.col(name), bit(F.col("key")))).alias(name)
            for name in names
        )
    )
    is_set = {
        name: F.zeroifnull(name).bitwiseAND(bit(F.col("_key"))) != 0 for name in names
    }
    return (
        rows.withColumn("_key", key)
        .join(F.broadcast(bitmap), word(F.col("_key")) == F.col("_word"), "left")
        .withColumns(is_set)
        .drop("_key", "_word")
    )


def flag_duplicate_keys(rows: DataFrame, key: Column) -> DataFrame:
    """Marks, named ``repeated``, for the keys that more than one row has."""
    counted = rows.groupBy(key.alias("key")).agg((F.count("*") > 1).alias("repeated"))
    return counted.filter("repeated")


def deduplicate_groups(
    documents: DataFrame, members: DataFrame, text_hash: Callable[[Column], Column]
) -> DataFrame:
    """The documents, with all their columns, less the members of groups that are not ``kept``.

    ``members`` has ``doc_id``, ``text_hash`` and ``kept`` for every row of a group of several.
    Rows with equal id and text stay once. Documents outside the groups are not shuffled.
    """

    def key(doc_id: str) -> Column:
        return F.xxhash64(F.col(doc_id).cast("bigint"))

    def identity(doc_id: str, hashed: Column) -> Column:
        return F.struct(F.col(doc_id).cast("bigint").alias("id"), hashed.alias("hash"))

    marks = members.select(key("doc_id").alias("key"), F.lit(True).alias("grouped"))
    marked = with_approximate_flags(
        documents.select(F.struct("*").alias("row")), key("row.doc_id"), marks
    )
    dropped = members.filter("NOT kept").select(
        identity("doc_id", F.col("text_hash")).alias("who")
    )
    stayers = (
        marked.filter("grouped")
        .withColumn("who", identity("row.doc_id", text_hash(text_or_empty("row.text"))))
        .dropDuplicates(["who"])
        .join(dropped.distinct(), "who", "anti")
    )
    return (
        marked.filter("NOT grouped")
        .select("row")
        .union(stayers.select("row"))
        .select("row.*")
    )
