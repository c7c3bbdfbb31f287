"""Exact deduplication by deterministic block naming.

Texts are cut into blocks of fixed size, and each distinct block gets an integer as its name. Adjacent
names are then paired and every distinct pair is named in turn, which halves a document's sequence at
each level, until one name is left. Two documents have the same text exactly when they have the same
size and the same last name.

A name starts as a hash, so it follows from the block alone, in any task and after any retry. All
distinct blocks of the corpus are held against each other: where several share a hash, they are sorted,
and all but the first get an integer beyond the range of the hashes. No two blocks ever share a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.components import join_hot
from candlewick.workspace import written

BLOCK_BYTES = 1024
HASH_BITS = 62


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, capitals, capitals.lower()))


def _blocks(raw: Column, size: int) -> Column:
    """Blocks of ``size`` bytes; an empty text has one empty block. The inner lambda binds ``raw``, so it is computed once."""
    count = lambda r: F.greatest(F.lit(1), F.ceil(F.octet_length(r) / size)).cast("int")
    cut = lambda r: F.transform(F.sequence(F.lit(0), count(r) - 1), lambda i: F.substring(r, i * size + 1, F.lit(size)))
    return F.transform(F.array(raw), cut)[0]


def _named(rows: DataFrame, keys: list[str], hash_bits: int) -> DataFrame:
    """``rows`` with ``name``: an integer that equal ``keys`` share and different ones never do."""
    hashed = rows.withColumn("name", F.xxhash64(*keys).bitwiseAND(F.lit((1 << hash_bits) - 1)))
    distinct = hashed.select("name", *keys).distinct()
    shared = distinct.groupBy("name").count().where("count > 1").select("name")
    if shared.isEmpty():
        return hashed
    # About n² / 2^63 of n blocks come here, so one task can number them.
    place = F.row_number().over(Window.partitionBy("name").orderBy(*keys))
    later = distinct.join(shared, "name", "left_semi").withColumn("place", place).where("place > 1")
    number = F.row_number().over(Window.orderBy("name", "place"))
    renamed = written(later.select(*keys, (number + F.lit(1 << HASH_BITS)).alias("_renamed")), "block_names")
    return hashed.join(renamed, keys, "left").withColumn("name", F.coalesce("_renamed", "name")).drop("_renamed")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES,
                     hash_bits: int = HASH_BITS) -> DataFrame:
    """One row per row of ``docs``: (id, keep_id, group_size long, kept boolean, text_sha256 string).

    Texts are equal when identical after lower-casing A-Z; a null text counts as empty. Of equal texts
    the row with the largest id stays (nulls count as smallest; of rows that share the id too, exactly
    one stays). An empty table gives an empty result, and other columns of ``docs`` are ignored.
    """
    text = lower_ascii(F.col(text_col)).cast("binary")
    cut = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text.alias("raw"))
    cut = cut.select("row", "id", F.octet_length("raw").alias("size"), F.unhex(F.sha2("raw", 256)).alias("sha"),
                     F.posexplode(_blocks(F.col("raw"), block_bytes)).alias("at", "block"))
    named = _named(cut, ["block"], hash_bits).withColumn("sha", F.when(F.col("at") == 0, F.col("sha")))
    left = F.greatest(F.lit(1), F.ceil(F.col("size") / block_bytes)).alias("left")
    first = level = written(named.select("row", "id", "size", "sha", "at", "name", left), "block_level")

    ended = level.where("left = 1").select("row", "size", "name")
    longest = level.agg(F.max("left")).first()[0] or 1
    while longest > 1:
        even = F.col("at") % 2 == 0
        pairs = level.where("left > 1").groupBy("row", "size", "left", F.shiftright("at", 1).alias("half")).agg(
            F.max(F.when(even, F.col("name"))).alias("one"), F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("two"))
        pairs = pairs.select("row", "size", F.shiftright(F.col("left") + 1, 1).alias("left"), F.col("half").alias("at"), "one", "two")
        level = written(_named(pairs, ["one", "two"], hash_bits).drop("one", "two"), "block_level")
        ended = ended.union(level.where("left = 1").select("row", "size", "name"))
        longest = (longest + 1) // 2

    identities = written(first.where("at = 0").select("row", "id", "sha").join(ended, "row"), "block_identities")
    groups = identities.groupBy("size", "name").agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size"))
    return join_hot(identities, groups, ["size", "name"]).select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; of rows that repeat an id and its text, one stays."""
    judged = exact_duplicates(docs, id_col, text_col, **options).select(
        F.col(id_col).alias("_id"), F.col("kept").cast("int").alias("stay"), F.col("text_sha256").alias("_sha"))
    counts = judged.groupBy("_id").agg(F.count("*").alias("rows"), F.sum("stay").alias("stay"))
    # Written first, so that Spark knows how few ids these are before it decides whether the texts have to move.
    marked = written(counts.where("stay = 0 or rows > 1"), "exact_copies")
    gone = marked.where("stay = 0").select("_id")
    unclear = marked.where("stay > 0").select("_id")  # ids that several rows share
    left = docs.join(gone, docs[id_col].eqNullSafe(gone["_id"]), "left_anti")
    if unclear.isEmpty():
        return left
    same = left[id_col].eqNullSafe(unclear["_id"])
    text = "_" + max(docs.columns, key=len)  # longer than any column's name
    sha = F.sha2(lower_ascii(F.col(text_col)).cast("binary"), 256)
    alike = left.join(unclear, same, "left_semi").withColumn(text, sha).dropDuplicates([id_col, text])
    kept = written(judged.where("stay = 1").join(unclear.withColumnRenamed("_id", "_shared"), F.expr("_id <=> _shared"), "left_semi"), "exact_copies")
    alike = alike.join(kept, alike[id_col].eqNullSafe(kept["_id"]) & (alike[text] == kept["_sha"]), "left_semi")
    return left.join(unclear, same, "left_anti").union(alike.drop(text))
